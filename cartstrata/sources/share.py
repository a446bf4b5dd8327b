"""Versioned table releases for external consumers, stored as plain Parquet (see ``LAYOUT``)."""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cartstrata.schemas import TableSpec
from cartstrata.sources.files import Folder
from cartstrata.sources.table import MissingTable

LAYOUT = """\
This folder holds numbered releases of a set of tables.

Release N is described by releases/N.json, with N padded to eight digits. The current release is the
one with the highest number. Its file appears only once all its tables are complete, and neither it
nor they ever change.

Under "tables", the file gives for each table name its "rows" and its "path", relative to this
folder. The Parquet files at that path are the whole table. Ignore any other folder under tables/:
it belongs to another release, or to an attempt that did not finish.
"""

# A table's entry in a release manifest: its path, row count and the source it was copied from.
Entry = dict[str, str | int | None]


@dataclass(frozen=True)
class Share:
    """Reads and publishes releases under ``root``. Concurrent publishers are not supported."""

    spark: SparkSession
    root: str

    def latest(self) -> int:
        """Return the latest release number, or 0 if nothing has been published."""
        return max(map(int, self._releases().names(".json")), default=0)

    def entries(self, release: int | None = None) -> dict[str, Entry]:
        """Return the manifest entries of a release (default: latest), keyed by table name."""
        latest = self.latest()
        release = latest if release is None else release
        if not 0 <= release <= latest:
            raise MissingTable(f"{self.root} has no release {release}")
        if release == 0:
            return {}
        return json.loads(self._releases().read_text(f"{release:08d}.json"))["tables"]

    def open(self, release: int | None = None) -> dict[str, DataFrame]:
        """Load all tables of a release (default: latest), keyed by table name."""
        entries = self.entries(release).items()
        return {
            name: self.spark.read.parquet(f"{self.root}/{entry['path']}")
            for name, entry in entries
        }

    def create_views(self) -> None:
        """Register each table of the latest release as a temporary view."""
        for name, df in self.open().items():
            df.createOrReplaceTempView(name)

    def stage(self, spec: TableSpec, df: DataFrame, source: str | None = None) -> Entry:
        """Write a table and return its manifest entry. Readers cannot see it until released."""
        if spec.layer != "golden":
            raise ValueError(
                f"{spec.name} is a {spec.layer} table; only golden ones are shared"
            )
        path = f"tables/{spec.name}/{uuid.uuid4().hex}"
        observation = Observation()
        df = df.select(*spec.columns).observe(observation, count("*").alias("rows"))
        df.write.parquet(f"{self.root}/{path}")
        return {"path": path, "rows": observation.get["rows"], "source": source}

    def release(self, staged: Mapping[str, Entry]) -> int:
        """Publish the ``staged`` tables, carry over all others, and return the release number."""
        release_number = self.latest() + 1
        root = Folder(self.spark, self.root)
        if "README" not in root.names(".txt"):
            root.write_new("README.txt", LAYOUT)
        manifest = {
            "release": release_number,
            "tables": {**self.entries(release_number - 1), **staged},
        }
        self._releases().write_new(f"{release_number:08d}.json", json.dumps(manifest))
        return release_number

    def _releases(self) -> Folder:
        return Folder(self.spark, f"{self.root}/releases")
