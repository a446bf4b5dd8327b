"""Data lake storage, with one folder per layer and one subfolder per table."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from cartstrata.schemas import (
    GOLDEN_TABLES,
    INPUT_TABLES,
    WORKFLOW_TABLES,
    TableSpec,
    build_struct_type,
)
from cartstrata.sources.ledger import CompletionLedger
from cartstrata.sources.scratch import create_scratch_folder
from cartstrata.sources.table import Commit, CommitMetadata, Table

# Commit metadata key for a table truncated by a refresh. Its value lists the pre-refresh versions.
REFRESH_PENDING = "awaits refresh"


class RefreshInProgress(RuntimeError):
    """Raised when a refresh has reset the tables but not yet repopulated them."""


@dataclass(frozen=True)
class Layers:
    """The folder names of the three layers."""

    bronze: str = "bronze"
    silver: str = "silver"
    golden: str = "golden"


@dataclass(frozen=True)
class Extract:
    """A read-only folder that holds input tables as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(build_struct_type(spec.columns)).parquet(
            self.path(spec)
        )

    def as_stored(self, specs: Iterable[TableSpec]) -> dict[str, DataFrame]:
        """Return DataFrames by table name, using file schemas rather than declared ones."""
        return {spec.name: self.spark.read.parquet(self.path(spec)) for spec in specs}


@dataclass(frozen=True)
class Lake:
    """Versioned tables stored under one root path.

    With a ``seed``, input tables are initialized from an extract without copying its data.
    Writing to a seeded table creates a new version in the lake and leaves the extract unchanged.
    Commits record the ``writer`` name, if set.
    """

    spark: SparkSession
    root: str
    layers: Layers = Layers()
    seed: Extract | None = None
    writer: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str | None = None) -> "Lake":
        """Create a lake that is deleted on application exit, seeded from ``data_dir`` if given."""
        seed = Extract(spark, data_dir) if data_dir else None
        return cls(spark, create_scratch_folder(spark, "lake"), seed=seed)

    def table(self, spec: TableSpec) -> Table:
        path = f"{self.root}/{getattr(self.layers, spec.layer)}/{spec.name}"
        seed_path = self.seed.path(spec) if self.seed and spec in INPUT_TABLES else None
        return Table(self.spark, path, spec, seed_path, self.writer)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def snapshot(self, specs: Iterable[TableSpec]) -> "Snapshot":
        """Return a snapshot pinned to the current versions of the given tables."""
        return Snapshot(
            self, {spec.name: self.table(spec).commit().version for spec in specs}
        )

    def last_finished(self) -> "Snapshot":
        """Snapshot the workflow tables, using pre-refresh versions if a refresh is in progress."""
        commits = {spec.name: self.table(spec).commit() for spec in WORKFLOW_TABLES}
        for commit in commits.values():
            if REFRESH_PENDING in commit.notes:
                return Snapshot(self, json.loads(commit.notes[REFRESH_PENDING]))
        return Snapshot(
            self, {name: commit.version for name, commit in commits.items()}
        )

    def require_no_refresh(self) -> None:
        """Raise if a refresh is in progress, so that jobs do not use partially loaded tables.

        Checking the golden layer is enough because a refresh populates it last.
        """
        if any(
            REFRESH_PENDING in self.table(spec).commit().notes for spec in GOLDEN_TABLES
        ):
            raise RefreshInProgress(
                f"{self.root} is being refreshed; finish or roll back that run"
            )

    def job_folder(self, job_name: str) -> str:
        """Return the path for a job's non-table state: progress, checkpoint or fitted model."""
        return f"{self.root}/{self.layers.golden}/jobs/{quote(job_name, safe='')}"

    def ledger(self, job_name: str) -> CompletionLedger:
        """Return a job's completion ledger for these layers."""
        return CompletionLedger(self.spark, self.job_folder(job_name))


@dataclass(frozen=True)
class Snapshot:
    """Lake tables pinned to ``versions``, keyed by table name and isolated from later writes.

    A derived table's commit metadata records its processed source versions in the same format.
    """

    lake: Lake
    versions: Mapping[str, int]

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    def read(self, spec: TableSpec) -> DataFrame:
        return self.lake.table(spec).read(self.versions[spec.name])

    def as_stored(self, specs: Iterable[TableSpec]) -> dict[str, DataFrame]:
        return {spec.name: self.read(spec) for spec in specs}

    def create_views(self) -> None:
        """Register each workflow table that has been written as a temp view of the same name."""
        for spec in WORKFLOW_TABLES:
            if self.versions.get(spec.name):
                self.read(spec).createOrReplaceTempView(spec.name)

    def has_changed(self, spec: TableSpec, processed: CommitMetadata) -> bool:
        if not self.extends(spec, processed):
            return True
        old, new = self._commits(spec, processed)
        return old.writes != new.writes

    def extends(self, spec: TableSpec, processed: CommitMetadata) -> bool:
        """Return whether the table has had only appends and merges since the processed version."""
        if spec.name not in processed:
            return False
        old, new = self._commits(spec, processed)
        return new.extends(old)

    def changes(
        self, spec: TableSpec, processed: CommitMetadata
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows added and the rows removed, if any, since the processed version."""
        return self.lake.table(spec).changes_between(*self._commits(spec, processed))

    def _commits(
        self, spec: TableSpec, processed: CommitMetadata
    ) -> tuple[Commit, Commit]:
        table = self.lake.table(spec)
        return table.commit(processed[spec.name]), table.commit(
            self.versions[spec.name]
        )


Source = Extract | Lake | Snapshot
# Input to a read-only query: the path of an extract or a lake snapshot.
DataLocation = str | Snapshot


def resolve_source(spark: SparkSession, data: DataLocation) -> Extract | Snapshot:
    return data if isinstance(data, Snapshot) else Extract(spark, data)


def is_materialized(source: Source, spec: TableSpec) -> bool:
    """Return whether ``source`` already stores a derived table, so it need not be recomputed."""
    return isinstance(source, Snapshot) and bool(source.versions.get(spec.name))
