"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist. Here each write goes to a
new folder and becomes visible only once a small commit file references it::

    <table>/data/version=2/attempt=<id>/...parquet
    <table>/commits/00000002.json

A failed write leaves no commit, so all previously committed versions stay readable.
Concurrent writers are not supported.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    when,
    xxhash64,
)

from cartstrata.operators.footprint import MAX_BROADCAST_KEYS, BatchScope
from cartstrata.operators.joins import join_on
from cartstrata.schemas import INT, STRING, TableSpec, build_struct_type
from cartstrata.sources.files import Folder

log = logging.getLogger(__name__)

MERGE_ACTION = "merge_action"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
SEEDED_FROM = "seeded from"

CommitMetadata = Mapping[str, str | int]
ScanFilter = Callable[[DataFrame], DataFrame]

_VERSION = "version"
_COMPACT_FROM_WRITES = 32
# Repeated names in denormalized tables overflow Parquet's dictionary and compress poorly in Snappy.
_CODEC = "zstd"
# Broadcast full keys, rather than their hashes, for up to this many superseded non-string keys.
_KEY_COUNT_THRESHOLD = 1_000_000
# Spark writes empty strings and nulls to the same partition, so empty strings need a sentinel.
_EMPTY_PARTITION = "__EMPTY_TEXT__"
# Values that are too long for a folder name or resemble a sentinel go to an overflow partition and
# are stored in a column instead. Escaping can triple the length, and file systems allow 255 bytes.
_OTHER_PARTITION = "__OTHER_TEXT__"
_IN_FULL = "partition_in_full"
_MAX_PARTITION_BYTES = 64


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's columns or types do not match the table schema."""


class MissingTable(LookupError):
    """Raised when a table or table version does not exist."""


@dataclass(frozen=True)
class Write:
    """Metadata for one data folder. ``supersedes`` is true if it updates or deletes earlier rows.

    ``keys`` is the approximate number of distinct keys updated or deleted, if measured.
    """

    folder: str
    rows: int
    supersedes: bool
    keys: int | None = None


Writes = tuple[Write, ...]


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version.

    Jobs use ``notes`` to checkpoint their progress atomically with the data they write.
    Appends and merges inherit the previous notes; a replace resets them.
    """

    version: int
    rows_written: int
    writes: Writes
    notes: CommitMetadata = field(default_factory=dict)
    writer: str | None = None

    @property
    def rows_stored(self) -> int:
        """The physical row count of this version, including rows superseded by merges."""
        return sum(write.rows for write in self.writes)

    @property
    def fingerprint(self) -> str:
        """A hash that is equal for two versions only if they reference the same data files."""
        return hashlib.sha256(
            " ".join(write.folder for write in self.writes).encode()
        ).hexdigest()

    def extends(self, base: "Commit") -> bool:
        """Return whether this commit is ``base`` or derives from it by appends and merges only."""
        if base.version == 0:
            return self.version == 0
        return self.writes[: len(base.writes)] == base.writes


class Table:
    """A versioned table. ``seed`` is an optional existing Parquet table to use as version 0.

    Each commit records the ``writer`` name, if given.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        seed: str | None = None,
        writer: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._seed, self._writer = seed, writer
        self._commits = Folder(spark, f"{path}/commits")

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit for a version (default: latest, which is 0 before the first write)."""
        latest = self._commits.count(".json")
        version = latest if version is None else version
        if not 0 <= version <= latest:
            raise MissingTable(f"{self.path} has no version {version}")
        if version:
            return self._load_commit(version)
        return Commit(0, 0, (), {SEEDED_FROM: self._seed} if self._seed else {})

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [
            self._load_commit(version)
            for version in range(1, self.commit().version + 1)
        ]

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._commits.count(".json") > 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of a version (default: latest). Later writes do not affect the result."""
        return self._as_shown(self.stored(version))

    def stored(
        self, version: int | None = None, narrow: ScanFilter | None = None
    ) -> DataFrame:
        """Like ``read``, but include private columns and hidden rows.

        ``narrow`` filters rows by key. It is applied at scan time, before any shuffle needed to
        drop rows superseded by merges.
        """
        commit = self.commit(version)
        if commit.version:
            return self._current_rows(commit.writes, narrow)
        if self._seed is None:
            raise MissingTable(f"{self.path} has not been written")
        seed_df = self.spark.read.schema(build_struct_type(self.spec.columns)).parquet(
            self._seed
        )
        return self._checked(narrow(seed_df) if narrow else seed_df)

    def written_by(self, commit: Commit) -> DataFrame:
        """Return the rows inserted or updated by ``commit``."""
        return self._as_shown(
            self._current_rows(commit.writes[-1:] if commit.rows_written else ())
        )

    def changes_between(
        self, old: Commit, new: Commit
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the added rows and the removed rows (or None). ``new`` must extend ``old``."""
        new_writes = new.writes[len(old.writes) :]
        added_df = self._as_shown(self._current_rows(new_writes))
        if not old.writes or not any(write.supersedes for write in new_writes):
            return added_df, None
        replaced_keys = self._replaced_keys(new_writes)
        scan_filter = None
        if self.spec.partition_by in self.spec.key:
            scan_filter = BatchScope(
                replaced_keys, self.spec.partition_by, self.spec.key
            ).candidates
        old_df = self._current_rows(old.writes, scan_filter)
        return added_df, self._as_shown(
            join_on(old_df, replaced_keys, self.spec.key, "semi", True)
        )

    def create(self) -> "Table":
        """Create the table if it does not exist, as a copy of its seed or otherwise empty."""
        if not self.exists():
            self.restore(0)
        return self

    def truncate(self, notes: CommitMetadata | None = None) -> Commit:
        """Commit a new, empty version."""
        return self._commit_files((), notes or {})

    def restore(self, version: int) -> Commit:
        """Commit a new version with the data and notes of an earlier one."""
        target = self.commit(version)
        if version == 0 and self._seed:
            return self.replace(self.read(0), target.notes)
        return self._commit_files(target.writes, target.notes)

    def replace(self, rows: DataFrame, notes: CommitMetadata | None = None) -> Commit:
        """Overwrite the table with ``rows`` in a new version."""
        return self._write(
            self._checked(rows), Commit(self.commit().version, 0, ()), notes
        )

    def append(self, rows: DataFrame, notes: CommitMetadata | None = None) -> Commit:
        """Append ``rows`` in a new version."""
        return self._write(self._checked(rows), self._base_to_extend(), notes)

    def merge(self, changes: DataFrame, notes: CommitMetadata | None = None) -> Commit:
        """Apply ``changes`` according to ``merge_action``, writing only the change rows.

        An 'insert' appends its row. The 'update' rows for a key replace any existing rows with
        that key. A 'delete' removes the existing rows.
        """
        if not self.spec.key or MERGE_ACTION not in changes.columns:
            raise SchemaMismatch(
                f"a merge into {self.spec.name} needs a key and {MERGE_ACTION}"
            )
        return self._write(
            self._checked(changes, MERGE_ACTION), self._base_to_extend(), notes
        )

    def upsert(self, rows: DataFrame, notes: CommitMetadata | None = None) -> Commit:
        """Insert ``rows``, replacing any existing rows with the same key."""
        return self.merge(rows.withColumn(MERGE_ACTION, lit(UPDATE)), notes)

    def compact(self) -> Commit:
        """Compact all appends and merges into one folder for faster reads."""
        latest = self.commit()
        partition_cols = [self.spec.partition_by] if self.spec.partition_by else []
        return self.replace(
            self.stored(latest.version).hint("rebalance", *partition_cols), latest.notes
        )

    def folders_unused_from(self, version: int) -> list[str]:
        """List data folders not referenced by ``version`` or later, including failed writes."""
        history = self.history()
        referenced = {
            write.folder for c in history if c.version >= version for write in c.writes
        }
        folders = [
            f"{_VERSION}={commit.version}/{attempt}"
            for commit in history
            for attempt in Folder(
                self.spark, self._data(f"{_VERSION}={commit.version}")
            ).names("")
        ]
        return [self._data(folder) for folder in folders if folder not in referenced]

    def _data(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _base_to_extend(self) -> Commit:
        """Return the base commit for an append or merge, compacting first if needed.

        Compaction waits until the table has doubled, keeping the amortized cost per row constant.
        """
        latest = self.create().commit()
        writes = latest.writes
        if (
            len(writes) >= _COMPACT_FROM_WRITES
            and latest.rows_stored >= 2 * writes[0].rows
        ):
            return self.compact()
        return latest

    def _checked(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Add missing private columns as nulls, validate the schema and order columns to match."""
        missing = {
            name: dtype
            for name, dtype in self.spec.private.items()
            if name not in rows.columns
        }
        if missing:
            rows = rows.withColumns(
                {name: lit(None).cast(dtype) for name, dtype in missing.items()}
            )
        expected = [
            (name, dtype.simpleString())
            for name, dtype in self.spec.stored_columns.items()
        ]
        if sorted(
            column for column in rows.dtypes if column[0] not in extra_cols
        ) != sorted(expected):
            raise SchemaMismatch(
                f"{self.spec.name} declares {expected}, but got {rows.dtypes}"
            )
        return rows.select(*self.spec.stored_columns, *extra_cols)

    def _as_shown(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter(self.spec.shown).select(*self.spec.columns)

    def _write(
        self, rows: DataFrame, base: Commit, notes: CommitMetadata | None
    ) -> Commit:
        is_superseding = (
            col(MERGE_ACTION) != INSERT if MERGE_ACTION in rows.columns else lit(False)
        )
        observation, key_metrics = Observation(), []
        if MERGE_ACTION in rows.columns:
            superseded_key_hash = when(is_superseding, xxhash64(*self.spec.key))
            key_metrics = [approx_count_distinct(superseded_key_hash).alias("keys")]
        rows = rows.observe(
            observation,
            count("*").alias("rows"),
            count_if(expr(self.spec.shown)).alias("shown"),
            count_if(is_superseding).alias("superseding"),
            *key_metrics,
        )
        version = base.version + 1
        folder = f"{_VERSION}={version}/attempt=a{uuid.uuid4().hex}"
        rows = self._name_folders(rows)
        writer = rows.write.option("compression", _CODEC)
        writer.parquet(self._data(folder), partitionBy=self.spec.partition_by)
        metrics = observation.get
        write = Write(
            folder, metrics["rows"], metrics["superseding"] > 0, metrics.get("keys")
        )
        new_writes = (write,) if write.rows else ()
        notes = {**base.notes, **(notes or {})}
        writes = base.writes + new_writes
        return self._record(
            Commit(version, metrics["shown"], writes, notes, self._writer)
        )

    def _commit_files(self, writes: Writes, notes: CommitMetadata) -> Commit:
        return self._record(
            Commit(self.commit().version + 1, 0, writes, notes, self._writer)
        )

    def _record(self, commit: Commit) -> Commit:
        self._commits.write_new(
            f"{commit.version:08d}.json", json.dumps(asdict(commit))
        )
        log.info(
            "%s version %d: %d rows written",
            self.path,
            commit.version,
            commit.rows_written,
        )
        return commit

    def _load_commit(self, version: int) -> Commit:
        record = json.loads(self._commits.read_text(f"{version:08d}.json"))
        return Commit(
            **{**record, "writes": tuple(Write(**write) for write in record["writes"])}
        )

    def _current_rows(
        self, writes: Writes, narrow: ScanFilter | None = None
    ) -> DataFrame:
        rows = self._scan(writes, narrow)
        if any(write.supersedes for write in writes):
            rows = rows.filter(~col(MERGE_ACTION).eqNullSafe(DELETE))
        if any(write.supersedes for write in writes[1:]):
            rows = self._not_replaced(rows, writes[1:], narrow)
        return rows.select(*self.spec.stored_columns)

    def _not_replaced(
        self, rows: DataFrame, later_writes: Writes, narrow: ScanFilter | None
    ) -> DataFrame:
        """Drop superseded rows, choosing the join strategy from commit statistics.

        Spark would otherwise shuffle every row before learning how few keys were replaced.
        """
        key_cols = self.spec.key
        replaced_keys = self._replaced_keys(later_writes, narrow)

        def drop_superseded(
            candidates: DataFrame, key_versions: DataFrame
        ) -> DataFrame:
            joined_df = join_on(
                candidates, key_versions, key_cols, "left", match_nulls=True
            )
            is_latest = col(_VERSION) >= coalesce("replaced_in", lit(0))
            return joined_df.filter(is_latest).drop("replaced_in")

        key_count = sum(
            write.keys or write.rows for write in later_writes if write.supersedes
        )
        if key_count > MAX_BROADCAST_KEYS or STRING in map(
            self.spec.stored_columns.get, key_cols
        ):
            return drop_superseded(rows, replaced_keys)
        if key_count <= _KEY_COUNT_THRESHOLD:
            return drop_superseded(rows, broadcast(replaced_keys))
        key_hashes = broadcast(
            replaced_keys.select(xxhash64(*key_cols).alias("_key_hash"))
        )
        unmatched_df, matched_df = (
            rows.join(key_hashes, xxhash64(*key_cols) == col("_key_hash"), how)
            for how in ("anti", "semi")
        )
        return unmatched_df.unionByName(drop_superseded(matched_df, replaced_keys))

    def _replaced_keys(
        self, writes: Writes, narrow: ScanFilter | None = None
    ) -> DataFrame:
        return (
            self._scan(tuple(write for write in writes if write.supersedes), narrow)
            .filter(col(MERGE_ACTION) != INSERT)
            .groupBy(*self.spec.key)
            .agg(F.max(_VERSION).alias("replaced_in"))
        )

    def _scan(self, writes: Writes, narrow: ScanFilter | None) -> DataFrame:
        columns = {
            **self.spec.stored_columns,
            _IN_FULL: STRING,
            MERGE_ACTION: STRING,
            _VERSION: INT,
        }
        if not writes:
            null_struct = lit(None).cast(build_struct_type(columns)).alias("row")
            return self.spark.range(1).select(null_struct).select("row.*").limit(0)
        reader = self.spark.read.schema(build_struct_type(columns)).option(
            "basePath", self._data("")
        )
        rows = self._read_folder_names(
            reader.parquet(*(self._data(w.folder) for w in writes))
        )
        return narrow(rows) if narrow else rows

    def _name_folders(self, rows: DataFrame) -> DataFrame:
        partition_col = self.spec.partition_by
        if self.spec.columns.get(partition_col) != STRING:
            return rows
        value = col(partition_col)
        is_overflow = (octet_length(value) > _MAX_PARTITION_BYTES) | value.rlike(
            r"\A__|\x00"
        )
        sentinel = when(value == "", _EMPTY_PARTITION).when(
            is_overflow, _OTHER_PARTITION
        )
        return rows.withColumns(
            {
                partition_col: sentinel.otherwise(value),
                _IN_FULL: when(is_overflow, value),
            }
        )

    def _read_folder_names(self, rows: DataFrame) -> DataFrame:
        """Decode partition sentinels back to their original values.

        The overflow partition is scanned separately so partition pruning still applies to the rest.
        """
        partition_col = self.spec.partition_by
        if self.spec.columns.get(partition_col) != STRING:
            return rows
        encoded = col(partition_col)
        is_overflow = encoded.eqNullSafe(_OTHER_PARTITION)
        decoded = when(encoded == _EMPTY_PARTITION, "").otherwise(encoded)
        overflow_df = rows.filter(is_overflow).withColumn(partition_col, col(_IN_FULL))
        return (
            rows.filter(~is_overflow)
            .withColumn(partition_col, decoded)
            .union(overflow_df)
        )
