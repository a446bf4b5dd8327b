"""Test versioned tables and scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from cartstrata.schemas import INT, STRING, TableSpec
from cartstrata.sources import table as table_module
from cartstrata.sources.files import Folder
from cartstrata.sources.scratch import materialize
from cartstrata.sources.table import MissingTable, SchemaMismatch
from tests.support import assert_rows_equal, create_dataframe, settings

NOTES_SPEC = TableSpec(
    "silver", "notes", {"id": INT, "shelf": STRING}, "shelf", key=("id",)
)
CHANGES_SCHEMA = "id int, shelf string, merge_action string"


@pytest.fixture
def table(lake):
    return lake.table(NOTES_SPEC)


def test_reading_missing_table_or_version_raises(table):
    with pytest.raises(MissingTable):
        table.read()
    assert_rows_equal(table.create().read(), [])
    with pytest.raises(MissingTable):
        table.read(2)


@pytest.mark.parametrize(
    "schema", ["id long, shelf string", "id int", "id int, shelf string, extra int"]
)
def test_write_rejects_schema_mismatch(spark, table, schema):
    with pytest.raises(SchemaMismatch):
        table.replace(create_dataframe(spark, schema, []))


def test_columns_resolve_by_name_and_partition_values_round_trip(spark, table):
    partition_values = [
        None,
        "",
        " ",
        "007",
        "a/b=c%",
        "Ü",
        "%" * 64,
        "x" * 300,
        "a\0",
        "__EMPTY_TEXT__",
    ]
    commit = table.replace(
        create_dataframe(
            spark, "shelf string, id int", [(value, 1) for value in partition_values]
        )
    )
    assert commit.rows_written == len(partition_values)
    assert_rows_equal(table.read(), [(1, value) for value in partition_values])


def test_reads_are_snapshot_isolated_and_versions_can_be_restored(spark, table):
    first_commit = table.replace(create_dataframe(spark, NOTES_SPEC, [(1, "a")]))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", col("id") + 1))
    assert_rows_equal(snapshot_df, [(1, "a")])
    assert_rows_equal(table.read(), [(2, "a")])
    table.restore(first_commit.version)
    assert_rows_equal(table.read(), [(1, "a")])


def test_failed_write_preserves_last_committed_version(spark, table):
    table.replace(create_dataframe(spark, NOTES_SPEC, [(1, "a")]))
    failing_col = when(col("id") < 3, "b").otherwise(raise_error("disk gone"))
    failing_df = spark.range(4, numPartitions=4).select(
        col("id").cast("int"), failing_col.alias("shelf")
    )
    with pytest.raises(Exception, match="disk gone"):
        table.replace(failing_df)
    assert_rows_equal(table.read(), [(1, "a")])


def test_merge_upsert_and_changes_between_versions(spark, table):
    first_commit = table.replace(
        create_dataframe(spark, NOTES_SPEC, [(1, "a"), (1, "b"), (2, "a"), (None, "a")])
    )
    changes = [(1, "c", "update"), (2, None, "delete"), (3, "a", "insert")]
    table.merge(create_dataframe(spark, CHANGES_SCHEMA, changes))
    assert_rows_equal(table.read(), [(1, "c"), (3, "a"), (None, "a")])
    table.append(create_dataframe(spark, NOTES_SPEC, [(2, "back")]))
    last_commit = table.upsert(
        create_dataframe(spark, NOTES_SPEC, [(None, "z"), (3, "z")])
    )
    assert_rows_equal(table.read(), [(1, "c"), (2, "back"), (3, "z"), (None, "z")])

    added, removed = table.changes_between(first_commit, last_commit)
    assert_rows_equal(
        table.read(first_commit.version).exceptAll(removed).union(added),
        table.read().collect(),
    )


def test_small_writes_are_compacted(spark, table, monkeypatch):
    monkeypatch.setattr(table_module, "_COMPACT_FROM_WRITES", 3)
    for i in range(4):
        table.upsert(create_dataframe(spark, NOTES_SPEC, [(i // 2, str(i))]))
    assert len(table.commit().writes) == 2
    assert_rows_equal(table.read(), [(0, "1"), (1, "3")])


def test_second_writer_cannot_overwrite_commit(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_new("commit", "first")
    with pytest.raises(FileExistsError):
        folder.write_new("commit", "second")
    assert folder.read_text("commit") == "first"


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    conf_overrides = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with settings(spark, conf_overrides):
        materialized_df = materialize(spark.range(3))
    assert all(
        tmp_path in Path(file.removeprefix("file:")).parents
        for file in materialized_df.inputFiles()
    )
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])
