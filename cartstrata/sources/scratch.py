"""Scratch space that outlives any executor, under the cluster's ``spark.checkpoint.dir``."""

import re
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartstrata.sources.files import Folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is shared by all executors and deleted on application exit."""
    return Folder(spark, _get_shared_root(spark)).new_temporary_child(
        f"cartstrata-{label}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in scratch space and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, which determine whether a later join can broadcast the data.
    """
    path = f"{create_scratch_folder(df.sparkSession, 'rows')}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and let Spark delete its shuffle files immediately.

    Otherwise they stay on the executors' disks until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    # Local mode runs on a single machine, so the system temp directory is sufficient.
    return Path(tempfile.gettempdir()).as_uri()
