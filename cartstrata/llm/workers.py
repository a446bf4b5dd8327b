"""Set up a Spark session's Python workers to run this library's code."""

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from cartstrata.sources.files import Folder
from cartstrata.sources.scratch import create_scratch_folder

_PACKAGE = "cartstrata"
_ARCHIVE = "cartstrata-sources.zip"
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark rejects a second file with the same name, so concurrent jobs must be serialized.
_SHIP_SOURCES_LOCK = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the sources, and cap Arrow batch size and thread count unless already configured.

    Text batches reach Spark's 64 MB default, and each task holds several copies off-heap.
    In local mode, each task would also start one BLAS thread per machine core.
    """
    task_cores = spark.conf.get("spark.task.cpus", "1")
    spark.sparkContext.environment.setdefault("OMP_NUM_THREADS", task_cores)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "3m")
    with _SHIP_SOURCES_LOCK:
        _ship_sources(spark)


def _ship_sources(spark: SparkSession) -> None:
    """Ship the library as a zip so executors can import it without installing it. Idempotent."""
    sc = spark.sparkContext
    if any(path.endswith(_ARCHIVE) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    folder = Folder(spark, create_scratch_folder(spark, "sources"))
    folder.write_new(_ARCHIVE, buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{_ARCHIVE}")


def _iter_module_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
