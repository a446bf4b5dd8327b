"""A durable record of completed work that lets a job resume after a restart."""

from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from cartstrata.sources.files import Folder

_SUFFIX = ".done"


class CompletionLedger:
    """Tracks each completed unit of work with an empty marker file."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def finished(self) -> set[str]:
        return {unquote(name) for name in self._folder.names(_SUFFIX)}

    def record(self, name: str) -> None:
        self._folder.write_new(quote(name, safe="") + _SUFFIX, "")
