"""SparkSession setup for running jobs locally. On a cluster, pass your own session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Tune the JVM for batch throughput rather than short GC pauses.
_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


def create_local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local session tuned for ``cores`` and local disks, applying config ``overrides``."""
    defaults = {
        "spark.driver.defaultJavaOptions": _JVM_OPTIONS,
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("cartstrata")
    return builder.config(map={**defaults, **(overrides or {})}).getOrCreate()
