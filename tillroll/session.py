"""SparkSession setup for the CLI, and helpers for inspecting a session's configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Lets Spark delete a checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Raw lines compress well and cost more to parse than to read, so small splits pay off.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording Python call sites adds several JVM round trips to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tillroll").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE won't resize, at least one per core."""
    conf_key = "spark.sql.shuffle.partitions"
    num_cores = spark.sparkContext.defaultParallelism
    # Spark's default of 200 partitions is too many for a single machine.
    if is_local(spark) and spark.conf.get(conf_key, None) is None:
        return num_cores
    return max(int(spark.conf.get(conf_key)), num_cores)
