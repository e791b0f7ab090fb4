"""SparkSession setup for the CLI and tests. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One product or partner can account for a third of a table. Split skewed join partitions even
    # if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are small, so a task can hold one per product and avoid sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Iterative models write one checkpoint per iteration; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One dashboard run generates more classes than the default codegen cache holds, and with
    # artifact isolation each streaming query would compile its own.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# In local mode, tasks are few and short, and memory allocation takes much of their runtime.
LOCAL_SPARK_CONF = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
        "-XX:NewSize=1g -XX:MaxNewSize=1g -XX:+AlwaysPreTouch -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "2m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("quayside").config(map=SPARK_CONF)
    if master:
        builder = builder.master(master)
    if master and master.partition("[")[0] == "local":
        builder = builder.config(map=LOCAL_SPARK_CONF)
    return builder.config(map=dict(overrides or {})).getOrCreate()
