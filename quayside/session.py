"""Build a Spark session tuned for these jobs. The settings never affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that can only be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A session may run many reports, so cache their generated code and skip capturing expression call sites.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply unless the caller or the cluster has set them.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # One importer or tariff code can account for a third of the rows, so handling join skew is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The sorted history compresses to a few bytes per row, so even one megabyte justifies several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("quayside").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key in DEFAULTS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, DEFAULTS[key])
    return spark
