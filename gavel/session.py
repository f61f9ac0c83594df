"""SparkSession factory with the default configuration that the jobs are tuned for."""

from pyspark.sql import SparkSession

SPARK_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Ad hoc SQL is not salted, so it relies on AQE to split joins skewed by a popular item.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Recurring loads use more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("gavel").config(
        map=SPARK_DEFAULTS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
