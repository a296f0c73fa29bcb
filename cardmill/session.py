"""SparkSession factories with configuration tuned for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that adds an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single wide-table job generates more classes than the default of 100, and folds and batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tables with 30 to 100 columns generate huge methods, which the JVM JIT-compiles late or never.
    "spark.sql.codegen.hugeMethodLimit": "4000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_FUSED_FIELDS = "spark.sql.codegen.maxFields"
_MAX_FUSED_FIELDS = 24


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. `master` defaults to the one passed to spark-submit.

    These settings do not affect results, so the jobs also work with any other session.
    """
    builder = SparkSession.builder.appName("cardmill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_wide_row_session(spark: SparkSession) -> SparkSession:
    """Return a session with the config and catalog of `spark` that limits whole-stage codegen to narrow rows.

    Whole-stage codegen processes all columns in one huge method, which the JVM JIT-compiles late or never.
    `spark` is not modified.
    """
    if int(spark.conf.get(_FUSED_FIELDS)) <= _MAX_FUSED_FIELDS:
        return spark
    session = spark.newSession()
    # A builder can add core configs to a running session, such as the checkpoint directory, that `set` would reject.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set(_FUSED_FIELDS, str(_MAX_FUSED_FIELDS))
    session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    return session
