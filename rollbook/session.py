"""SparkSession builder with the configuration that the jobs are tuned for."""

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # A larger codegen cache lets multi-pass jobs reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # No session-scoped JARs are used, and artifact isolation slows code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing call sites and full plan strings makes large rule sets slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.dataFrameQueryContext.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("rollbook").config(
        map=SPARK_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
