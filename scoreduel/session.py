"""SparkSession configuration for the CLI and tests. The library itself works with any session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # The JVM does not JIT-compile larger methods, which whole-stage codegen would produce when parsing a wide tape.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder configured with ``SETTINGS``. The master and resources are left to ``spark-submit``."""
    return SparkSession.builder.appName("scoreduel").config(map=SETTINGS)
