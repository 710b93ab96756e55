"""SparkSession setup for the CLI and scripts. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Jobs rebuild the same few query plans for every batch, so cache the generated code and skip
    # recording a Python call site for each column.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, object] | None = None) -> SparkSession:
    """Get or create a SparkSession. ``settings`` take precedence over the defaults."""
    merged_settings = DEFAULT_SETTINGS | dict(settings or {})
    return (
        SparkSession.builder.appName("ordertally")
        .config(map=merged_settings)
        .getOrCreate()
    )
