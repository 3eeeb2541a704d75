"""Spark session builder with defaults tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # An iterative job generates more classes than the default cache holds, and would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes building a plan ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The jobs also run on any caller-provided session."""
    builder = SparkSession.builder.appName("dinelens").config(
        map={**_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
