"""A Spark session with the settings the claims job is tuned for.

Adaptive execution re-plans joins and partition counts from run-time sizes (broadcasting a
side only when its measured size is under the threshold, splitting skewed partitions), which
is what the operators rely on instead of hard-coded join strategies.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TUNING = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "claimscope", **conf: str) -> SparkSession:
    """Create or reuse a session with the job's settings; ``conf`` adds or overrides settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**TUNING, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
