"""Spark session settings the jobs are written for.

Adaptive query execution re-plans joins and partition counts from runtime
sizes (broadcasting a side only when its measured size is under the
threshold) and splits skewed join partitions.  All dates and hours are
computed in UTC from epoch values, so the session zone does not change
results; UTC is still set so timestamps print as stored.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shopstream", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the defaults above; ``conf`` overrides them.

    On a cluster leave ``master`` unset and set ``spark.checkpoint.dir`` to a
    shared folder (the global ranking checkpoints its sorted rows there).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
