"""Coupon-abuse alert jobs over the app-log posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import alerts, logs
from shopstream.sources.tables import log_deliveries, log_posts


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.events(log_posts(spark, tables_dir))


def alert_device_windows(
    spark: SparkSession, tables_dir: str, length_s: int = 300, slide_s: int = 5, block_windows: int = 720
) -> DataFrame:
    """Per device and sliding window: coupon accounts and items, event trail, click flag."""
    panes = alerts.block_panes(_events(spark, tables_dir), length_s, slide_s, block_windows=block_windows)
    return alerts.device_windows(panes, length_s, slide_s, block_windows)


def alert_windows(
    spark: SparkSession,
    tables_dir: str,
    length_s: int = 300,
    slide_s: int = 5,
    min_accounts: int = 3,
    block_windows: int = 720,
) -> DataFrame:
    """Every device window meeting the coupon-abuse rule, before throttling."""
    return alerts.alerting_windows(
        _events(spark, tables_dir), length_s, slide_s, min_accounts, block_windows=block_windows
    )


def coupon_alert_job(
    spark: SparkSession,
    tables_dir: str,
    length_s: int = 300,
    slide_s: int = 5,
    min_accounts: int = 3,
    block_windows: int = 720,
) -> DataFrame:
    """Alerts keyed by device and minute; the latest alerting window of the minute wins."""
    hits = alerts.alerting_windows(
        _events(spark, tables_dir),
        length_s,
        slide_s,
        min_accounts,
        order_millis=True,
        block_windows=block_windows,
        last_of_minute=True,
    )
    return alerts.throttle_alerts(hits)


def alert_arrival_time_windows(
    spark: SparkSession,
    tables_dir: str,
    length_s: int = 300,
    slide_s: int = 5,
    min_accounts: int = 3,
    block_size: int = 100_000,
) -> DataFrame:
    """Alerting device windows over the stream's arrival clock instead of the stamped time.

    A late post is windowed with the posts delivered around it, as a job
    windowing by processing time would see it.  Columns as in ``alert_windows``;
    comparing the two shows what late delivery changes.
    """
    posts = log_posts(spark, tables_dir)
    clock = alerts.arrival_clock(posts, block_size)
    evts = logs.events(posts).join(clock, "post_id", "inner")
    return alerts.alerting_windows(evts, length_s, slide_s, min_accounts, time_col="arrival_at")



def coupon_abuse_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accounts that coupon-abuse alerts name, with how often and on how many devices."""
    return alerts.flagged_accounts(coupon_alert_job(spark, tables_dir))


def alert_revision_job(spark: SparkSession, tables_dir: str, wait_s: int = 120) -> DataFrame:
    """How late posts change alerts that are raised ``wait_s`` seconds after each window.

    ``alerts`` of the streaming job are corrected in the same way; this compares
    both states for the whole log, by when each post reached the log topic.
    """
    evts = _events(spark, tables_dir)
    delivered = log_deliveries(spark, tables_dir).groupBy("post_id").agg(F.min("delivered_at").alias("delivered_at"))
    first = alerts.first_alerts(evts.join(delivered, "post_id"), wait_s=wait_s)
    return alerts.alert_revisions(first, coupon_alert_job(spark, tables_dir))
