"""Active-user jobs over the app-log posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import activity, logs, purchases, sessions
from shopstream.plans import DEFAULT_CUT, DEFAULT_DAY
from shopstream.sources.day_tables import written_once
from shopstream.sources.tables import log_posts, skus, topic_records


def _startups(spark: SparkSession, tables_dir: str, require_uid: bool = True) -> DataFrame:
    return logs.startups(log_posts(spark, tables_dir), require_uid=require_uid)


def dau_total(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Distinct accounts that started the app on ``day``."""
    return activity.dau_total(_startups(spark, tables_dir), day)


def dau_by_hour(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Accounts by the hour of their first startup on ``day``."""
    return activity.dau_by_hour(_startups(spark, tables_dir), day)


def dau_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active accounts, launches and devices for every day."""
    return activity.dau_daily_series(_startups(spark, tables_dir))


def dau_hour_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's first-startup counts as a sparse hour -> count map."""
    return activity.dau_hour_map(_startups(spark, tables_dir))


def new_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices first seen on each day."""
    return activity.new_devices(_startups(spark, tables_dir, require_uid=False))


def new_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose first startup falls on each day, with that day's active accounts."""
    return activity.new_accounts(_startups(spark, tables_dir))


def activity_cards(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, first_seen_dir: str | None = None
) -> DataFrame:
    """Launches, active accounts and new devices against the day before.

    ``first_seen_dir`` names a device first-seen table kept by the streaming
    job; without it the first days come from all startups.
    """
    firsts = None
    if first_seen_dir:
        firsts = spark.read.parquet(first_seen_dir).groupBy("mid").agg(F.min("first_day").alias("first_day"))
    return activity.activity_cards(spark, _startups(spark, tables_dir, require_uid=False), day, firsts)


def hourly_active_cumulative(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Cumulative active accounts through each hour of ``day``."""
    return activity.hourly_active_cumulative(spark, _startups(spark, tables_dir), day)


def dau_unseen_users(spark: SparkSession, tables_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Startups after ``cut`` of accounts not yet seen that day."""
    return activity.dau_unseen_users(_startups(spark, tables_dir), cut)


def dau_first_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's first-arriving startup per day."""
    return activity.dau_first_arrival(_startups(spark, tables_dir))


def dau_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily-active-user table: each account's earliest startup of each day."""
    return activity.active_users(logs.startups(log_posts(spark, tables_dir), require_uid=True))


def approx_dau_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily active accounts from HyperLogLog sketches (about 0.4% relative error)."""
    return activity.approx_dau_daily(_startups(spark, tables_dir))


def approx_hourly_actives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct accounts and devices per hour from HyperLogLog sketches, any log kind."""
    fields = [("log_type", "logType"), ("uid", "uid"), ("mid", "mid")]
    parsed = logs.body_fields(log_posts(spark, tables_dir), fields, keep=("received_at",))
    return activity.approx_hourly_actives(parsed.where(F.col("is_object") & F.col("log_type").isNotNull()))


def account_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the accounts first seen on each day started the app again on each later day."""
    return activity.account_retention(_startups(spark, tables_dir))


def app_session_job(spark: SparkSession, tables_dir: str, gap_s: int = 1800) -> DataFrame:
    """Every app session with its length, page path and actions."""
    posts = written_once(sessions.session_posts(log_posts(spark, tables_dir)), "session-posts")
    return sessions.app_sessions(posts, gap_s)


def coupon_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, how many accounts took its coupon, how many then bought it, and what they spent."""
    return purchases.coupon_conversion(log_posts(spark, tables_dir), topic_records(spark, tables_dir), skus(spark, tables_dir))
