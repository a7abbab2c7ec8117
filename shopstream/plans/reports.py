"""Dashboard report jobs combining app logs and order messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import dashboard, logs, orders, quarantine, reports
from shopstream.plans import DEFAULT_DAY
from shopstream.sources.day_tables import new_table_folder
from shopstream.sources.tables import change_entries, log_posts, topic_records


def report_totals(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, first_seen_dir: str | None = None
) -> DataFrame:
    """Active accounts, new devices and order amount cards for ``day``.

    ``first_seen_dir`` names a device first-seen table kept by the streaming
    job; without it the first days come from all startups.
    """
    starts = logs.startups(log_posts(spark, tables_dir))
    revenue = orders.revenue_orders(topic_records(spark, tables_dir))
    firsts = None
    if first_seen_dir:
        firsts = spark.read.parquet(first_seen_dir).groupBy("mid").agg(F.min("first_day").alias("first_day"))
    return reports.report_totals(starts, revenue, day, firsts)


def report_hourly(
    spark: SparkSession, tables_dir: str, id: str = "dau", day: str = DEFAULT_DAY
) -> DataFrame:
    """Today's and yesterday's hourly series for 'dau' or 'order_amount'."""
    reports.check_hourly_id(id)
    starts = logs.startups(log_posts(spark, tables_dir))
    revenue = orders.revenue_orders(topic_records(spark, tables_dir))
    return reports.hourly_values(starts, revenue, id, day)


def report_hourly_dense(
    spark: SparkSession, tables_dir: str, id: str = "dau", day: str = DEFAULT_DAY
) -> DataFrame:
    """The hourly comparison filled to all 24 hours with zeros."""
    return reports.hourly_dense(spark, report_hourly(spark, tables_dir, id, day))


def dashboard_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day's hourly figures, served from day tables that are built from the raw input.

    The streaming jobs keep the same tables current (``start_startup_store``, ``start_order_store``).
    """
    store = new_table_folder(spark, "dashboard")
    dashboard.store_startups(log_posts(spark, tables_dir), store, 0)
    dashboard.store_orders(topic_records(spark, tables_dir), store, 0)
    return dashboard.hourly_figures(spark, store)


def quarantine_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many log, order and change records of each day were accepted, or rejected for which reason."""
    outcomes = quarantine.log_outcomes(log_posts(spark, tables_dir))
    outcomes = outcomes.union(quarantine.order_outcomes(topic_records(spark, tables_dir)))
    return quarantine.outcome_shares(outcomes.union(quarantine.change_outcomes(change_entries(spark, tables_dir))))
