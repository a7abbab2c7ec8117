"""Batch jobs that write their results: the sale index and the daily sale-detail table.

Both replace exactly the ``dt`` partitions they rebuild (dynamic partition
overwrite) and leave every other day untouched, so a rerun for a day is
idempotent.  A failed write raises and fails the run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shopstream.operators import changes, orders
from shopstream.plans.changes import sale_daily_rollup_job
from shopstream.plans.sales import sale_detail_export_job
from shopstream.sources.sinks import overwrite_partitions, write_batch_version
from shopstream.sources.tables import change_entries


def export_sale_index_day(spark: SparkSession, tables_dir: str, index_dir: str, day: str) -> int:
    """Type one warehouse day into the searchable record and replace that day in the index.

    Returns the number of rows written for the day.
    """
    rows = sale_detail_export_job(spark, tables_dir, day)
    overwrite_partitions(rows, index_dir, ["dt"])
    return spark.read.parquet(index_dir).where(F.col("dt").cast("string") == F.lit(day)).count()


def rebuild_sale_detail(spark: SparkSession, tables_dir: str, warehouse_dir: str, days: list[str] | None = None) -> None:
    """Rebuild the daily sale-detail table from captured changes, replacing the rebuilt days."""
    rows = sale_daily_rollup_job(spark, tables_dir)
    if days:
        rows = rows.where(F.col("dt").isin(days))
    overwrite_partitions(rows, warehouse_dir, ["dt"])


def ingest_orders_from_changes(
    spark: SparkSession, tables_dir: str, orders_dir: str, quarantine_dir: str, batch_id: int
) -> None:
    """Upsert order inserts from the change log into the orders table, keyed by id.

    Rejected rows (no id, bad create_time) go to the quarantine with their
    reason.  The batch is written as version ``batch_id``; readers take the
    highest (sequence, row_index) per id.
    """
    rows = changes.inserted_orders(change_entries(spark, tables_dir))
    reason = orders.captured_order_reject_reason(F.col("id"), F.col("create_time"))
    staged = rows.withColumn("reason", reason).persist()
    good = staged.where(F.col("reason").isNull())
    write_batch_version(orders.prepare_orders(good, keep=["sequence", "row_index"]), orders_dir, batch_id)
    bad = staged.where(F.col("reason").isNotNull()).select("sequence", "row_index", "id", "create_time", "reason")
    write_batch_version(bad, quarantine_dir, batch_id)
    staged.unpersist()
