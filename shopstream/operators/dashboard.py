"""The dashboard's day tables: first startups of accounts and devices, and orders by creation day.

Each is kept current by batches of raw input, and the hourly figures of any day
come from these tables alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.text import money
from shopstream.functions.times import local_date, local_hour, utc_hour
from shopstream.operators import logs, orders
from shopstream.sources.day_tables import DAY, read_days, upsert_days

ACCOUNTS = "uid string, first_at timestamp"
DEVICES = "mid string, first_at timestamp"
ORDERS = "id string, create_hour string, total_amount decimal(18,2), broker_ts timestamp, kafka_partition int, msg_offset long"


def store_startups(posts: DataFrame, store_dir: str, batch_id: int) -> None:
    """Add a batch of app-log posts: each account's first startup of a day, and each device's first of all.

    Startups without an account are kept under the empty one, so that their day exists.
    """
    starts = logs.startups(posts).select(DAY, "mid", F.coalesce("uid", F.lit("")).alias("uid"), F.col("received_at").alias("first_at")).persist()
    upsert_days(starts.select(DAY, "uid", "first_at"), f"{store_dir}/accounts", ACCOUNTS, [DAY, "uid"], F.col("first_at"), batch_id)
    devices = starts.where(logs.non_empty(F.col("mid"))).select(DAY, "mid", "first_at")
    upsert_days(devices, f"{store_dir}/devices", DEVICES, ["mid"], F.col("first_at"), batch_id)
    starts.unpersist()


def store_orders(records: DataFrame, store_dir: str, batch_id: int) -> None:
    """Add a batch of topic messages: each order's latest accepted message, on its creation day."""
    bound = orders.bound_messages(records, orders.ORDER_TOPIC, ["id", "create_time", "total_amount"])
    accepted = bound.where(orders.order_reject_reason(F.col("is_object"), F.col("id"), F.col("create_time")).isNull())
    rows = accepted.select(
        local_date(F.col("create_time")).alias(DAY), "id", local_hour(F.col("create_time")).alias("create_hour"),
        money(F.col("total_amount")).alias("total_amount"), *orders.MESSAGE_KEYS,
    )
    upsert_days(rows, f"{store_dir}/orders", ORDERS, ["id"], F.struct(*orders.MESSAGE_KEYS), batch_id, newest=True)


def hourly_figures(spark: SparkSession, store_dir: str, days: Column | None = None) -> DataFrame:
    """24 rows for each stored day that ``days``, a condition on ``log_date``, selects (default: all).

    Columns: log_date, hour, dau, new_devices, orders and order_amount, 0 where there are none.
    """
    zero = F.lit(0).cast("long")
    amount, no_amount = F.col("total_amount"), F.lit(0).cast("decimal(18,2)")

    def figures(table: str, schema: str, hour: Column, dau: Column, new_devices: Column, count: Column, total: Column) -> DataFrame:
        rows = read_days(spark, f"{store_dir}/{table}", schema, days)
        return rows.select(DAY, hour.alias("hour"), dau.alias("dau"), new_devices.alias("new_devices"), count.alias("orders"), total.alias("order_amount"))

    first_hour = utc_hour(F.col("first_at"))
    all_rows = figures("accounts", ACCOUNTS, first_hour, (F.col("uid") != "").cast("long"), zero, zero, no_amount)
    all_rows = all_rows.union(figures("devices", DEVICES, first_hour, zero, F.lit(1).cast("long"), zero, no_amount))
    all_rows = all_rows.union(figures("orders", ORDERS, F.col("create_hour"), zero, zero, F.lit(1).cast("long"), F.coalesce(amount, no_amount)))
    sums = all_rows.groupBy(DAY, "hour").agg(*[F.sum(c).alias(c) for c in ("dau", "new_devices", "orders", "order_amount")])
    # One row per day and hour: a small table.
    hours = F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0")))
    grid = sums.select(DAY).distinct().select(DAY, hours.alias("hour"))
    filled = [F.coalesce(c, zero).alias(c) for c in ("dau", "new_devices", "orders")]
    return grid.join(sums, [DAY, "hour"], "left").select(
        DAY, "hour", *filled, F.coalesce("order_amount", no_amount).cast("decimal(18,2)").alias("order_amount")
    )
