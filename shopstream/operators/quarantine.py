"""What became of each input record of the log, order and change streams: accepted, or rejected with a reason.

All three give the same columns: source, position and row_index (which record
it is), log_date, outcome (``ok`` or the first reason that applies) and record (its text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.times import utc_date
from shopstream.operators import changes, logs, orders
from shopstream.sources.streams import kafka_position

OK = "ok"


def _outcomes(rows: DataFrame, source: str, position: Column, row_index: Column, at: str, reason: Column, record: Column) -> DataFrame:
    return rows.select(
        F.lit(source).alias("source"), position.cast("long").alias("position"), row_index.cast("int").alias("row_index"),
        utc_date(F.col(at)).alias("log_date"), F.coalesce(reason, F.lit(OK)).alias("outcome"), record.alias("record"),
    )


def log_outcomes(posts: DataFrame) -> DataFrame:
    """Every app-log post, dated by its receive time."""
    parsed = logs.body_fields(posts, [("log_type", "logType"), ("uid", "uid")], keep=("post_id", "received_at", "body"))
    return _outcomes(parsed, "log", F.col("post_id"), F.lit(0), "received_at", logs.reject_reason(), F.col("body"))


def order_outcomes(records: DataFrame) -> DataFrame:
    """Every order message, dated by its broker time."""
    bound = orders.bound_messages(records, orders.ORDER_TOPIC, ["id", "create_time"])
    reason = orders.order_reject_reason(F.col("is_object"), F.col("id"), F.col("create_time"))
    position = kafka_position(F.col("kafka_partition"), F.col("msg_offset"))
    return _outcomes(bound, "order", position, F.lit(0), "broker_ts", reason, F.col("value"))


def change_outcomes(entries: DataFrame) -> DataFrame:
    """Every captured insert of an order, dated by when it was executed."""
    rows = changes.inserted_orders(entries)
    reason = orders.captured_order_reject_reason(F.col("id"), F.col("create_time"))
    record = F.to_json(F.struct(*changes.ORDER_INFO_FIELDS))
    return _outcomes(rows, "change", F.col("sequence"), F.col("row_index"), "executed_at", reason, record)


def outcome_shares(outcomes: DataFrame) -> DataFrame:
    """Records and their share of the day, per source, log_date and outcome; a repeated record counts once."""
    once = outcomes.select("source", "position", "row_index", "log_date", "outcome").distinct()
    counts = once.groupBy("source", "log_date", "outcome").agg(F.count("*").alias("records"))
    # One row per source, day and outcome.
    day = Window.partitionBy("source", "log_date")
    return counts.withColumn("share", F.col("records") / F.sum("records").over(day))
