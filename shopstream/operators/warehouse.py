"""Daily sale-detail rollup: captured orders, lines, users and skus to one row
per (day, user, sku).

Plan shape: lines are joined to their orders on the order id (both sides are
large and keyed by id, so this is a shuffle join that AQE may re-plan), then
aggregated to (dt, user_id, sku_id) before the sku and user dimensions are
joined, so the dimension joins see the aggregated, much smaller side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import money
from shopstream.functions.times import is_local_datetime, local_date
from shopstream.operators.changes import current_users, latest_by_id, table_rows

ROLLUP_COLUMNS = [
    "dt",
    "user_id",
    "sku_id",
    "user_gender",
    "user_level",
    "order_price",
    "sku_name",
    "sku_tm_id",
    "sku_category1_id",
    "sku_category2_id",
    "sku_category3_id",
    "sku_category1_name",
    "sku_category2_name",
    "sku_category3_name",
    "spu_id",
    "sku_num",
    "order_count",
    "order_amount",
]


def sale_daily_rollup(entries: DataFrame, skus: DataFrame) -> DataFrame:
    """Build the daily sale-detail table from the change log and the sku dimension."""
    order_rows = table_rows(entries, "order_info", ["INSERT"], ["id", "user_id", "create_time"])
    order_rows = order_rows.where(is_local_datetime(F.col("create_time")))
    orders = latest_by_id(order_rows, ["id", "user_id", "create_time"]).select(
        F.col("id").alias("order_id"),
        "user_id",
        F.date_format(local_date(F.col("create_time")), "yyyy-MM-dd").alias("dt"),
    )
    line_fields = ["id", "order_id", "sku_id", "order_price", "sku_num"]
    lines = latest_by_id(table_rows(entries, "order_detail", ["INSERT"], line_fields), line_fields)
    lines = lines.select(
        "order_id",
        "sku_id",
        F.coalesce(F.col("sku_num").try_cast("bigint"), F.lit(0)).alias("num"),
        F.coalesce(money(F.col("order_price")), F.lit(0).cast("decimal(18,2)")).alias("price"),
    )
    joined = lines.join(orders, "order_id", "inner")
    agg = joined.groupBy("dt", "user_id", "sku_id").agg(
        F.sum("num").cast("long").alias("sku_num"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum(F.col("price") * F.col("num")).cast("decimal(18,2)").alias("order_amount"),
    )
    dims = skus.select(
        F.col("sku_id").cast("string").alias("sku_key"),
        F.col("price").alias("order_price"),
        "sku_name",
        F.col("tm_id").cast("string").alias("sku_tm_id"),
        F.col("category1_id").cast("string").alias("sku_category1_id"),
        F.col("category2_id").cast("string").alias("sku_category2_id"),
        F.col("category3_id").cast("string").alias("sku_category3_id"),
        F.col("category1_name").alias("sku_category1_name"),
        F.col("category2_name").alias("sku_category2_name"),
        F.col("category3_name").alias("sku_category3_name"),
        F.col("spu_id").cast("string").alias("spu_id"),
    )
    with_sku = agg.join(dims, agg["sku_id"] == dims["sku_key"], "inner").drop("sku_key")
    users = current_users(entries).select(
        F.col("user_id").alias("uid_key"), F.col("gender").alias("user_gender"), "user_level"
    )
    full = with_sku.join(users, with_sku["user_id"] == users["uid_key"], "left").drop("uid_key")
    return full.select(*ROLLUP_COLUMNS)
