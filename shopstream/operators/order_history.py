"""Captured orders beside what else the change log says: their buyer at that time, their lines and their payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import money
from shopstream.operators.changes import changed_rows, inserted_orders, latest_by_id, row_map, table_rows
from shopstream.operators.logs import non_empty
from shopstream.operators.nearest import with_nearest

#: Log positions in one block; a user's changes and orders in it are sorted together.
BLOCK = 1_000_000


def _block() -> Column:
    return F.floor(F.col("place.sequence") / F.lit(BLOCK))


def user_versions(entries: DataFrame) -> DataFrame:
    """Every version of each user: user_id, sequence, row_index, user_level, gender, until_sequence.

    A version holds for later sequences up to ``until_sequence``, that of the user's
    next version; NULL marks the latest one.  Deletes end no version.
    """
    rows = table_rows(entries, "user_info", ["INSERT", "UPDATE"], ["id", "user_level", "gender"])
    rows = rows.where(non_empty(F.col("id"))).select(F.col("id").alias("user_id"), "sequence", "row_index", "user_level", "gender")
    placed = rows.distinct().withColumn("place", F.struct("sequence", "row_index"))
    return with_nearest(placed, "user_id", _block(), "place", "sequence", "until_sequence", after=True).drop("place")


def orders_with_buyers(entries: DataFrame, versions: DataFrame) -> DataFrame:
    """Each inserted order with its buyer's level and gender at its place in the log, and the latest level.

    ``versions`` comes from :func:`user_versions`.  The last version before the
    order's entry counts; without one its columns are NULL.
    """
    fields = ["id", "user_id", "total_amount"]
    orders = latest_by_id(inserted_orders(entries, fields), fields)
    version = F.struct("sequence", "user_level", "gender")
    placed = versions.select("user_id", F.struct("sequence", "row_index").alias("place"), version.alias("version"))
    # An order comes before the users that its own entry changes.
    at = F.struct("sequence", F.lit(-1).alias("row_index"))
    asked = orders.select("user_id", at.alias("place"), F.struct("id", "total_amount").alias("order"))
    both = placed.unionByName(asked, allowMissingColumns=True)
    found = with_nearest(both, "user_id", _block(), "place", "version", "buyer").where("order is not null")
    latest = versions.where("until_sequence is null").select("user_id", F.col("user_level").alias("latest_level"))
    return found.join(latest, "user_id", "left").select(
        F.col("order.id").alias("order_id"),
        "user_id",
        "place.sequence",
        money(F.col("order.total_amount")).alias("total_amount"),
        F.col("buyer.sequence").alias("user_sequence"),
        "buyer.user_level",
        F.col("buyer.gender").alias("user_gender"),
        "latest_level",
    )


def order_reconciliation(entries: DataFrame) -> DataFrame:
    """Each inserted order with the sums of its lines and payments, and what its own amount lacks or exceeds.

    Orders, lines and payments become rows of one shape, so two exchanges do: one
    finds the latest row of each id, one adds up by order, partly before it.
    Amounts that are no numbers count 0 in sums; an order's own one is then NULL, as are its gaps.
    """
    tables = F.col("table_name").isin("order_info", "order_detail", "payment_info") & (F.col("event_type") == "INSERT")
    deletes = (F.col("table_name") == "order_info") & (F.col("event_type") == "DELETE")
    read = changed_rows(entries.where(tables | deletes)).withColumn("row", row_map(F.col("row")))
    fields = ["id", "order_id", "total_amount", "order_price", "sku_num"]
    rows = read.select("table_name", "event_type", "sequence", "row_index", *[F.col("row")[f].alias(f) for f in fields])
    newest = F.max(F.struct("sequence", "row_index", *fields[1:])).alias("r")
    latest = rows.where(non_empty(F.col("id"))).groupBy("table_name", "event_type", "id").agg(newest)
    deleted, amount = F.col("event_type") == "DELETE", money(F.col("r.total_amount"))
    own = (F.col("table_name") == "order_info") & ~deleted
    goods = money(F.col("r.order_price")) * F.col("r.sku_num").try_cast("bigint")
    parts = latest.select(
        F.when(F.col("table_name") == "order_info", F.col("id")).otherwise(F.col("r.order_id")).alias("order_id"),
        own.alias("own"),
        deleted.alias("deleted"),
        F.when(own, amount).alias("order_amount"),
        F.when(F.col("table_name") == "order_detail", goods).alias("goods"),
        F.when(F.col("table_name") == "payment_info", amount).alias("paid"),
    )

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(18,2)")

    per_order = parts.groupBy("order_id").agg(
        F.max("own").alias("own"),
        F.max("order_amount").alias("order_amount"),
        total("goods").alias("lines_amount"),
        total("paid").alias("paid_amount"),
        F.max("deleted").alias("deleted"),
    )
    gaps = [(F.col("order_amount") - F.col(f"{c}_amount")).cast("decimal(18,2)").alias(f"{c}_gap") for c in ("lines", "paid")]
    return per_order.where("own").select("order_id", "order_amount", "lines_amount", "paid_amount", *gaps, "deleted")
