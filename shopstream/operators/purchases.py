"""What accounts buy: purchases after a coupon, and products bought by the same people."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.text import money
from shopstream.operators import logs
from shopstream.operators.sale_documents import LINE, ORDER, message_states

#: Products on each side of a block of pairs that are counted together.
_SIDE = 1024


def purchases(records: DataFrame) -> DataFrame:
    """One row per order line whose order is known: account, sku_id, bought_at, units, revenue.

    The latest message of each order and line counts; ``bought_at`` is the order's broker time.
    """
    state = F.struct("position", "user_id", "order_id", "sku_id", "sku_num", "order_price")
    latest = message_states(records).groupBy("kind", "id").agg(F.max(state).alias("s"))
    order = latest.where(F.col("kind") == ORDER).select(F.col("id").alias("order_id"), F.col("s.user_id").alias("account"), F.timestamp_micros("s.position.a").alias("bought_at"))
    units = F.coalesce(F.col("s.sku_num").try_cast("bigint"), F.lit(0))
    revenue = F.coalesce(money(F.col("s.order_price")) * units, F.lit(0)).cast("decimal(38,2)")
    line = latest.where(F.col("kind") == LINE).select("s.order_id", "s.sku_id", units.alias("units"), revenue.alias("revenue"))
    return line.join(order, "order_id").drop("order_id")


def coupon_conversion(posts: DataFrame, records: DataFrame, skus: DataFrame) -> DataFrame:
    """Per product whose coupon was taken: takers, the buyers among them afterwards, and their units and revenue.

    An account's first coupon of a product decides; purchases at or after it count.
    """
    events = logs.events(posts).where((F.col("event_id") == "coupon") & logs.non_empty(F.col("uid")) & logs.non_empty(F.col("item_id")))
    taken = events.groupBy(F.col("uid").alias("account"), F.col("item_id").alias("sku_id")).agg(F.min("received_at").alias("taken_at"))
    bought = taken.join(purchases(records), ["account", "sku_id"]).where("bought_at >= taken_at")
    per_account = bought.groupBy("sku_id", "account").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    per_sku = per_account.groupBy("sku_id").agg(F.count("*").alias("buyers"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    names = skus.select(F.col("sku_id").cast("string").alias("sku_id"), "sku_name")
    all_taken = taken.groupBy("sku_id").agg(F.count("*").alias("takers")).join(per_sku, "sku_id", "left").join(names, "sku_id", "left")
    return all_taken.select(
        F.col("sku_id").alias("item_id"),
        "sku_name",
        "takers",
        F.coalesce("buyers", F.lit(0)).alias("buyers"),
        F.coalesce("units", F.lit(0)).alias("units"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )


def _common_buyers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the buyers of every two products in a batch of baskets; a product with itself gives its own buyers.

    Baskets are rows and products columns of a matrix, whose product with itself
    holds all counts, so no pair of one basket is ever written out.
    """
    for batch in batches:
        baskets = batch.column("skus")
        coded = baskets.flatten().dictionary_encode()
        sku, buyer = coded.indices.to_numpy(), np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy())

        def side(first: int, sku=sku, buyer=buyer, n_buyers=len(baskets)) -> np.ndarray:
            here = (sku >= first) & (sku < first + _SIDE)
            bought = np.zeros((n_buyers, _SIDE), np.float32)
            bought[buyer[here], sku[here] - first] = 1
            return bought

        for a in range(0, len(coded.dictionary), _SIDE):
            left = side(a)
            for b in range(a, len(coded.dictionary), _SIDE):
                common = left.T @ (left if a == b else side(b))
                i, j = np.nonzero(np.triu(common) if a == b else common)
                names = [coded.dictionary.take(pa.array(x)) for x in (i + a, j + b)]
                yield pa.record_batch([*names, pa.array(common[i, j].astype(np.int64))], ["a", "b", "common"])


def related_skus(sales: DataFrame, top: int = 10) -> DataFrame:
    """For each product the ``top`` products most often bought by the same people.

    Similarity is the number of common buyers by the root of the product of both
    numbers of buyers; ties go to the smaller id.  Buying again changes nothing.
    A basket has each product once, so its size is bounded by the catalogue.
    """
    baskets = sales.where("sku_id is not null and user_id is not null").groupBy("user_id").agg(F.collect_set("sku_id").alias("skus"))
    counts = baskets.select("skus").mapInArrow(_common_buyers, "a string, b string, common long")
    pairs = counts.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("common").alias("common_buyers"))
    both = F.explode(F.array_distinct(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).alias("p")
    directed = pairs.select(both, "common_buyers").select(F.col("p.a").alias("sku_id"), F.col("p.b").alias("related_sku_id"), "common_buyers")
    # The row of a product with itself holds its buyers, and gives them to all rows of either side.
    own = F.col("sku_id") == F.col("related_sku_id")
    buyers = F.max(F.when(own, F.col("common_buyers")))
    sized = directed.withColumn("n", buyers.over(Window.partitionBy("sku_id"))).withColumn("m", buyers.over(Window.partitionBy("related_sku_id")))
    similarity = F.round(F.col("common_buyers") / F.sqrt(F.col("n") * F.col("m")), 6)
    order = Window.partitionBy("sku_id").orderBy(F.desc("similarity"), "related_sku_id")
    ranked = sized.where(~own).withColumn("similarity", similarity).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("sku_id", "rank", "related_sku_id", "common_buyers", "similarity")
