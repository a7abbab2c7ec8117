"""The nearest earlier or later value for each row of a key, without one task per key.

A window over a key alone sorts all its rows in one task.  Here a key is cut into
blocks: windows look inside a block, and what a block takes over from others comes
from a table with one row per key and block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_nearest(rows: DataFrame, key: str, block: Column, place: str, value: str, name: str, after: bool = False) -> DataFrame:
    """Add ``name``: the last value that isn't NULL in the rows before this one (``after``: the first behind it).

    Only rows with the same ``key`` count, in the order of ``place``, which ``block``
    must follow: it never falls where ``place`` grows.  Rows with a NULL key get
    values from their own block only.
    """

    def order(column: str) -> Column:
        return F.col(column).desc() if after else F.col(column).asc()

    def before(window) -> Column:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    cut = rows.withColumn("_block", block)
    at = F.when(F.col(value).isNotNull(), F.col(place))
    pick = F.min_by if after else F.max_by
    blocks = cut.groupBy(key, "_block").agg(pick(value, at).alias("_of_block"))
    earlier = F.last("_of_block", ignorenulls=True).over(before(Window.partitionBy(key).orderBy(order("_block"))))
    carried = blocks.select(key, "_block", earlier.alias("_carried")).where("_carried is not null")
    inside = F.last(value, ignorenulls=True).over(before(Window.partitionBy(key, "_block").orderBy(order(place))))
    near = cut.withColumn("_inside", inside).join(carried, [key, "_block"], "left")
    return near.select(*rows.columns, F.coalesce("_inside", "_carried").alias(name))
