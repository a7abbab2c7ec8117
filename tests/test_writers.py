"""Writing jobs replace only the partitions they rebuild."""

from __future__ import annotations

import os
from shopstream.plans.writers import  rebuild_sale_detail


def test_rollup_rebuild_keeps_other_days(spark, sf01, scratch_dir):
    table = os.path.join(scratch_dir, "sale_detail")
    rebuild_sale_detail(spark, sf01, table)
    before = spark.read.parquet(table).groupBy("dt").count().collect()
    rebuild_sale_detail(spark, sf01, table, days=["2025-12-10"])
    after = spark.read.parquet(table).groupBy("dt").count().collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
