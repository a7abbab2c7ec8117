"""Jobs over stored tables: equal to their SQL, to the streams that keep them, and after restarts."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from compare import assert_same
from pyspark.sql import functions as F
from test_streaming import AVAILABLE_NOW, drop_chunks, run_to_end, sorted_rows

from shopstream.operators import dashboard, order_history, purchases, quarantine
from shopstream.plans import  changes, reports, tables_sql
from shopstream.sources.streams import table_stream
from shopstream.streaming import jobs


def test_buyers_are_the_same_however_small_the_blocks(spark, duck, oracle_tables, monkeypatch):
    monkeypatch.setattr(order_history, "BLOCK", 40)
    assert_same(changes.order_buyer_history_job(spark, oracle_tables), duck, tables_sql.ORDER_BUYER_HISTORY_JOB_SQL)


def test_a_user_version_holds_until_the_next(spark):
    def user(sequence: int, *levels: str):  # made-up changes of one user
        rows = [[("id", "7"), ("user_level", level)] for level in levels]
        return sequence, "ROWDATA", "shop", "user_info", "UPDATE", None, rows

    kind = "sequence long, entry_type string, schema_name string, table_name string, event_type string, executed_at timestamp, rows array<array<struct<name:string,value:string>>>"
    order = (5, "ROWDATA", "shop", "order_info", "INSERT", None, [[("id", "1"), ("user_id", "7")], [("id", "2"), ("user_id", None)]])
    entries = spark.createDataFrame([user(3, "1", "2"), user(3, "1", "2"), order, user(9, "3")], kind)
    versions = order_history.user_versions(entries)
    assert {(r["sequence"], r["user_level"], r["until_sequence"]) for r in versions.collect()} == {(3, "1", 3), (3, "2", 9), (9, "3", None)}
    found = {r["order_id"]: (r["user_sequence"], r["user_level"], r["latest_level"]) for r in order_history.orders_with_buyers(entries, versions).collect()}
    assert found == {"1": (3, "2", "3"), "2": (None, None, None)}
    nothing = entries.where("false")
    assert order_history.orders_with_buyers(nothing, order_history.user_versions(nothing)).count() == 0


def test_common_buyers_are_counted_across_blocks_of_products(monkeypatch):
    monkeypatch.setattr(purchases, "_SIDE", 2)
    baskets = [["a", "b", "c", "d", "e"], ["e", "a"], [], ["c"]]  # made up
    batch = pa.record_batch([pa.array(baskets, pa.list_(pa.string()))], ["skus"])
    got = {tuple(sorted((r["a"], r["b"]))): r["common"] for b in purchases._common_buyers([batch]) for r in b.to_pylist()}
    want = {(x, y): sum(x in s and y in s for s in baskets) for x in "abcde" for y in "abcde" if x <= y}
    assert got == want


def split(spark, tables: str, name: str, watch: str, key: str, chunks: list[int]):
    """Drop chunks of an input table as files into ``watch`` and stream them one by one."""
    source = os.path.join(tables, f"{name}.parquet")
    drop_chunks(spark, source, watch, key, chunks)
    return table_stream(spark, watch, spark.read.parquet(source).schema, 1)


def test_tables_have_no_rows_before_their_first_batch(spark, scratch_dir):
    readers = [jobs.read_active_users, jobs.read_orders, jobs.read_orders_from_changes, jobs.read_users, jobs.read_orders_current, jobs.read_alerts]
    readers += [jobs.read_first_seen, jobs.read_sale_documents, jobs.read_order_states, dashboard.hourly_figures]
    for i, read in enumerate(readers):
        assert read(spark, f"{scratch_dir}/table{i}").count() == 0


def test_dashboard_streams_keep_the_day_tables(spark, sf01, scratch_dir):
    tables, store = sf01.replace("sf0.01", "sf0.001"), f"{scratch_dir}/store"
    for chunks in ([2, 0], [3, 1]):  # late days first, and a restart from the checkpoint between
        posts = split(spark, tables, "log_posts", f"{scratch_dir}/posts", "post_id", chunks)
        run_to_end(jobs.start_startup_store(posts, store, f"{scratch_dir}/c1", trigger=AVAILABLE_NOW))
        records = split(spark, tables, "topic_records", f"{scratch_dir}/records", "broker_ts", chunks)
        run_to_end(jobs.start_order_store(records, store, f"{scratch_dir}/c2", trigger=AVAILABLE_NOW))
    want = reports.dashboard_store_job(spark, tables)
    assert want.count() > 0
    assert sorted_rows(dashboard.hourly_figures(spark, store)) == sorted_rows(want)
    one_day = dashboard.hourly_figures(spark, store, F.col("log_date") == F.lit("2025-12-03").cast("date"))
    assert sorted_rows(one_day) == sorted_rows(want.where("log_date = date'2025-12-03'"))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "log_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_rejected_records_are_collected_once(spark, sf01, scratch_dir):
    tables, collection = sf01.replace("sf0.01", "sf0.001"), f"{scratch_dir}/collection"
    for chunks in ([0, 1, 1], [2, 3]):
        posts = split(spark, tables, "log_posts", f"{scratch_dir}/posts", "post_id", chunks)
        run_to_end(jobs.start_quarantine_collection(quarantine.log_outcomes(posts), collection, f"{scratch_dir}/c1", trigger=AVAILABLE_NOW))
        records = split(spark, tables, "topic_records", f"{scratch_dir}/records", "broker_ts", chunks)
        run_to_end(jobs.start_quarantine_collection(quarantine.order_outcomes(records), collection, f"{scratch_dir}/c2", trigger=AVAILABLE_NOW))
    got = spark.read.parquet(collection).groupBy("source", "log_date", F.col("reason").alias("outcome")).agg(F.count("*").alias("records"))
    want = reports.quarantine_report_job(spark, tables).where("outcome <> 'ok' and source <> 'change'").drop("share")
    assert want.count() > 0 and sorted_rows(got) == sorted_rows(want)
