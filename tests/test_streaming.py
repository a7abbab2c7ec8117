"""Streaming jobs give the batch result, also across a stop and restart from the checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from shopstream.plans import activity, alerts, changes, reports
from shopstream.sources.streams import table_stream
from shopstream.streaming import jobs

AVAILABLE_NOW = {"availableNow": True}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sf001(request):
    """The smallest tables, and the small copy with nulls, repeated rows and repeated keys."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


def drop_chunks(spark, src, watch_dir, key, chunks, parts=4):
    """Append rows of ``src`` to ``watch_dir`` in ``parts`` key-ordered chunks; write the given chunk numbers."""
    df = spark.read.parquet(src)
    order = F.unix_micros(F.col(key)) if dict(df.dtypes)[key] == "timestamp" else F.col(key)
    keyed = df.withColumn("_order", order.cast("double"))
    bounds = keyed.approxQuantile("_order", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in chunks:
        lo, hi = edges[i], edges[i + 1]
        part = keyed
        if lo is not None:
            part = part.where(F.col("_order") > lo)
        if hi is not None:
            part = part.where(F.col("_order") <= hi)
        part.drop("_order").coalesce(1).write.mode("append").parquet(watch_dir)


def run_to_end(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination(600)
        assert q.exception() is None


def sorted_rows(df):
    return sorted(rows_of_spark(df)[1], key=repr)


def test_coupon_alert_stream_equals_batch_however_late_posts_come(spark, sf001, scratch_dir):
    src = os.path.join(sf001, "log_posts.parquet")
    schema = spark.read.parquet(src).schema
    watch, state, stored, ckpt = (os.path.join(scratch_dir, d) for d in ("in", "state", "alerts", "ckpt"))
    # Rule with a one-hour window and one-minute slide so the small table alerts.
    params = dict(length_s=3600, slide_s=60, min_accounts=2)

    def run():
        stream = table_stream(spark, watch, schema, 1)
        run_to_end(jobs.start_coupon_alert_job(stream, state, stored, ckpt, trigger=AVAILABLE_NOW, **params))

    assert jobs.read_alerts(spark, stored).count() == 0
    # The later half of the days comes first, so that all other posts are days late.
    drop_chunks(spark, src, watch, "post_id", [2, 0])
    run()
    drop_chunks(spark, src, watch, "post_id", [3, 1])
    # A made-up post after the data moves the clock past the last windows.
    closing = spark.createDataFrame([(10**12, '{"logType":"event","mid":"closing","eventId":"addCart"}')], "post_id long, body string")
    closing = closing.select("post_id", F.to_timestamp(F.lit("2026-01-01 00:00:00")).alias("received_at"), "body")
    closing.coalesce(1).write.mode("append").parquet(watch)
    run()

    batch = alerts.coupon_alert_job(spark, sf001, **params)
    assert batch.count() > 0
    assert sorted_rows(jobs.read_alerts(spark, stored)) == sorted_rows(batch)
    assert jobs.read_alert_revisions(spark, stored).count() >= batch.count()


def test_a_late_click_withdraws_a_stored_alert(spark, scratch_dir):
    watch, state, stored, ckpt = (os.path.join(scratch_dir, d) for d in ("in", "state", "alerts", "ckpt"))
    start = 1_765_000_200

    def run(*events):  # (post_id, second, account, kind), made up
        rows = [(i, start + s, f'{{"logType":"event","mid":"m","uid":"{u}","eventId":"{kind}"}}') for i, s, u, kind in events]
        posts = spark.createDataFrame(rows, "post_id long, s long, body string").select("post_id", F.timestamp_seconds("s").alias("received_at"), "body")
        posts.coalesce(1).write.mode("append").parquet(watch)
        stream = table_stream(spark, watch, posts.schema, 1)
        run_to_end(jobs.start_coupon_alert_job(stream, state, stored, ckpt, trigger=AVAILABLE_NOW))
        return {r["ts"] // 1000 - start: r["uids"] for r in jobs.read_alerts(spark, stored).collect()}

    first = run((1, 0, "a", "coupon"), (2, 10, "b", "coupon"), (3, 250, "c", "coupon"), (4, 9000, "z", "addCart"))
    assert first == {295: ["a", "b", "c"], 300: ["a", "b", "c"]}
    corrected = run((5, 260, "d", "coupon"))
    assert corrected == {295: ["a", "b", "c", "d"], 310: ["b", "c", "d"]}
    assert run((6, 200, "e", "clickItem")) == {}
    outcomes = {r["alert_id"]: r["outcome"] for r in jobs.read_alert_revisions(spark, stored).collect()}
    assert set(outcomes.values()) == {"withdrawn"}


def test_change_capture_stream_equals_batch(spark, sf001, scratch_dir):
    src = os.path.join(sf001, "change_entries.parquet")
    schema = spark.read.parquet(src).schema
    watch = os.path.join(scratch_dir, "in")
    out = os.path.join(scratch_dir, "topics")
    ckpt = os.path.join(scratch_dir, "ckpt")
    drop_chunks(spark, src, watch, "sequence", [0, 1])
    run_to_end(jobs.start_change_capture(table_stream(spark, watch, schema, 1), out, ckpt, trigger=AVAILABLE_NOW))
    drop_chunks(spark, src, watch, "sequence", [2, 3])
    run_to_end(jobs.start_change_capture(table_stream(spark, watch, schema, 1), out, ckpt, trigger=AVAILABLE_NOW))
    streamed = spark.read.parquet(out).select("sequence", "row_index", "topic", "value")
    batch = changes.change_capture_job(spark, sf001)
    assert sorted_rows(streamed) == sorted_rows(batch)


def test_user_dimension_stream_and_active_user_compaction(spark, sf001, scratch_dir):
    src = os.path.join(sf001, "change_entries.parquet")
    schema = spark.read.parquet(src).schema
    watch = os.path.join(scratch_dir, "in")
    users = os.path.join(scratch_dir, "users")
    drop_chunks(spark, src, watch, "sequence", [0, 1, 2, 3])
    run_to_end(jobs.start_user_dimension(table_stream(spark, watch, schema, 1), users, os.path.join(scratch_dir, "c"), trigger=AVAILABLE_NOW))
    assert sorted_rows(jobs.read_users(spark, users)) == sorted_rows(changes.user_dimension_job(spark, sf001))

    posts_src = os.path.join(sf001, "log_posts.parquet")
    posts_watch = os.path.join(scratch_dir, "posts")
    table = os.path.join(scratch_dir, "active_users")
    drop_chunks(spark, posts_src, posts_watch, "post_id", [0, 1, 2, 3])
    posts = table_stream(spark, posts_watch, spark.read.parquet(posts_src).schema, 1)
    run_to_end(jobs.start_dau_job(posts, table, os.path.join(scratch_dir, "q"), os.path.join(scratch_dir, "c2"), trigger=AVAILABLE_NOW))
    compacted = os.path.join(scratch_dir, "compacted")
    jobs.compact_active_users(spark, table, compacted, ["2025-12-01", "2025-12-02"])
    got = spark.read.parquet(compacted).select(*jobs.ACTIVE_USER_COLUMNS)
    want = activity.dau_job(spark, sf001).where(F.col("log_date").isin("2025-12-01", "2025-12-02"))
    assert got.count() > 0
    assert sorted_rows(got.withColumn("log_date", F.col("log_date").cast("date"))) == sorted_rows(want)


def test_orders_current_stream_equals_batch_and_replays_cleanly(spark, sf001, scratch_dir):
    src = os.path.join(sf001, "change_entries.parquet")
    schema = spark.read.parquet(src).schema
    watch = os.path.join(scratch_dir, "in")
    table = os.path.join(scratch_dir, "orders")
    drop_chunks(spark, src, watch, "sequence", [0, 1])
    run_to_end(jobs.start_orders_current(table_stream(spark, watch, schema, 1), table, os.path.join(scratch_dir, "c"), trigger=AVAILABLE_NOW))
    drop_chunks(spark, src, watch, "sequence", [2, 3])
    # The same changes again, as a replay after a capture restart would deliver them.
    drop_chunks(spark, src, watch, "sequence", [2, 3])
    run_to_end(jobs.start_orders_current(table_stream(spark, watch, schema, 1), table, os.path.join(scratch_dir, "c"), trigger=AVAILABLE_NOW))
    assert sorted_rows(jobs.read_orders_current(spark, table)) == sorted_rows(changes.orders_current_from_changes(spark, sf001))


def test_preview_prints_batches(spark, sf001, scratch_dir):
    src = os.path.join(sf001, "skus.parquet")
    spark.read.parquet(src).write.parquet(os.path.join(scratch_dir, "part"))
    stream = table_stream(spark, os.path.join(scratch_dir, "part"), spark.read.parquet(src).schema)
    q = jobs.start_preview(stream, "sku_preview", rows=5, trigger=AVAILABLE_NOW)
    q.awaitTermination(120)
    assert q.exception() is None and q.lastProgress["numInputRows"] > 0


def test_orders_from_changes_stream_equals_batch(spark, sf001, scratch_dir):
    src = os.path.join(sf001, "change_entries.parquet")
    schema = spark.read.parquet(src).schema
    watch = os.path.join(scratch_dir, "in")
    table = os.path.join(scratch_dir, "orders")
    quarantine = os.path.join(scratch_dir, "quarantine")
    ckpt = os.path.join(scratch_dir, "c")
    drop_chunks(spark, src, watch, "sequence", [0, 1])
    run_to_end(jobs.start_orders_from_changes(table_stream(spark, watch, schema, 1), table, quarantine, ckpt, trigger=AVAILABLE_NOW))
    drop_chunks(spark, src, watch, "sequence", [2, 3])
    run_to_end(jobs.start_orders_from_changes(table_stream(spark, watch, schema, 1), table, quarantine, ckpt, trigger=AVAILABLE_NOW))
    want = changes.order_ingest_from_changes(spark, sf001)
    got = jobs.read_orders_from_changes(spark, table).select(*want.columns)
    assert sorted_rows(got) == sorted_rows(want)


def test_first_seen_stream_gives_new_devices(spark, sf001, scratch_dir):
    src = os.path.join(sf001, "log_posts.parquet")
    schema = spark.read.parquet(src).schema
    watch = os.path.join(scratch_dir, "in")
    table = os.path.join(scratch_dir, "first_seen")
    ckpt = os.path.join(scratch_dir, "c")
    drop_chunks(spark, src, watch, "post_id", [0, 1])
    run_to_end(jobs.start_first_seen(table_stream(spark, watch, schema, 1), table, ckpt, trigger=AVAILABLE_NOW))
    drop_chunks(spark, src, watch, "post_id", [2, 3])
    run_to_end(jobs.start_first_seen(table_stream(spark, watch, schema, 1), table, ckpt, trigger=AVAILABLE_NOW))
    firsts = jobs.read_first_seen(spark, table)
    got = firsts.groupBy(F.col("first_day").alias("log_date")).agg(F.count("*").alias("new_devices"))
    assert sorted_rows(got) == sorted_rows(activity.new_devices(spark, sf001))
    cards = activity.activity_cards(spark, sf001, "2025-12-02", first_seen_dir=table)
    assert sorted_rows(cards) == sorted_rows(activity.activity_cards(spark, sf001, "2025-12-02"))
    totals = reports.report_totals(spark, sf001, "2025-12-02", first_seen_dir=table)
    assert sorted_rows(totals) == sorted_rows(reports.report_totals(spark, sf001, "2025-12-02"))


def test_posts_far_behind_the_newest_position_are_published_once(spark, scratch_dir):
    from shopstream.sources.streams import kafka_position

    watch, out, ckpt = (os.path.join(scratch_dir, d) for d in ("posts", "out", "ckpt"))
    schema = "post_id long, received_at timestamp, body string"
    # Offset 7 of partitions 0 and 1, made up here, then copies and much lower positions in later batches.
    rows = spark.createDataFrame([(p, 7) for p in (0, 1)], "p int, o long")
    same_offset = [r[0] for r in rows.select(kafka_position(F.col("p"), F.col("o"))).collect()]
    assert len(set(same_offset)) == 2
    for batch in ([9_000_000, *same_offset], [9_000_000, 1, 2], [2, 3, same_offset[0]]):
        posts = spark.createDataFrame([(i, '{"logType":"event"}' if i % 2 else "cut {") for i in batch], "post_id long, body string")
        posts.selectExpr("post_id", "timestamp_seconds(1765000000) received_at", "body").coalesce(1).write.mode("append").parquet(watch)
        run_to_end(jobs.start_log_intake(table_stream(spark, watch, spark.read.schema(schema).parquet(watch).schema, 1), out, ckpt, trigger=AVAILABLE_NOW))
    every = {9_000_000, *same_offset, 1, 2, 3}
    rejected = [r[0] for r in spark.read.parquet(os.path.join(out, "quarantine")).select("post_id").collect()]
    assert sorted(rejected) == sorted(i for i in every if i % 2 == 0)
    assert spark.read.text(os.path.join(out, "topics")).count() == sum(i % 2 for i in every)
