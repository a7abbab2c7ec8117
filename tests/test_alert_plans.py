"""How the alert jobs move their events, and that it leaves out no alert."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from shopstream.operators import alerts, logs
from shopstream.plans import alerts as jobs


def made_up_posts(spark, n=500):
    """Events made up for these tests, on devices dense and sparse, with copies."""
    rng = random.Random(11)
    rows = []
    for i in range(n):
        kind = "clickItem" if rng.random() < 0.01 else rng.choice(["coupon", "coupon", "addCart"])
        body = {"logType": "event", "mid": f"d{rng.choice([0, 0, 0, 1, 2])}", "uid": f"u{rng.randrange(6)}", "eventId": kind, "itemId": rng.randrange(9)}
        rows.append((i, 1_765_000_200 + rng.choice([rng.randrange(900), rng.randrange(15000)]), json.dumps(body)))
    posts = spark.createDataFrame(rows + rows[:20], "post_id long, s long, body string")
    return posts.select("post_id", F.timestamp_seconds("s").alias("received_at"), "body")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    posts = made_up_posts(spark)
    posts.write.parquet(f"{folder}/log_posts.parquet")
    posts.select("post_id", F.col("received_at").alias("delivered_at")).write.parquet(f"{folder}/log_deliveries.parquet")
    return folder


@pytest.mark.parametrize(
    ("job", "times"),
    [
        (jobs.alert_revision_job, 2),  # alerts as first raised, and as they are in the end
        (jobs.coupon_alert_job, 1),
        (jobs.alert_windows, 1),
        (jobs.coupon_abuse_accounts_job, 1),
        (jobs.alert_device_windows, 1),
    ],
)
def test_events_are_shuffled_and_sorted_by_device_once(spark, tables, job, times):
    plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(mid#") == times
    assert plan.count("Sort [mid#") == times


@pytest.mark.parametrize(("length", "slide", "block"), [(300, 5, 720), (300, 5, 7), (120, 50, 2), (90, 7, 5)])
def test_alerts_equal_those_of_all_windows(spark, length, slide, block):
    evts = logs.events(made_up_posts(spark))
    last = alerts.alerting_windows(evts, length, slide, block_windows=block, last_of_minute=True)
    windows = alerts.device_windows_fanout(alerts.device_panes(evts, length, slide), length, slide)
    every = alerts.alert_columns(windows.where(alerts.alert_rule(F.col("coupon_uids"), F.col("browsed"))))
    want = sorted(map(tuple, alerts.throttle_alerts(every).collect()))
    assert want and sorted(map(tuple, alerts.throttle_alerts(last).collect())) == want
    assert last.count() < every.count()


def test_grouped_events_stay_in_all_shuffle_partitions(spark, tables):
    # Merged by their shuffled bytes, these few events would all be grouped in one task.
    partitions = jobs.alert_windows(spark, tables).rdd.getNumPartitions()
    assert partitions == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1


def test_flagged_accounts_need_no_items_or_events_of_alerts(spark, tables):
    plan = jobs.coupon_abuse_accounts_job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    latest = [line for line in plan.splitlines() if "max_by(" in line]
    assert latest and not any("item_ids" in line or "events" in line for line in latest)


def test_revisions_need_no_items_or_events_of_alerts(spark, tables):
    plan = jobs.alert_revision_job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    gathered = [line for line in plan.splitlines() if "collect_set(" in line or "collect_list(" in line]
    assert gathered and not any(name in line for line in gathered for name in ("item_id", "post_id", "trail"))


@pytest.mark.parametrize("min_accounts", [1, 2, 3])
def test_devices_alert_from_the_number_of_accounts_that_the_rule_asks_for(spark, min_accounts):
    # Made up for this test: device d<n> has n accounts, some in the same pane, and coupons without an account.
    rows = [(f"d{n}", None if i % 5 == 4 else f"u{i % n}" if n else None, i // 2) for n in range(5) for i in range(24)]
    evts = spark.createDataFrame(rows, "mid string, uid string, s long").select(
        F.monotonically_increasing_id().alias("post_id"), F.timestamp_seconds(F.col("s") + 1_765_000_200).alias("received_at"),
        "mid", "uid", F.lit("coupon").alias("event_id"), F.lit(None).cast("string").alias("item_id"),
    )
    found = {r.mid for r in alerts.alerting_windows(evts, min_accounts=min_accounts).select("mid").distinct().collect()}
    assert found == {f"d{n}" for n in range(min_accounts, 5)}


def test_runs_are_found_without_gathering_the_rows_ahead(spark, tables):
    # A range frame would be computed anew at each row, from all panes of the window.
    plan = jobs.alert_device_windows(spark, tables)._jdf.queryExecution().executedPlan().toString()
    framed = [line for line in plan.splitlines() if "RangeFrame" in line]
    assert framed and all("collect_list(" in line and "min(" not in line for line in framed)
