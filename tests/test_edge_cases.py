"""Hand-built edge cases for the operators, with small rows made up for each test."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from shopstream.functions.text import camel_case, mask_name, mask_phone, search_tokens, share_text
from shopstream.functions.times import is_local_datetime, previous_day
from shopstream.operators import activity, alerts, logs, orders, reports

POSTS = "post_id long, received_at timestamp, body string"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def posts_df(spark, rows):
    return spark.createDataFrame(rows, POSTS)


def startup(uid, mid="m1", extra=""):
    return json.dumps({"logType": "startup", "uid": uid, "mid": mid}) if not extra else extra


def event(mid, uid, kind, item=None):
    body = {"logType": "event", "mid": mid, "uid": uid, "eventId": kind}
    if item is not None:
        body["itemId"] = item
    return json.dumps(body)


# --- scalar functions -------------------------------------------------------


def test_mask_name_and_phone(spark):
    df = spark.createDataFrame([("Alice", "13812345678"), ("A", "1381234567899"), ("", "12345"), (None, None)], "n string, p string")
    out = df.select(mask_name(F.col("n")).alias("n"), mask_phone(F.col("p")).alias("p")).collect()
    assert [(r.n, r.p) for r in out] == [("A**", "138****5678"), ("A**", "138****5678"), ("**", "****"), (None, None)]


def test_camel_case(spark):
    df = spark.createDataFrame([("order_info_info",), ("id",), ("consignee_tel",), ("a__b_",), ("Create_TIME",)], "n string")
    got = [r[0] for r in df.select(camel_case(F.col("n"))).collect()]
    assert got == ["orderInfoInfo", "id", "consigneeTel", "aB", "createTime"]


def test_share_text_rounds_half_to_even_on_exact_ratio(spark):
    df = spark.createDataFrame([(0, 8), (1, 8), (3, 8), (8, 8), (1, 200), (3, 200), (5, 0)], "c long, t long")
    got = [r[0] for r in df.select(share_text(F.col("c"), F.col("t"))).collect()]
    assert got == [".00", ".12", ".38", "1.00", ".00", ".02", None]


def test_search_tokens(spark):
    df = spark.createDataFrame([("小米Play 手机 4GB",), ("8GB+128GB",), ("USB-C",), ("-- !",), (None,)], "s string")
    got = [r[0] for r in df.select(search_tokens(F.col("s"))).collect()]
    assert got == [["小", "米", "play", "手", "机", "4gb"], ["8gb", "128gb"], ["usb", "c"], [], None]


def test_local_datetime_validation(spark):
    df = spark.createDataFrame(
        [("2019-02-30 01:00:00",), ("2024-02-29 23:59:59",), ("2025-12-32 00:00:00",), ("2025-12-01 24:00:00",), ("2025-12-01T01:00:00",), (None,)],
        "s string",
    )
    assert [r[0] for r in df.select(is_local_datetime(F.col("s"))).collect()] == [False, True, False, False, False, False]


def test_previous_day_crosses_leap_day():
    assert previous_day("2024-03-01") == dt.date(2024, 2, 29)


# --- logs ---------------------------------------------------------------------


def test_log_routing_and_rejects(spark):
    # Made-up posts: one per logType case plus broken bodies.
    rows = [
        (1, ts("2025-12-10 01:00:00"), '{"logType":"event","mid":"m","uid":"1","eventId":"coupon"}'),
        (2, ts("2025-12-10 01:00:01"), '{"logType":"startup","mid":"m","uid":"1","ts":5}'),
        (3, ts("2025-12-10 01:00:02"), '  {"logType":"other","mid":"m","uid":"2"}\n'),
        (4, ts("2025-12-10 01:00:03"), '{"mid":"m","uid":"3"}'),
        (5, ts("2025-12-10 01:00:04"), '{"logType":"startup","mid":"m"'),
        (6, ts("2025-12-10 01:00:05"), '{"logType":"Startup ","mid":"m","uid":""}'),
        (6, ts("2025-12-10 01:00:05"), '{"logType":"Startup ","mid":"m","uid":""}'),
    ]
    p = posts_df(spark, rows)
    routed = {r.post_id: r for r in logs.routed_logs(p).collect()}
    assert {k: v.topic for k, v in routed.items()} == {1: "event", 2: "startup", 3: "startup", 6: "startup"}
    stamped = json.loads(routed[2].value)
    assert stamped["ts"] == routed[2].ts and stamped["ts"] != 5 and stamped["uid"] == "1"
    rejects = {r.post_id: r.reason for r in logs.log_rejects(p).collect()}
    assert rejects == {4: "no_log_type", 5: "bad_json", 6: "no_uid"}


def test_event_values_written_as_text(spark):
    rows = [(1, ts("2025-12-10 01:00:00"), '{"logType":"event","mid":"m","uid":7,"eventId":"coupon","itemId":17,"pageId":null}')]
    r = logs.event_records(posts_df(spark, rows)).collect()[0]
    assert (r.uid, r.item_id, r.page_id, r.log_hour) == ("7", "17", None, "01")


# --- active users -------------------------------------------------------------


def test_first_startup_counts_in_its_hour(spark):
    rows = [
        (1, ts("2025-12-10 11:00:00"), startup("u1", "m2")),
        (2, ts("2025-12-10 09:10:00"), startup("u1", "m1")),
    ]
    starts = logs.startups(posts_df(spark, rows), require_uid=True)
    assert [tuple(r) for r in activity.dau_by_hour(starts, "2025-12-10").collect()] == [("09", 1)]
    table = activity.active_users(starts).collect()
    assert len(table) == 1 and table[0].mid == "m1" and table[0].log_hour == "09"


def test_midnight_gives_one_row_per_day(spark):
    rows = [(1, ts("2025-12-10 23:59:59"), startup("u1")), (2, ts("2025-12-11 00:00:01"), startup("u1"))]
    table = activity.active_users(logs.startups(posts_df(spark, rows), require_uid=True)).collect()
    assert sorted(r.log_date for r in table) == [dt.date(2025, 12, 10), dt.date(2025, 12, 11)]


def test_first_arrival_keeps_earliest_post_not_earliest_time(spark):
    rows = [(1, ts("2025-12-10 10:00:00"), startup("u1", "a")), (2, ts("2025-12-10 09:00:00"), startup("u1", "b"))]
    starts = logs.startups(posts_df(spark, rows), require_uid=True)
    assert activity.dau_first_arrival(starts).collect()[0].mid == "a"
    assert activity.active_users(starts).collect()[0].mid == "b"


def test_dense_hours_fill_zeros(spark):
    rows = [(1, ts("2025-12-10 09:30:00"), startup("u1"))]
    starts = logs.startups(posts_df(spark, rows))
    empty_orders = spark.createDataFrame([], "id string, user_id string, province_id string, total_amount decimal(18,2), create_date date, create_hour string")
    hourly = reports.hourly_values(starts, empty_orders, "dau", "2025-12-10")
    dense = reports.hourly_dense(spark, hourly).collect()
    assert len(dense) == 24
    assert [r.hour for r in dense if r.today != 0] == ["09"]
    assert sum(1 for r in dense if r.today == 0 and r.yesterday == 0) == 23
    with pytest.raises(ValueError):
        reports.hourly_values(starts, empty_orders, "visits", "2025-12-10")


def test_cards_change_is_null_without_yesterday(spark):
    rows = [(1, ts("2025-12-10 09:30:00"), startup("u1")), (2, ts("2025-12-10 10:30:00"), startup("u2", "m2"))]
    cards = {r.card: r for r in activity.activity_cards(spark, logs.startups(posts_df(spark, rows)), "2025-12-10").collect()}
    assert (cards["launches"].today, cards["launches"].yesterday, cards["launches"].change) == (2, 0, None)
    assert cards["new_devices"].today == 2


# --- alerts -----------------------------------------------------------------


def alert_posts(spark, extra=()):
    base = ts("2025-12-10 00:00:00")
    rows = [
        (1, base + dt.timedelta(seconds=10), event("d", "a", "coupon", 1)),
        (2, base + dt.timedelta(seconds=20), event("d", "b", "coupon", 2)),
        (3, base + dt.timedelta(seconds=30), event("d", "c", "coupon", 2)),
    ]
    return posts_df(spark, rows + list(extra))


def test_three_accounts_alert_in_56_windows_and_6_minutes(spark):
    evts = logs.events(alert_posts(spark))
    hits = alerts.alerting_windows(evts).collect()
    ends = sorted(r.window_end for r in hits)
    assert len(hits) == 56
    assert ends[0] == ts("2025-12-10 00:00:35") and ends[-1] == ts("2025-12-10 00:05:10")
    assert hits[0].uids == ["a", "b", "c"] and hits[0].item_ids == ["1", "2"]
    throttled = alerts.throttle_alerts(alerts.alerting_windows(evts)).collect()
    minute0 = int(ts("2025-12-10 00:00:00").replace(tzinfo=dt.timezone.utc).timestamp()) // 60
    assert sorted(r.alert_id for r in throttled) == [f"d_{minute0 + m}" for m in range(6)]


def test_click_cancels_alert(spark):
    click = [(4, ts("2025-12-10 00:00:15"), event("d", "e", "clickItem"))]
    assert alerts.alerting_windows(logs.events(alert_posts(spark, click))).count() == 0


def test_two_accounts_do_not_alert(spark):
    base = ts("2025-12-10 00:00:00")
    rows = [(i, base + dt.timedelta(seconds=10 * i), event("d", "ab"[i % 2], "coupon")) for i in range(1, 4)]
    assert alerts.alerting_windows(logs.events(posts_df(spark, rows))).count() == 0


def test_window_end_is_exclusive(spark):
    base = ts("2025-12-10 00:00:00")
    rows = [(1, base, event("d", "a", "coupon")), (2, base + dt.timedelta(minutes=2), event("d", "b", "coupon")),
            (3, base + dt.timedelta(minutes=5), event("d", "c", "coupon"))]
    assert alerts.alerting_windows(logs.events(posts_df(spark, rows))).count() == 0


def test_runs_equal_fanout_on_random_events(spark):
    # Made-up events on a few devices, dense and sparse, with re-delivered copies.
    rng = random.Random(7)
    base = ts("2025-12-10 00:00:00")
    rows = []
    for i in range(600):
        t = base + dt.timedelta(seconds=rng.choice([rng.randint(0, 900), rng.randint(0, 20000)]))
        kind = rng.choice(["coupon", "coupon", "coupon", "addCart", "clickItem", None])
        body = {"logType": "event", "mid": rng.choice(["d0", "d0", "d1", "d2", None]), "uid": rng.choice(["1", "2", "3", "4", None])}
        if kind:
            body["eventId"] = kind
        rows.append((i, t, json.dumps(body)))
    rows += rows[:30]
    evts = logs.events(posts_df(spark, rows))
    for length, slide, block in [(300, 5, 720), (300, 5, 3), (120, 50, 2)]:
        panes = alerts.device_panes(evts, length, slide)
        fast = alerts.device_windows(panes, length, slide, block)
        brute = alerts.device_windows_fanout(panes, length, slide)
        assert sorted(map(tuple, fast.collect()), key=repr) == sorted(map(tuple, brute.collect()), key=repr)


def test_arrival_clock_is_prefix_maximum(spark):
    rng = random.Random(3)
    base = ts("2025-12-10 00:00:00")
    rows = [(i, base + dt.timedelta(seconds=i * 10 - (rng.randint(0, 3000) if rng.random() < 0.1 else 0)), "{}") for i in range(300)]
    clock = {r.post_id: r.arrival_at for r in alerts.arrival_clock(posts_df(spark, rows + rows[:5]), block_size=17).collect()}
    running = None
    for pid, received, _ in rows:
        running = received if running is None else max(running, received)
        assert clock[pid] == running


# --- changes and orders ------------------------------------------------------

ENTRY = "sequence long, entry_type string, table_name string, event_type string, executed_at timestamp, rows array<array<struct<name:string,value:string>>>"


def test_lenient_binding_and_latest_message(spark):
    msgs = spark.createDataFrame(
        [
            ("order_info", 0, 1, ts("2025-12-10 00:00:01"), None, '{"id":"7","totalAmount":"12.50","user_id":10,"create_time":"2025-12-10 09:00:00"}'),
            ("order_info", 0, 2, ts("2025-12-10 00:00:02"), None, '{"ID":"7","TOTAL_AMOUNT":"abc","totalAmount":"13.75","createTime":"2025-12-10 10:00:00"}'),
            ("order_info", 1, 1, ts("2025-12-10 00:00:03"), None, '{"id":"8","createTime":"2019-02-30 01:00:00"}'),
            ("order_info", 1, 2, ts("2025-12-10 00:00:04"), None, '{"id":""'),
        ],
        "topic string, kafka_partition int, msg_offset long, broker_ts timestamp, msg_key string, value string",
    )
    o = orders.prepare_orders(orders.latest_orders(msgs)).collect()
    assert len(o) == 1
    assert (o[0].id, str(o[0].total_amount), o[0].create_hour, o[0].user_id) == ("7", "13.75", "10", None)
    first = orders.prepare_orders(orders.latest_orders(msgs.where("msg_offset = 1 and kafka_partition = 0"))).collect()[0]
    assert (str(first.total_amount), first.user_id) == ("12.50", "10")
    assert {r.msg_offset: r.reason for r in orders.order_rejects(msgs).collect()} == {1: "bad_create_time", 2: "bad_json"}
    empty_day = orders.order_amount_total(orders.revenue_orders(msgs), "2025-12-01").collect()[0]
    assert (empty_day.order_amount, empty_day.orders) == (0, 0)


# --- sale search --------------------------------------------------------------


# --- approximate counts against exact ones -------------------------------------


def test_approximate_counts_within_three_percent(spark, sf01):
    posts = spark.read.parquet(os.path.join(sf01, "log_posts.parquet"))
    starts = logs.startups(posts, require_uid=True)
    approx = {r.log_date: r.dau_estimate for r in activity.approx_dau_daily(starts).collect()}
    exact = {r.log_date: r.dau for r in activity.dau_daily_series(starts).collect()}
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.03 * n


def test_stamp_replaces_client_ts_in_every_spelling(spark):
    from shopstream.functions.json_fields import stamped_object_text

    # Made-up bodies: an escaped key, a nested ts, and no ts at all.
    rows = [('{"\\u0074s": 5, "a": 1}',), ('  {"a": {"ts": 1}}\n',), ('{"a":"x"}',)]
    got = [json.loads(r[0]) for r in spark.createDataFrame(rows, "b string").select(stamped_object_text(F.col("b"), "ts", F.lit(9))).collect()]
    assert got == [{"a": 1, "ts": 9}, {"a": {"ts": 1}, "ts": 9}, {"ts": 9, "a": "x"}]


def test_stamped_posts_are_one_line_and_keep_the_later_of_equal_keys(spark):
    # Made-up bodies: a client ts with a repeated key, and line breaks between tokens.
    bodies = ['{"logType":"event","ts":1,"a":1,"a":"2"}', '{"logType":"event",\r\n"a":"x\\ny"\n}']
    rows = [(i, ts("2025-12-10 00:00:01"), b) for i, b in enumerate(bodies)]
    got = {r.post_id: r.value for r in logs.routed_logs(posts_df(spark, rows)).collect()}
    assert json.loads(got[0]) == {"logType": "event", "a": "2", "ts": 1765324801000}
    assert json.loads(got[1]) == {"logType": "event", "a": "x\ny", "ts": 1765324801000}
    assert not any(c in v for v in got.values() for c in "\r\n")


def test_a_log_type_of_any_json_type_is_routed(spark):
    # Made-up log types; only null counts as none.
    kinds = ["5", "-1.5", "true", '{"a":1}', "[1]", '"5"', '"{"', '"event"', "null"]
    rows = [(i, ts("2025-12-10 00:00:01"), f'{{"logType":{k}}}') for i, k in enumerate(kinds)]
    got = {r.post_id: (r.topic, r.reason) for r in logs.stamp_and_route(posts_df(spark, rows)).collect()}
    assert got == dict.fromkeys(range(7), ("startup", None)) | {7: ("event", None), 8: (None, "no_log_type")}


def test_text_is_json_only_if_it_is_one_object(spark):
    # Made-up bodies: what follows or breaks an object, and objects that only look broken.
    broken = ['{"logType":"event"}}', '{"logType":"event"} {"a":1}', '{"logType":"event"},{"a":1}', '{"logType":"event","a":{"b":1}', '[{"logType":"event"}]', '{"logType":"event",}', '{"logType":"a}', ""]
    whole = ['{"logType":"event"}', ' {"logType":"event","a":"}{"}\r\n', '{"logType":"event","a":{}}']
    rows = [(i, ts("2025-12-10 00:00:01"), body) for i, body in enumerate([*broken, *whole, "{ }"])]
    got = {r.post_id: r.reason for r in logs.stamp_and_route(posts_df(spark, rows)).collect()}
    assert got == dict.fromkeys(range(8), "bad_json") | dict.fromkeys(range(8, 11)) | {11: "no_log_type"}
    assert {r.post_id for r in logs.events(posts_df(spark, rows)).collect()} == {8, 9, 10}
    fields = orders.bound_fields(spark.createDataFrame([(i, b) for i, _, b in rows], "i int, value string"), ["log_type"])
    assert {r.i for r in fields.where("is_object").collect()} == {8, 9, 10, 11}


def test_numbers_come_as_plain_decimals_and_are_parsed_once(spark):
    # Made-up values; text that looks like a parser's number stays as it is.
    value = '{"id":12345678.9,"userId":1e3,"totalAmount":1e-7,"img_url":"1.0E7","tradeBody":25,"province_id":2.50}'
    fields = ["id", "user_id", "total_amount", "img_url", "trade_body", "province_id"]
    bound = orders.bound_fields(spark.createDataFrame([(value,)], "value string"), fields)
    assert tuple(bound.select(fields).first()) == ("12345678.9", "1000", "0.0000001", "1.0E7", "25", "2.5")
    wanted = bound.where("is_object and id > '1' and user_id is not null").select("id")
    assert wanted._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_hourly_estimates_within_three_percent(spark, sf01):
    posts = spark.read.parquet(os.path.join(sf01, "log_posts.parquet"))
    typed = logs.body_fields(posts, [("log_type", "logType"), ("uid", "uid"), ("mid", "mid")], keep=("received_at",))
    typed = typed.where(F.col("log_type").isNotNull())
    approx = {(r.log_date, r.log_hour): (r.accounts_estimate, r.devices_estimate) for r in activity.approx_hourly_actives(typed).collect()}
    uid = F.when(F.col("uid") != "", F.col("uid"))
    mid = F.when(F.col("mid") != "", F.col("mid"))
    keys = [F.to_date("received_at").alias("log_date"), F.date_format("received_at", "HH").alias("log_hour")]
    exact = typed.groupBy(*keys).agg(F.count_distinct(uid).alias("a"), F.count_distinct(mid).alias("d")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        a, d = approx[(r.log_date, r.log_hour)]
        assert abs(a - r.a) <= 0.03 * r.a and abs(d - r.d) <= 0.03 * r.d


def test_windows_with_gaps_between_them(spark):
    # Made-up events on one device; windows of 60 s start every 300 s.
    base = ts("2025-12-10 00:00:00")
    offsets = [5, 59, 60, 299, 300, 310, 601, 900, 959]
    rows = [(i, base + dt.timedelta(seconds=o), event("d", str(i % 4), "coupon")) for i, o in enumerate(offsets)]
    evts = logs.events(posts_df(spark, rows))
    panes = alerts.device_panes(evts, 60, 300)
    got = {(r.window_start, r.coupon_events) for r in alerts.device_windows(panes, 60, 300, 2).collect()}
    brute = {(r.window_start, r.coupon_events) for r in alerts.device_windows_fanout(panes, 60, 300).collect()}
    starts = {}
    for o in offsets:
        if o % 300 < 60:
            starts[o - o % 300] = starts.get(o - o % 300, 0) + 1
    want = {(base + dt.timedelta(seconds=k), v) for k, v in starts.items()}
    assert got == brute == want


def test_late_post_counts_where_it_arrives(spark):
    # Made-up stream: the third coupon is received at 00:00:30 but delivered
    # after a post received at 10:00, so by arrival it is far from the others.
    base = ts("2025-12-10 00:00:00")
    rows = [
        (1, base + dt.timedelta(seconds=10), event("d", "a", "coupon")),
        (2, base + dt.timedelta(seconds=20), event("d", "b", "coupon")),
        (3, base + dt.timedelta(hours=10), event("x", "z", "addCart")),
        (4, base + dt.timedelta(seconds=30), event("d", "c", "coupon")),
    ]
    posts = posts_df(spark, rows)
    by_event_time = alerts.alerting_windows(logs.events(posts))
    clocked = logs.events(posts).join(alerts.arrival_clock(posts, block_size=2), "post_id")
    by_arrival = alerts.alerting_windows(clocked, time_col="arrival_at")
    assert by_event_time.count() == 56 and by_arrival.count() == 0


def test_text_after_an_object_and_after_a_date_time_is_not_accepted(spark):
    from shopstream.functions.times import is_local_datetime
    from shopstream.operators import logs

    # Made-up bodies: text after the object, and white space, which is fine.
    rows = [(1, '{"logType":"startup","uid":"u"} junk'), (2, ' {"logType":"startup","uid":"u"} \n')]
    rejects = logs.log_rejects(spark.createDataFrame(rows, "post_id long, body string")).collect()
    assert [(r["post_id"], r["reason"]) for r in rejects] == [(1, "bad_json")]
    texts = spark.createDataFrame([("2025-12-01 10:00:00",), ("2025-12-01 10:00:00\n",)], "t string")
    assert [r[0] for r in texts.select(is_local_datetime(texts["t"])).collect()] == [True, False]


def test_late_order_messages_replace_older_states_only(spark):
    from shopstream.operators.orders import orders_with_lateness

    # Made-up messages: id 1 gets a newer state late and an older one later still; id 2 is rejected.
    value = '{{"id":"{}","create_time":"{}","orderStatus":"{}","totalAmount":{}}}'
    rows = [
        (1, 100, 101, value.format(1, "2025-12-01 10:00:00", "a", 5)),
        (3, 300, 9300, value.format(1, "2025-12-01 10:00:00", "c", '"x"')),
        (3, 300, 9300, value.format(1, "2025-12-01 10:00:00", "c", '"x"')),
        (2, 200, 9900, value.format(1, "2025-12-01 10:00:00", "b", 6)),
        (4, 400, 401, value.format(2, "2025-12-32 10:00:00", "a", 5)),
        (5, 500, 501, "cut {"),
    ]
    df = spark.createDataFrame(rows, "message_id long, b long, a long, value string")
    df = df.selectExpr("message_id", "timestamp_seconds(b) broker_ts", "timestamp_seconds(a) arrived_at", "value")
    (row,) = orders_with_lateness(df).collect()
    assert (row["id"], row["order_status"], row["total_amount"], row["lateness_ms"], row["messages"]) == ("1", "c", None, 9_000_000, 3)


def test_first_alerts_see_only_posts_delivered_in_time(spark):
    from collections import defaultdict

    rng = random.Random(5)
    # Made-up events: (device, second, account, kind, seconds until delivery or None).
    rows = [
        (i, f"m{rng.randrange(3)}", rng.randrange(1500), f"u{rng.randrange(5)}", "coupon" if rng.random() < 0.97 else "clickItem", rng.choice([0, 0, 0, 30, 200, 350, 900, None]))
        for i in range(160)
    ]
    start = 1_765_000_200
    evts = spark.createDataFrame(rows, "post_id long, mid string, s long, uid string, event_id string, late long").select(
        "post_id", "mid", "uid", "event_id", F.lit("1").alias("item_id"),
        F.timestamp_seconds(F.col("s") + start).alias("received_at"), F.timestamp_seconds(F.col("s") + F.col("late") + start).alias("delivered_at"),
    )
    want = {}
    for end in range(5, 1805, 5):
        seen = defaultdict(list)
        for _, mid, s, uid, kind, late in rows:
            if end - 300 <= s < end and late is not None and s + late <= end + 120:
                seen[mid].append((uid, kind))
        for mid, found in seen.items():
            uids = {u for u, kind in found if kind == "coupon"}
            if len(uids) >= 3 and all(kind == "coupon" for _, kind in found):
                want[f"{mid}_{(start + end) // 60}"] = ((start + end) * 1000, sorted(uids))
    got = {r["alert_id"]: (r["ts"], r["uids"]) for r in alerts.first_alerts(evts).collect()}
    assert want and got == want


def test_alert_revisions_name_what_changed(spark):
    def side(rows):
        return spark.createDataFrame(rows, "alert_id string, mid string, ts long, uids array<string>")

    first = side([("a", "m", 1, ["x"]), ("b", "m", 1, ["x"]), ("c", "m", 1, ["x"]), ("e", "m", 1, ["x"])])
    final = side([("a", "m", 1, ["x"]), ("b", "m", 2, ["x"]), ("d", "m", 1, ["x"]), ("e", "m", 1, ["x", "y"])])
    got = {r["alert_id"]: (r["outcome"], r["first_ts"], r["final_ts"]) for r in alerts.alert_revisions(first, final).collect()}
    assert got == {"a": ("kept", 1, 1), "b": ("corrected", 1, 2), "c": ("withdrawn", 1, None), "d": ("added", None, 1), "e": ("corrected", 1, 1)}
