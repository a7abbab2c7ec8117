"""Coupon-abuse alerts over sliding device windows.

A device window is ``[start, start + length)`` with starts at every multiple
of ``slide`` since the epoch, so each event lies in ``length / slide``
windows.  A window alerts when its coupon events come from at least
``min_accounts`` distinct accounts and nobody clicked an item in it.

Plan shape (scale):

1. Events are shuffled once, by device and time block, so a device holding a
   large share of all events is split by time.  An event near the edge of a
   block is copied into the next one, but not into every window.
2. Inside a block, events are grouped into *panes* of ``gcd(length, slide)``.
   Each pane keeps the set of distinct posts (which also drops re-delivered
   copies without a separate shuffle), coupon accounts and items, and a
   click flag.
3. Consecutive window starts whose windows hold the same panes form a run;
   each run is computed once with RANGE-framed window functions over the
   panes of its block (see :func:`window_segments`).
4. For alerts, blocks of devices with a single account are left out first, then
   the alert rule is applied to the starts of runs.  What a window holds is
   gathered last, for alerting runs only, and never sorted: on a busy device
   the windows together are many times larger than the events.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.times import epoch_millis

COUPON = "coupon"
CLICK_ITEM = "clickItem"
MICROS = 1_000_000


def _pane_seconds(length_s: int, slide_s: int) -> int:
    if length_s <= 0 or slide_s <= 0:
        raise ValueError("window length and slide must be positive")
    return math.gcd(int(length_s), int(slide_s))


def device_panes(
    evts: DataFrame,
    length_s: int = 300,
    slide_s: int = 5,
    time_col: str = "received_at",
    order_millis: bool = False,
    split_by: tuple[str, ...] = (),
) -> DataFrame:
    """Per-device panes of events.

    ``evts`` needs post_id, mid, uid, event_id, item_id and the instant column
    ``time_col``.  Returns mid, pane, posts (distinct (t, event_id, post_id)),
    uids, items (coupon accounts and items), browsed.  Events that differ in a
    ``split_by`` column come in panes of their own, with that column.
    """
    is_coupon = F.col("event_id") == F.lit(COUPON)
    order_t = epoch_millis(F.col(time_col)) if order_millis else F.unix_micros(F.col(time_col))
    e = evts.where(F.col("mid").isNotNull())
    return e.groupBy("mid", _pane_of(F.col(time_col), length_s, slide_s).alias("pane"), *split_by).agg(
        F.collect_set(F.struct(order_t.alias("t"), F.col("event_id"), F.col("post_id"))).alias("posts"),
        F.collect_set(F.when(is_coupon, F.col("uid"))).alias("uids"),
        F.collect_set(F.when(is_coupon, F.col("item_id"))).alias("items"),
        F.bool_or(F.coalesce(F.col("event_id") == F.lit(CLICK_ITEM), F.lit(False))).alias("browsed"),
    )


def block_panes(
    evts: DataFrame,
    length_s: int = 300,
    slide_s: int = 5,
    time_col: str = "received_at",
    order_millis: bool = False,
    block_windows: int = 720,
) -> DataFrame:
    """:func:`device_panes` of each time block, with a column ``block``, from one shuffle of the events.

    Events with a column ``seen_from`` come in panes of their own for each value.

    The events go to all of the session's shuffle partitions: grouped and sorted
    they take many times the memory of their shuffled bytes, by which adaptive
    execution would merge partitions until the tasks spill.
    """
    split_by = ("seen_from",) if "seen_from" in evts.columns else ()
    e = evts.where(F.col("mid").isNotNull()).select("post_id", "mid", "uid", "event_id", "item_id", time_col, *split_by)
    partitions = int(evts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = in_blocks(e, _pane_of(F.col(time_col), length_s, slide_s), length_s, slide_s, block_windows, partitions)
    return device_panes(dealt, length_s, slide_s, time_col, order_millis, ("block", *split_by))


def _pane_of(time: Column, length_s: int, slide_s: int) -> Column:
    return _floor_div(F.unix_micros(time), _pane_seconds(length_s, slide_s) * MICROS)


def _window_index_range(pane: Column, pane_s: int, length_s: int, slide_s: int) -> Column:
    """Indices j of the windows [j*slide, j*slide+length) that contain a pane."""
    start_s = pane * F.lit(pane_s)
    lo = F.floor((start_s - F.lit(length_s)) / F.lit(slide_s)).cast("long") + 1
    hi = F.floor(start_s / F.lit(slide_s)).cast("long")
    return ascending(lo, hi)


def ascending(lo: Column, hi: Column) -> Column:
    """lo, lo + 1, ..., hi; empty when lo > hi (sequence alone would count down)."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def device_windows_fanout(panes: DataFrame, length_s: int = 300, slide_s: int = 5) -> DataFrame:
    """Merge panes into sliding device windows by copying each pane into every window.

    Straightforward but moves ``length / slide`` copies of every pane through
    a shuffle; :func:`device_windows` gives the same rows from runs of
    identical windows and is the one the jobs use.

    Columns: mid, window_start, window_end, coupon_uids, coupon_items, events,
    coupon_events, browsed.
    """
    pane_s = _pane_seconds(length_s, slide_s)
    trail = F.transform(
        F.filter(F.array_sort(F.col("posts")), lambda p: p["event_id"].isNotNull()), lambda p: p["event_id"]
    )
    coupons = F.size(F.filter(F.col("posts"), lambda p: p["event_id"] == F.lit(COUPON)))
    compact = panes.select(
        "mid",
        "pane",
        "uids",
        "items",
        "browsed",
        coupons.cast("long").alias("n_coupon"),
        trail.alias("trail"),
    )
    fanned = compact.select(
        "*", F.explode(_window_index_range(F.col("pane"), pane_s, length_s, slide_s)).alias("j")
    )
    merged = fanned.groupBy("mid", "j").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("uids")))).alias("coupon_uids"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("coupon_items"),
        F.array_sort(F.collect_list(F.struct("pane", "trail"))).alias("_trails"),
        F.sum("n_coupon").cast("long").alias("coupon_events"),
        F.bool_or("browsed").alias("browsed"),
    )
    start_us = F.col("j") * F.lit(slide_s * MICROS)
    return merged.select(
        "mid",
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + F.lit(length_s * MICROS)).alias("window_end"),
        "coupon_uids",
        "coupon_items",
        F.flatten(F.transform(F.col("_trails"), lambda x: x["trail"])).alias("events"),
        "coupon_events",
        "browsed",
    )


def in_blocks(
    rows: DataFrame, pane: Column, length_s: int, slide_s: int, block_windows: int, partitions: int | None = None
) -> DataFrame:
    """Copy rows into each ``block`` of window starts that their pane reaches, and shuffle them by device and block.

    Without a number of ``partitions``, Spark merges small ones.
    """
    first_j, last_j = _windows_holding(pane, length_s, slide_s)
    blocks = ascending(_floor_div(first_j, block_windows), _floor_div(last_j, block_windows))
    dealt = rows.select("*", F.explode(blocks).alias("block"))
    return dealt.repartition(partitions, "mid", "block") if partitions else dealt.repartition("mid", "block")


def _floor_div(c: Column, by: int) -> Column:
    return F.floor(c / F.lit(by)).cast("long")


def _windows_holding(pane: Column, length_s: int, slide_s: int) -> tuple[Column, Column]:
    """Indices of the first and the last window that hold a pane; in no window if first > last."""
    pane_s = _pane_seconds(length_s, slide_s)
    span, step = length_s // pane_s, slide_s // pane_s
    return _floor_div(pane - F.lit(span) + F.lit(step), step), _floor_div(pane, step)


def _end_minute(j: Column, length_s: int, slide_s: int) -> Column:
    """The minute since the epoch in which window ``j`` ends."""
    return _floor_div(j * F.lit(slide_s) + F.lit(length_s), 60)


def window_segments(
    panes: DataFrame,
    length_s: int = 300,
    slide_s: int = 5,
    block_windows: int = 720,
    min_accounts: int | None = None,
    last_of_minute: bool = False,
) -> DataFrame:
    """Device windows grouped into runs of consecutive starts with identical content.

    As a window slides, its content changes only when a pane enters or leaves,
    so a device has at most two such runs per pane however many windows cover
    it.  Each run is computed once: pane rows and run-start rows share one
    position axis, and a RANGE-framed window function over
    ``[start, start + length)`` gathers the panes of each run start.  All steps
    use the same order of the rows, so they are sorted once, before anything
    is gathered.

    Partitions are ``(mid, block)`` with ``block_windows`` window starts per
    block; a pane near a block edge is copied into each block whose windows
    reach it (about ``length / (slide * block_windows)`` extra copies), so a
    busy device is split by time and no partition holds more than one block
    of one device.  Panes that have a column ``block`` were dealt out by
    :func:`in_blocks` with the same arguments.

    Panes may have a column ``seen_from``, the first window (by index) that sees
    them, for events that were delivered after earlier windows were judged.

    With ``min_accounts``, only runs that meet the alert rule are returned.  With
    ``last_of_minute`` too, those go whose windows all end in a minute in which
    a later alerting window ends.

    Columns: mid, first_j, last_j (window indices of the run), coupon_uids,
    coupon_items, events, coupon_events, browsed.
    """
    pane_s = _pane_seconds(length_s, slide_s)
    span = length_s // pane_s  # panes per window
    step = slide_s // pane_s  # panes per slide
    if "block" not in panes.columns:
        panes = in_blocks(panes, F.col("pane"), length_s, slide_s, block_windows)
    late = ("seen_from",) if "seen_from" in panes.columns else ()
    first_j, last_j = _windows_holding(F.col("pane"), length_s, slide_s)
    seen_from = F.greatest("seen_from", first_j) if late else first_j
    trail = F.transform(
        F.filter(F.sort_array("posts"), lambda p: p["event_id"].isNotNull()), lambda p: p["event_id"]
    )
    coupons = F.size(F.filter(F.col("posts"), lambda p: p["event_id"] == F.lit(COUPON))).cast("long")
    base = panes.select(
        "mid", "block", "pane", "uids", "browsed", "items", coupons.alias("n_coupon"), trail.alias("trail"),
        seen_from.alias("seen_from"), last_j.alias("pane_last_j"),
    ).where(F.col("seen_from") <= F.col("pane_last_j"))

    # A run starts where a pane is first seen, at the latest at the head of the
    # block (so runs never cross blocks), and where one has left.
    block_start = F.col("block") * F.lit(block_windows)
    block_end = block_start + F.lit(block_windows - 1)
    starts = F.filter(
        F.array(F.greatest("seen_from", block_start), F.col("pane_last_j") + 1), lambda j: j.between(block_start, block_end)
    )
    rows = base.select("*", F.explode(F.concat(F.array(F.lit(None).cast("long")), starts)).alias("j"))
    is_pane = F.col("j").isNull()
    # Starts have even positions and panes odd ones, so equal starts are neighbours.
    pos = F.when(is_pane, F.col("pane") * 2 + 1).otherwise(F.col("j") * F.lit(2 * step))
    # Accounts and clicks stand apart from the rest, which is never built for jobs that don't use it.
    of_pane = {
        "uids": F.when(F.size("uids") > 0, F.col("uids")),
        "browsed": F.col("browsed"),
        "content": F.struct("pane", "items", "n_coupon", "trail", *late),
        **{name: F.col(name) for name in late},
    }
    rows = rows.select("mid", "block", "j", pos.alias("pos"), *[F.when(is_pane, c).alias(name) for name, c in of_pane.items()])
    by_pos = Window.partitionBy("mid", "block").orderBy("pos")
    window = by_pos.rangeBetween(Window.currentRow, 2 * span)
    if min_accounts is not None and min_accounts > 1:
        # Most devices have one account.  Then all lists of accounts in the block are equal,
        # and no window needs to be judged.
        whole_block = by_pos.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        least, greatest = F.min("uids").over(whole_block), F.max("uids").over(whole_block)
        rows = rows.select("*", least.alias("least"), greatest.alias("greatest"))
        rows = rows.where((F.col("least") < F.col("greatest")) | (F.size("greatest") > 1)).drop("least", "greatest")
    # A run lasts until the next other start.  Both looks ahead take one step, however dense the panes.
    runs = rows.select(
        "*",
        F.lead("pos").over(by_pos).alias("next_pos"),
        F.expr("lead(j) ignore nulls over (partition by mid, block order by pos)").alias("next_j"),
    ).where(is_pane | ~F.col("pos").eqNullSafe(F.col("next_pos")))
    runs = runs.withColumn("last_j", F.coalesce(F.col("next_j") - 1, block_end)).drop("next_pos", "next_j")
    uids = F.coalesce("uids", F.array().cast("array<string>"))

    def accounts(of_one: Column) -> Column:
        pane = F.struct(of_one.alias("uids"), "browsed", *late)
        return F.collect_list(F.when(is_pane, pane)).over(window)

    def seen(gathered: Column) -> Column:
        return F.filter(gathered, lambda p: p["seen_from"] <= F.col("j")) if late else gathered

    if min_accounts is not None:
        # A pane with more accounts than the rule asks for settles it with that many.
        runs = runs.withColumn("judged", accounts(F.slice(uids, 1, min_accounts)))
        runs = runs.where(is_pane | alert_rule(*_accounts_and_click(seen(F.col("judged"))), min_accounts)).drop("judged")
        if last_of_minute:
            # A window that holds a pane changes at the latest when that pane has left.
            reach = 2 * (span + step)
            minute = _end_minute(F.col("last_j"), length_s, slide_s)
            later = F.min("j").over(by_pos.rangeBetween(1, reach + 2 * (60 // pane_s + 1)))
            outlasted = (_end_minute(F.col("j"), length_s, slide_s) == minute) & (
                _end_minute(F.col("later_j"), length_s, slide_s) == minute
            )
            runs = runs.withColumn("later_j", later).where(is_pane | ~F.coalesce(outlasted, F.lit(False)))
    gathered = runs.select(
        "mid", "j", "last_j", accounts(uids).alias("accounts"), F.collect_list("content").over(window).alias("contents")
    ).where(F.col("j").isNotNull())
    held = gathered.select("mid", "j", "last_j", seen(F.col("accounts")).alias("accounts"), seen(F.col("contents")).alias("contents"))
    contents = F.col("contents")
    # Gathered by position, so only parts of one pane can be out of order.
    in_order = F.sort_array(contents) if late else contents
    coupon_uids, browsed = _accounts_and_click(F.col("accounts"))
    return held.where(F.size("accounts") > 0).select(
        "mid",
        F.col("j").alias("first_j"),
        "last_j",
        F.sort_array(coupon_uids).alias("coupon_uids"),
        F.sort_array(F.array_distinct(F.flatten(F.transform(contents, lambda p: p["items"])))).alias("coupon_items"),
        F.flatten(F.transform(in_order, lambda p: p["trail"])).alias("events"),
        F.aggregate(contents, F.lit(0).cast("long"), lambda acc, p: acc + p["n_coupon"]).alias("coupon_events"),
        browsed.alias("browsed"),
    )


def _accounts_and_click(panes: Column) -> tuple[Column, Column]:
    """Distinct coupon accounts of some panes, and whether an item was clicked in one."""
    return F.array_distinct(F.flatten(F.transform(panes, lambda p: p["uids"]))), F.exists(panes, lambda p: p["browsed"])


def segments_to_windows(
    segments: DataFrame, length_s: int = 300, slide_s: int = 5, last_of_minute: bool = False
) -> DataFrame:
    """Expand runs of identical windows to one row per window start.

    With ``last_of_minute``, of the windows of a run that end in the same minute only the last.
    """
    start_us = F.col("j") * F.lit(slide_s * MICROS)
    starts = F.sequence("first_j", "last_j")
    if last_of_minute:

        def is_last(j: Column) -> Column:
            return (j == F.col("last_j")) | (_end_minute(j, length_s, slide_s) < _end_minute(j + 1, length_s, slide_s))

        starts = F.filter(starts, is_last)
    rows = segments.select("*", F.explode(starts).alias("j"))
    return rows.select(
        "mid",
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + F.lit(length_s * MICROS)).alias("window_end"),
        "coupon_uids",
        "coupon_items",
        "events",
        "coupon_events",
        "browsed",
    )


def device_windows(
    panes: DataFrame, length_s: int = 300, slide_s: int = 5, block_windows: int = 720
) -> DataFrame:
    """Sliding device windows with their coupon accounts, items, trail and click flag."""
    return segments_to_windows(window_segments(panes, length_s, slide_s, block_windows), length_s, slide_s)


def alert_rule(uids: Column, browsed: Column, min_accounts: int = 3) -> Column:
    """Whether a window has at least ``min_accounts`` coupon accounts and no item click."""
    return (F.size(uids) >= F.lit(min_accounts)) & ~browsed


def alerting_windows(
    evts: DataFrame,
    length_s: int = 300,
    slide_s: int = 5,
    min_accounts: int = 3,
    time_col: str = "received_at",
    order_millis: bool = False,
    block_windows: int = 720,
    last_of_minute: bool = False,
) -> DataFrame:
    """Every device window meeting the rule: mid, window_start, window_end, uids, item_ids, events.

    ``last_of_minute`` leaves out windows that can't become alerts, since a later
    alerting window of the device ends in the same minute.  ``evts`` may have a
    column ``seen_from`` (see :func:`window_segments`).
    """
    panes = block_panes(evts, length_s, slide_s, time_col, order_millis, block_windows)
    runs = window_segments(panes, length_s, slide_s, block_windows, min_accounts, last_of_minute)
    return alert_columns(segments_to_windows(runs, length_s, slide_s, last_of_minute))


def alert_columns(hits: DataFrame) -> DataFrame:
    """Alerting windows with the column names of alerts."""
    return hits.select(
        "mid",
        "window_start",
        "window_end",
        F.col("coupon_uids").alias("uids"),
        F.col("coupon_items").alias("item_ids"),
        "events",
    )


def first_alerts(
    evts: DataFrame, length_s: int = 300, slide_s: int = 5, min_accounts: int = 3, wait_s: int = 120
) -> DataFrame:
    """Alerts as first raised, ``wait_s`` seconds after the end of each window.

    A window sees the events whose ``delivered_at`` is by then; columns as in
    :func:`throttle_alerts`.  Events without a delivery time are never seen.
    """
    # The first window that ends late enough to see the event.
    due = F.unix_micros("delivered_at") - F.lit((length_s + wait_s) * MICROS)
    seen_from = F.ceil(due / F.lit(slide_s * MICROS)).cast("long")
    # All windows see an event in time; the windows of its pane begin after this one.
    own_first = F.floor((F.unix_micros("received_at") - F.lit(length_s * MICROS)) / F.lit(slide_s * MICROS)).cast("long")
    in_time = evts.where("delivered_at is not null").withColumn("seen_from", F.greatest(seen_from, own_first))
    return throttle_alerts(
        alerting_windows(in_time, length_s, slide_s, min_accounts, order_millis=True, last_of_minute=True)
    )


def alert_revisions(first: DataFrame, final: DataFrame) -> DataFrame:
    """What became of each alert: alert_id, mid, outcome, first and final ts and uids.

    ``added`` alerts are only final and ``withdrawn`` ones only first; others are
    ``kept`` if window and accounts are the same, else ``corrected``.
    """
    sides = [side.select("alert_id", "mid", "ts", "uids").alias(name) for name, side in (("a", first), ("b", final))]
    both = sides[0].join(sides[1], "alert_id", "full_outer")
    same = (F.col("a.ts") == F.col("b.ts")) & (F.col("a.uids") == F.col("b.uids"))
    outcome = F.when(F.col("a.ts").isNull(), "added").when(F.col("b.ts").isNull(), "withdrawn").when(same, "kept").otherwise("corrected")
    return both.select(
        "alert_id",
        F.coalesce("a.mid", "b.mid").alias("mid"),
        outcome.alias("outcome"),
        F.col("a.ts").alias("first_ts"),
        F.col("b.ts").alias("final_ts"),
        F.col("a.uids").alias("first_uids"),
        F.col("b.uids").alias("final_uids"),
    )


def flagged_accounts(stored_alerts: DataFrame) -> DataFrame:
    """The accounts that alerts name: uid, alerts, devices, first_ts and last_ts."""
    named = stored_alerts.select("mid", "ts", F.explode("uids").alias("uid"))
    return named.groupBy("uid").agg(
        F.count("*").alias("alerts"), F.count_distinct("mid").alias("devices"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def merged_panes(panes: DataFrame) -> DataFrame:
    """One row per device pane from parts that were counted apart, copies of a post among them."""

    def all_of(column: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(column))).alias(column)

    return panes.groupBy("mid", "pane").agg(*[all_of(c) for c in ("posts", "uids", "items")], F.bool_or("browsed").alias("browsed"))


def alert_id(mid: Column, window_end: Column) -> Column:
    """Device, '_', and whole minutes since the epoch of the window end."""
    minute = F.floor(F.unix_millis(window_end) / F.lit(60000)).cast("long")
    return F.concat_ws("_", mid, minute.cast("string"))


def throttle_alerts(windows: DataFrame) -> DataFrame:
    """At most one alert per device per clock minute: the window with the latest end wins.

    Columns: alert_id, mid, ts (window end, epoch ms), uids, item_ids, events.
    """
    keyed = windows.select(alert_id(F.col("mid"), F.col("window_end")).alias("alert_id"), "*")
    # Column by column, so that those a job doesn't use are never sorted or shuffled.
    # A device has one window for each end, so all come from the same one.
    latest = [F.max_by(c, "window_end").alias(c) for c in ("mid", "uids", "item_ids", "events")]
    return keyed.groupBy("alert_id").agg(F.max("window_end").alias("window_end"), *latest).select(
        "alert_id", "mid", F.unix_millis("window_end").alias("ts"), "uids", "item_ids", "events"
    )


def arrival_clock(posts: DataFrame, block_size: int = 100_000) -> DataFrame:
    """The stream's clock when each post was delivered: (post_id, arrival_at).

    Posts are delivered in ``post_id`` order, and a late post is processed
    when the stream has already reached later receive times.  ``arrival_at``
    is the largest ``received_at`` among posts delivered up to and including
    this one: a prefix maximum, computed as a running maximum inside blocks of
    ``block_size`` consecutive post ids plus the maximum of all earlier blocks,
    so no task holds more than one block.
    """
    p = posts.select("post_id", "received_at").dropDuplicates(["post_id"])
    p = p.withColumn("block", F.floor(F.col("post_id") / F.lit(block_size)).cast("long"))
    in_block = Window.partitionBy("block").orderBy("post_id").rowsBetween(Window.unboundedPreceding, 0)
    local = p.withColumn("local_max", F.max("received_at").over(in_block))
    block_max = p.groupBy("block").agg(F.max("received_at").alias("block_max"))
    # One row per block of post ids: a small table ordered once.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("block", F.max("block_max").over(before).alias("earlier_max"))
    joined = local.join(prefix, "block", "left")
    arrival = F.greatest(F.col("local_max"), F.coalesce(F.col("earlier_max"), F.col("local_max")))
    return joined.select("post_id", arrival.alias("arrival_at"))
