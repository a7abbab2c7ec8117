"""App sessions: a startup and the events that follow it on the same device and account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators import logs
from shopstream.sources.tables import LOG_POSTS, drop_copies

#: Seconds of one block; the posts of a device and account in it are sorted together.
BLOCK_S = 3600
_FIELDS = [("log_type", "logType"), ("mid", "mid"), ("uid", "uid"), ("event_id", "eventId"), ("page_id", "pageId")]


def session_posts(posts: DataFrame) -> DataFrame:
    """Posts that sessions are built from, each once: post_id, received_at, who, is_startup, event_id, page_id."""
    typed = logs.body_fields(posts, _FIELDS).where("is_object and log_type is not null and mid is not null")
    is_event = F.col("log_type") == F.lit(logs.EVENT_TYPE)
    of_event = [F.when(is_event, F.col(c)).alias(c) for c in ("event_id", "page_id")]
    who = F.struct("mid", "uid").alias("who")
    return drop_copies(typed.select("post_id", "received_at", who, (~is_event).alias("is_startup"), *of_event), LOG_POSTS)


def _with_session(posts: DataFrame, gap_s: int) -> DataFrame:
    """Posts with ``session``: the post_id of the startup that they belong to, NULL for none.

    A startup or a long pause ends what was before.  Both are found inside blocks of
    time; a table of one row per device, account and block tells in what state a block begins.
    """

    def paused(now: str, last: Column) -> Column:
        return F.unix_micros(now) - F.unix_micros(last) > F.lit(gap_s * 1_000_000)

    cut = posts.withColumn("block", F.floor(F.unix_seconds("received_at") / BLOCK_S))
    order = Window.partitionBy("who", "block").orderBy("received_at", "post_id")
    no_session = F.struct(F.lit(None).cast("long").alias("id"))
    pause = paused("received_at", F.lag("received_at").over(order))
    change = F.when(F.col("is_startup"), F.struct(F.col("post_id").alias("id"))).when(pause, no_session)
    changed = cut.withColumn("change", change)
    inside = changed.withColumn("state", F.last("change", ignorenulls=True).over(order))
    blocks = changed.groupBy("who", "block").agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.max_by("change", F.when(F.col("change").isNotNull(), F.struct("received_at", "post_id"))).alias("state"),
    )
    by_block = Window.partitionBy("who").orderBy("block")
    ended = F.when(paused("first_at", F.lag("last_at").over(by_block)), no_session)
    blocks = blocks.withColumn("ended", ended)
    earlier = F.last(F.coalesce("state", "ended"), ignorenulls=True).over(by_block.rowsBetween(Window.unboundedPreceding, -1))
    begins = blocks.select("who", "block", F.coalesce("ended", earlier).alias("begins"))
    return inside.join(begins, ["who", "block"]).withColumn("session", F.coalesce("state", "begins")["id"])


def app_sessions(posts: DataFrame, gap_s: int = 1800) -> DataFrame:
    """One row per startup with the events up to the next startup or a pause of more than ``gap_s`` seconds.

    ``posts`` comes from :func:`session_posts`.  Columns: session_id, mid, uid,
    started_at, ended_at, events, pages (in order, repeats kept) and actions
    (number of events of each kind).
    """
    page = F.when(F.col("page_id").isNotNull(), F.struct("received_at", "post_id", "page_id"))
    per_action = _with_session(posts, gap_s).where("session is not null").groupBy("session", "event_id").agg(
        F.max(F.when(F.col("is_startup"), F.struct("received_at", "who"))).alias("start"),
        F.max("received_at").alias("ended_at"),
        F.count_if(~F.col("is_startup")).alias("events"),
        F.collect_list(page).alias("pages"),
    )
    action = F.when(F.col("event_id").isNotNull(), F.struct("event_id", "events"))
    whole = per_action.groupBy("session").agg(
        F.max("start").alias("start"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
        F.array_sort(F.flatten(F.collect_list("pages"))).alias("pages"),
        F.map_from_entries(F.collect_list(action)).alias("actions"),
    )
    return whole.select(
        F.col("session").alias("session_id"),
        "start.who.mid",
        "start.who.uid",
        F.col("start.received_at").alias("started_at"),
        "ended_at",
        "events",
        F.col("pages.page_id").alias("pages"),
        "actions",
    )
