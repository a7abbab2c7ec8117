"""App-log posts: classify, type, stamp, route and reject.

A post is the JSON body an app sent to the collector plus the collector's
``received_at`` clock, which is the log's event time.  Classification:

* ``bad_json``     - the body (white space around it ignored) is not a JSON object;
* ``no_log_type``  - ``logType`` is absent or JSON null;
* event            - ``logType`` is exactly ``'event'``;
* startup          - any other ``logType``, of whatever JSON type (``'Startup '``, ``'Event'`` and ``5`` included).

Any client ``ts`` inside the body is ignored: ``ts`` is always the receive
time in epoch milliseconds, so replays give the same stamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.json_fields import END_MARK, marked_text, plain_number, stamped_object_text
from shopstream.functions.times import epoch_millis, utc_date, utc_hour
from shopstream.sources.tables import LOG_POSTS, drop_copies

EVENT_TYPE = "event"

# Body keys of a startup log and the record columns they fill.
STARTUP_FIELDS = [
    ("mid", "mid"),
    ("uid", "uid"),
    ("app_id", "appId"),
    ("area", "area"),
    ("os", "os"),
    ("channel", "channel"),
    ("log_type", "logType"),
    ("version", "version"),
]

# Body keys of an event log and the record columns they fill.
EVENT_FIELDS = [
    ("mid", "mid"),
    ("uid", "uid"),
    ("app_id", "appId"),
    ("area", "area"),
    ("os", "os"),
    ("event_id", "eventId"),
    ("page_id", "pageId"),
    ("next_page_id", "nextPageId"),
    ("item_id", "itemId"),
]





def non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def _time_columns() -> list[Column]:
    ts = F.col("received_at")
    return [
        epoch_millis(ts).alias("ts"),
        utc_date(ts).alias("log_date"),
        utc_hour(ts).alias("log_hour"),
    ]


def body_fields(posts: DataFrame, fields: list[tuple[str, str]], keep: tuple[str, ...] = ("post_id", "received_at")) -> DataFrame:
    """Read body keys as text columns with one JSON parse per post.

    ``json_tuple`` is a generator, so later filters on its columns stay above
    it and the body is parsed once.  ``is_object`` tells whether the body is one
    JSON object; the fields of other bodies mean nothing.
    """
    names = [n for n, _ in fields]
    keys = [k for _, k in fields]
    read = posts.select(*dict.fromkeys((*keep, "body")), F.json_tuple(marked_text(F.col("body")), *keys, END_MARK).alias(*names, "_end"))
    values = [F.col(n) if n == "log_type" else plain_number(F.col(n), F.col("body")).alias(n) for n in names]
    return read.select(*keep, *values, F.col("_end").isNotNull().alias("is_object"))


def startups(posts: DataFrame, require_uid: bool = False) -> DataFrame:
    """Startup posts typed into the startup record (copies not yet removed).

    Columns: post_id, received_at, mid, uid, app_id, area, os, channel,
    log_type, version, ts, log_date, log_hour.
    """
    parsed = body_fields(posts, STARTUP_FIELDS)
    lt = F.col("log_type")
    typed = parsed.where(F.col("is_object") & (lt != F.lit(EVENT_TYPE)))
    if require_uid:
        typed = typed.where(non_empty(F.col("uid")))
    return typed.select("post_id", "received_at", *[n for n, _ in STARTUP_FIELDS], *_time_columns())


def events(posts: DataFrame) -> DataFrame:
    """Event posts typed into the event record (copies not yet removed).

    Columns: post_id, received_at, mid, uid, app_id, area, os, event_id,
    page_id, next_page_id, item_id, ts, log_date, log_hour.
    """
    parsed = body_fields(posts, [*EVENT_FIELDS, ("log_type", "logType")])
    typed = parsed.where(F.col("is_object") & (F.col("log_type") == F.lit(EVENT_TYPE)))
    return typed.select("post_id", "received_at", *[n for n, _ in EVENT_FIELDS], *_time_columns())


def startup_records(posts: DataFrame) -> DataFrame:
    """One typed row per startup post (re-delivered copies removed)."""
    rec = startups(posts).drop("received_at")
    return drop_copies(rec, LOG_POSTS).select(
        "post_id", *[n for n, _ in STARTUP_FIELDS], "ts", "log_date", "log_hour"
    )


def event_records(posts: DataFrame) -> DataFrame:
    """One typed row per event post (re-delivered copies removed)."""
    rec = events(posts).drop("received_at")
    return drop_copies(rec, LOG_POSTS).select(
        "post_id", *[n for n, _ in EVENT_FIELDS], "ts", "log_date", "log_hour"
    )



def reject_reason() -> Column:
    """The first check that a post with is_object, log_type and uid fails, NULL if it passes all."""
    no_uid = (F.col("log_type") != F.lit(EVENT_TYPE)) & ~non_empty(F.col("uid"))
    return intake_reason(F.col("is_object"), F.col("log_type")).when(no_uid, F.lit("no_uid"))


def rejected_posts(posts: DataFrame) -> DataFrame:
    """Posts failing a check, with the first failing check (copies not yet removed)."""
    parsed = body_fields(posts, [("log_type", "logType"), ("uid", "uid")], keep=("post_id", "body"))
    return parsed.select("post_id", reject_reason().alias("reason"), "body").where(F.col("reason").isNotNull())


def log_rejects(posts: DataFrame) -> DataFrame:
    """Posts that cannot be routed or counted: post_id, reason, body."""
    return drop_copies(rejected_posts(posts), LOG_POSTS)


def intake_reason(is_object: Column, log_type: Column) -> Column:
    """Why a post cannot be routed to a topic, or NULL when it can."""
    return F.when(~is_object, F.lit("bad_json")).when(log_type.isNull(), F.lit("no_log_type"))


def stamp_and_route(posts: DataFrame) -> DataFrame:
    """Stamp every post with its receive time and pick its topic.

    Returns all posts (copies kept; callers de-duplicate) with columns
    post_id, received_at, body, log_date, topic, ts, value, reason.  Routable
    posts have a NULL reason, a topic ('event' or 'startup') and ``value``:
    the body's object with ``ts`` set to the receive time in epoch ms, every
    other key and JSON type kept.  Unroutable posts carry the reason instead.
    """
    typed = body_fields(posts, [("log_type", "logType")], keep=("post_id", "received_at", "body"))
    reason = intake_reason(F.col("is_object"), F.col("log_type"))
    ts = epoch_millis(F.col("received_at"))
    topic = F.when(F.col("log_type") == F.lit(EVENT_TYPE), F.lit("event")).otherwise(F.lit("startup"))
    value = stamped_object_text(F.col("body"), "ts", ts)
    return typed.select(
        "post_id",
        "received_at",
        "body",
        utc_date(F.col("received_at")).alias("log_date"),
        F.when(reason.isNull(), topic).alias("topic"),
        ts.alias("ts"),
        F.when(reason.isNull(), value).alias("value"),
        reason.alias("reason"),
    )


def routed_logs(posts: DataFrame) -> DataFrame:
    """One row per routable post: post_id, log_date, topic, ts, value."""
    staged = stamp_and_route(posts).where(F.col("reason").isNull())
    out = staged.select("post_id", "log_date", "topic", "ts", "value")
    return drop_copies(out, LOG_POSTS)
