"""Daily-active-user family of operators.

Inputs are typed startups from :func:`shopstream.operators.logs.startups`
(``received_at`` kept).  Re-delivered copies of a post do not change distinct
counts or minima, so these operators skip the de-duplication shuffle except
where a count of posts is reported (launches), where they count distinct
``post_id`` instead.

Aggregations are two-level: Spark's partial aggregation collapses a hot
account or device to one row per task before the shuffle, so a key holding a
third of all posts does not land in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.times import (
    as_date,
    epoch_millis,
    previous_day,
    received_between,
    utc_date,
    utc_hour,
    utc_instant,
)
from shopstream.operators.logs import non_empty

HOURS = [f"{h:02d}" for h in range(24)]


def _with_uid(starts: DataFrame) -> DataFrame:
    return starts.where(non_empty(F.col("uid")))


def first_startups(starts: DataFrame) -> DataFrame:
    """Earliest startup time of each account on each UTC day.

    Columns: log_date, uid, first_at, first_hour.
    """
    first = _with_uid(starts).groupBy("log_date", "uid").agg(F.min("received_at").alias("first_at"))
    return first.withColumn("first_hour", utc_hour(F.col("first_at")))


def dau_total(starts: DataFrame, day: str) -> DataFrame:
    """Distinct accounts with a startup on ``day``: one row (log_date, dau); 0 when none."""
    on_day = _with_uid(starts).where(received_between(F.col("received_at"), day, day))
    return on_day.agg(F.count_distinct("uid").alias("dau")).select(
        F.lit(as_date(day)).alias("log_date"), F.col("dau").cast("long").alias("dau")
    )


def dau_by_hour(starts: DataFrame, day: str) -> DataFrame:
    """Accounts by the UTC hour of their first startup on ``day`` (empty hours absent)."""
    on_day = starts.where(received_between(F.col("received_at"), day, day))
    first = first_startups(on_day)
    return first.groupBy(F.col("first_hour").alias("log_hour")).agg(F.count("*").alias("dau"))


def dau_hour_map(starts: DataFrame) -> DataFrame:
    """Per day, a sparse map from UTC hour to accounts whose first startup fell in it."""
    per_hour = first_startups(starts).groupBy("log_date", "first_hour").agg(F.count("*").alias("n"))
    return per_hour.groupBy("log_date").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("first_hour", "n")))).alias("hours")
    )


def dau_daily_series(starts: DataFrame) -> DataFrame:
    """Per day: distinct accounts, startup posts, and distinct devices of those startups."""
    s = _with_uid(starts)
    return s.groupBy("log_date").agg(
        F.count_distinct("uid").alias("dau"),
        F.count_distinct("post_id").alias("launches"),
        F.count_distinct("mid").alias("devices"),
    )


def first_days(starts: DataFrame, key: str) -> DataFrame:
    """UTC date of each non-empty ``key``'s earliest startup: (key, first_day)."""
    s = starts.where(non_empty(F.col(key)))
    return s.groupBy(key).agg(F.min("log_date").alias("first_day"))


def new_devices(starts: DataFrame) -> DataFrame:
    """Devices whose earliest startup falls on each day: (log_date, new_devices)."""
    return (
        first_days(starts, "mid")
        .groupBy(F.col("first_day").alias("log_date"))
        .agg(F.count("*").alias("new_devices"))
    )


def new_accounts(starts: DataFrame) -> DataFrame:
    """Per first day of some account: new accounts and that day's active accounts."""
    pairs = _with_uid(starts).select("uid", "log_date").distinct()
    dau = pairs.groupBy("log_date").agg(F.count("*").alias("dau"))
    new = (
        pairs.groupBy("uid")
        .agg(F.min("log_date").alias("log_date"))
        .groupBy("log_date")
        .agg(F.count("*").alias("new_accounts"))
    )
    return new.join(dau, "log_date", "inner").select("log_date", "new_accounts", "dau")


def activity_cards(
    spark: SparkSession, starts: DataFrame, day: str, device_first_days: DataFrame | None = None
) -> DataFrame:
    """Launches, active accounts and new devices for ``day`` and the day before.

    Exactly three rows (card, today, yesterday, change); change is the relative
    change on yesterday, NULL when yesterday is 0.  ``device_first_days``
    (mid, first_day), when given, replaces the scan of all startups ever
    received, e.g. the table kept by the first-seen stream.
    """
    today = as_date(day)
    yesterday = previous_day(day)
    two_days = starts.where(received_between(F.col("received_at"), yesterday, today))
    daily = two_days.groupBy("log_date").agg(
        F.count_distinct("post_id").alias("launches"),
        F.count_distinct(F.when(non_empty(F.col("uid")), F.col("uid"))).alias("dau"),
    )
    daily_long = daily.select(
        "log_date",
        F.explode(
            F.array(
                F.struct(F.lit("launches").alias("card"), F.col("launches").alias("value")),
                F.struct(F.lit("dau").alias("card"), F.col("dau").alias("value")),
            )
        ).alias("c"),
    ).select("c.card", "log_date", "c.value")
    firsts = device_first_days if device_first_days is not None else first_days(starts, "mid")
    devices = (
        firsts.where(F.col("first_day").isin(today, yesterday))
        .groupBy(F.col("first_day").alias("log_date"))
        .agg(F.count("*").alias("value"))
        .select(F.lit("new_devices").alias("card"), "log_date", "value")
    )
    cards = spark.createDataFrame(
        [(c, None, 0) for c in ("launches", "dau", "new_devices")], "card string, log_date date, value long"
    )
    values = cards.unionByName(daily_long).unionByName(devices)
    summed = values.groupBy("card").agg(
        F.sum(F.when(F.col("log_date") == F.lit(today), F.col("value")).otherwise(0)).cast("long").alias("today"),
        F.sum(F.when(F.col("log_date") == F.lit(yesterday), F.col("value")).otherwise(0)).cast("long").alias("yesterday"),
    )
    change = F.when(F.col("yesterday") != 0, (F.col("today") - F.col("yesterday")) / F.col("yesterday"))
    return summed.select("card", "today", "yesterday", change.cast("double").alias("change"))


def hour_frame(spark: SparkSession) -> DataFrame:
    """The 24 two-digit hours '00' to '23'."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("log_hour"))


def hourly_active_cumulative(spark: SparkSession, starts: DataFrame, day: str) -> DataFrame:
    """Per hour of ``day``: accounts active so far, and accounts first seen in that hour."""
    new_per_hour = dau_by_hour(starts, day).withColumnRenamed("dau", "new_in_hour")
    hours = hour_frame(spark)
    # 24 rows: the ordered window below runs on one tiny partition by design.
    filled = hours.join(F.broadcast(new_per_hour), "log_hour", "left").select(
        "log_hour", F.coalesce(F.col("new_in_hour"), F.lit(0)).cast("long").alias("new_in_hour")
    )
    running = Window.orderBy("log_hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "log_hour", F.sum("new_in_hour").over(running).cast("long").alias("active"), "new_in_hour"
    )


def dau_unseen_users(starts: DataFrame, cut: str | _dt.datetime) -> DataFrame:
    """Startups at or after ``cut`` of accounts with no startup earlier that day.

    The seen set only needs the cut's own day: a startup after the cut on a
    later day cannot have been seen earlier that day.
    """
    cut_ts = utc_instant(cut)
    moment = cut if isinstance(cut, _dt.datetime) else _dt.datetime.fromisoformat(cut)
    cut_day = (moment.astimezone(_dt.timezone.utc) if moment.tzinfo else moment).date()
    s = _with_uid(starts)
    seen = (
        s.where(received_between(F.col("received_at"), cut_day, cut_day) & (F.col("received_at") < cut_ts))
        .select("log_date", "uid")
        .distinct()
    )
    after = s.where(F.col("received_at") >= cut_ts).select("post_id", "log_date", "uid", "received_at")
    after = after.dropDuplicates(["post_id"])
    return after.join(seen, ["log_date", "uid"], "left_anti").select("post_id", "log_date", "uid", "received_at")


def dau_first_arrival(starts: DataFrame) -> DataFrame:
    """Per (day, account), the startup with the smallest post_id (first to arrive)."""
    s = _with_uid(starts)
    first = s.groupBy("log_date", "uid").agg(
        F.min(F.struct("post_id", "mid", epoch_millis(F.col("received_at")).alias("ts"))).alias("f")
    )
    return first.select("log_date", "uid", "f.post_id", "f.mid", "f.ts")


ACTIVE_USER_COLUMNS = [
    "log_date",
    "uid",
    "mid",
    "app_id",
    "area",
    "os",
    "channel",
    "log_type",
    "version",
    "ts",
    "log_hour",
]


def earliest_startup_struct() -> F.Column:
    """Ordering struct for picking an account's first startup of a day.

    Smallest ts (epoch ms) first; ties go to the smallest mid with NULL last,
    then the smallest post_id.
    """
    return F.struct(
        F.col("ts"),
        F.col("mid").isNull().alias("mid_missing"),
        F.col("mid"),
        F.col("post_id"),
        F.col("app_id"),
        F.col("area"),
        F.col("os"),
        F.col("channel"),
        F.col("log_type"),
        F.col("version"),
        F.col("log_hour"),
    )


def active_users(starts: DataFrame) -> DataFrame:
    """The daily-active-user table: each account's first startup of each day."""
    s = _with_uid(starts)
    first = s.groupBy("log_date", "uid").agg(F.min(earliest_startup_struct()).alias("f"))
    return first.select("log_date", "uid", *[F.col(f"f.{c}").alias(c) for c in ACTIVE_USER_COLUMNS[2:]])


def distinct_estimate(col: F.Column, lg_config_k: int) -> F.Column:
    """Estimated distinct non-null values of ``col`` from a HyperLogLog sketch.

    Apache DataSketches HLL with ``2 ** lg_config_k`` buckets: exact while the
    sketch is sparse (small counts), about ``1.04 / sqrt(2 ** lg_config_k)``
    relative standard error beyond (0.4% at 16).  Sketches merge, so hourly
    sketches can be stored and unioned into days.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("double")


def approx_dau_daily(starts: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct accounts per day."""
    return _with_uid(starts).groupBy("log_date").agg(distinct_estimate(F.col("uid"), lg_config_k).alias("dau_estimate"))


def approx_hourly_actives(posts_typed: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct accounts and devices per UTC hour."""
    uid = F.when(non_empty(F.col("uid")), F.col("uid"))
    mid = F.when(non_empty(F.col("mid")), F.col("mid"))
    return posts_typed.groupBy(
        utc_date(F.col("received_at")).alias("log_date"), utc_hour(F.col("received_at")).alias("log_hour")
    ).agg(
        distinct_estimate(uid, lg_config_k).alias("accounts_estimate"),
        distinct_estimate(mid, lg_config_k).alias("devices_estimate"),
    )


def account_retention(starts: DataFrame) -> DataFrame:
    """How many accounts first seen on each day came back on each later day.

    Columns: first_date, days_after (0 on first_date itself), accounts, returned.
    Each account is reduced to the set of its active days, so days are never joined to days.
    """
    active = _with_uid(starts).groupBy("uid").agg(F.collect_set("log_date").alias("days"))
    first = F.array_min("days")
    counts = active.select(first.alias("first_date"), F.explode("days").alias("day")).groupBy("first_date", "day").agg(F.count("*").alias("returned"))
    # One row per pair of days from here on.
    last = F.max("day").over(Window.partitionBy(F.lit(1)))
    cohorts = counts.withColumn("last", last).where("day = first_date").select("first_date", F.col("returned").alias("accounts"), "last")
    grid = cohorts.select("first_date", "accounts", F.explode(F.sequence("first_date", "last")).alias("day"))
    return grid.join(counts, ["first_date", "day"], "left").select(
        "first_date", F.datediff("day", "first_date").alias("days_after"), "accounts", F.coalesce("returned", F.lit(0)).alias("returned")
    )
