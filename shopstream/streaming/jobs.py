"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame shaped like the batch
input table, applies the same operators the batch jobs use, and starts a
checkpointed query.  Outputs are written per micro-batch with idempotent
writers (see :mod:`shopstream.sources.sinks`), so a query restarted from its
checkpoint replays at most the unfinished batch and overwrites its own
output: nothing is lost or duplicated.

Re-delivered copies share their delivery position (``post_id`` for app logs,
``sequence`` for captured changes).  Jobs that publish rows remember the
positions they have published (see :func:`first_deliveries`), so a post counts
once, however late and in whatever order it is delivered; jobs that keep the
earliest or latest row of a key absorb copies by themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators import alerts, changes, dashboard, logs, orders, quarantine, sale_documents
from shopstream.operators.activity import ACTIVE_USER_COLUMNS, earliest_startup_struct
from shopstream.sources.sinks import made_folder, overwrite_partitions, read_keyed_table, read_versions, write_batch_version

# Delivery positions per storage partition of the positions already published.
POSITION_BUCKET = 1_000_000
# Seconds after its end at which a device window is first judged.
ALERT_WAIT_S = 120
# Columns of the keyed tables, so that they can be read before their first batch.
_ORDER = ", ".join(f"{f} {'decimal(18,2)' if f == 'total_amount' else 'string'}" for f in orders.ORDER_FIELDS) + ", create_date date, create_hour string"
_CHANGE = "sequence long, row_index int"
_USERS = ", ".join(f"{f} string" for f in changes.USER_INFO_FIELDS)
_ACTIVE_USERS = ", ".join(f"{c} {({'log_date': 'date', 'ts': 'long'}).get(c, 'string')}" for c in ACTIVE_USER_COLUMNS) + ", post_id long"
ALERT_COLUMNS = "alert_id string, mid string, ts long, uids array<string>, item_ids array<string>, events array<string>"


def first_deliveries(batch: DataFrame, batch_id: int, seen_dir: str, position: str, row: tuple[str, ...] = ()) -> DataFrame:
    """Rows of a micro-batch whose delivery position no earlier batch has published.

    ``row`` names columns that tell apart several rows of one position.
    ``seen_dir`` holds the published positions of each batch in buckets, of
    which only those that the batch touches are read.  A position counts
    however late it comes, and a replayed batch finds the same rows again.
    """
    rows = batch.dropDuplicates([position, *row])
    bucket = F.floor(F.col(position) / F.lit(POSITION_BUCKET)).cast("long")
    touched = [r[0] for r in rows.select(bucket).distinct().collect()]
    seen = batch.sparkSession.read.schema(f"{position} long, bucket long, batch_id long").parquet(made_folder(batch.sparkSession, seen_dir))
    seen = seen.where(F.col("bucket").isin(touched) & (F.col("batch_id") < F.lit(int(batch_id))))
    return rows.join(seen.select(position), position, "left_anti").select(batch.columns)


def _publish_positions(rows: DataFrame, batch_id: int, seen_dir: str, position: str) -> None:
    """Remember the positions that a batch has published, after its output is written."""
    bucket = F.floor(F.col(position) / F.lit(POSITION_BUCKET)).cast("long")
    positions = rows.select(position, bucket.alias("bucket"), F.lit(int(batch_id)).cast("long").alias("batch_id"))
    overwrite_partitions(positions.distinct(), seen_dir, ["bucket", "batch_id"])


def _start(df: DataFrame, name: str, checkpoint_dir: str, sink, trigger: dict | None, mode: str = "append"):
    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
    return writer.foreachBatch(sink).start()


def start_log_intake(
    posts: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stamp, route, archive and quarantine app-log posts.

    Writes ``archive/log_date=<d>/batch_id=<n>`` (one JSON line per stamped
    post), ``topics/topic=<t>/batch_id=<n>`` (the values published to each
    topic) and ``quarantine/batch_id=<n>`` (post_id, body, reason).  Each
    post is published once, however late it was delivered.
    """
    staged, seen_dir = logs.stamp_and_route(posts), f"{output_dir}/published"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = first_deliveries(batch, batch_id, seen_dir, "post_id").withColumn("batch_id", F.lit(int(batch_id)).cast("long")).persist()
        routed = batch.where(F.col("reason").isNull())
        overwrite_partitions(routed.select("value", "log_date", "batch_id"), f"{output_dir}/archive", ["log_date", "batch_id"], "text")
        overwrite_partitions(routed.select("value", "topic", "batch_id"), f"{output_dir}/topics", ["topic", "batch_id"], "text")
        rejected = batch.where(F.col("reason").isNotNull()).select("post_id", "body", "reason", "batch_id")
        overwrite_partitions(rejected, f"{output_dir}/quarantine", ["batch_id"])
        _publish_positions(batch, batch_id, seen_dir, "post_id")
        batch.unpersist()

    return _start(staged, "log_intake", checkpoint_dir, sink, trigger)


def start_dau_job(
    posts: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep each account's first startup of each day, upserted by (log_date, uid).

    Each micro-batch reduces its startups to the earliest per (log_date, uid)
    (a partial aggregate on the batch only) and writes them as a new version;
    the table resolves the earliest version per key.  The stored table is the
    only state, so a startup delivered days late still replaces a later one,
    and a replayed batch rewrites its own version.  The same batch writes the
    quarantine: posts with bad JSON, no logType, or a startup without uid.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        starts = logs.startups(batch, require_uid=True)
        firsts = starts.groupBy("log_date", "uid").agg(F.min(earliest_startup_struct()).alias("f"))
        rows = firsts.select(
            "log_date",
            "uid",
            *[F.col(f"f.{c}").alias(c) for c in ACTIVE_USER_COLUMNS[2:]],
            F.col("f.post_id").alias("post_id"),
        )
        write_batch_version(rows, table_dir, batch_id)
        rejected = logs.rejected_posts(batch).dropDuplicates(["post_id"])
        earlier = batch.sparkSession.read.schema("post_id long, batch_id long").parquet(made_folder(batch.sparkSession, quarantine_dir)).where(F.col("batch_id") < F.lit(int(batch_id)))
        write_batch_version(rejected.join(earlier, "post_id", "left_anti"), quarantine_dir, batch_id)
        batch.unpersist()

    return _start(posts, "dau_job", checkpoint_dir, upsert, trigger)


def start_first_seen(
    posts: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    key: str = "mid",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain the first UTC day each device (``key="mid"``) or account (``"uid"``) started the app.

    Each micro-batch writes the earliest day per key seen in it as a new
    version; the table resolves the earliest version per key.  New-device and
    new-account counts then read this small table instead of rescanning every
    post ever received.
    """
    if key not in ("mid", "uid"):
        raise ValueError("key must be 'mid' or 'uid'")

    def sink(batch: DataFrame, batch_id: int) -> None:
        starts = logs.startups(batch)
        firsts = starts.where(logs.non_empty(F.col(key))).groupBy(key).agg(F.min("log_date").alias("first_day"))
        write_batch_version(firsts, table_dir, batch_id)

    return _start(posts, f"first_seen_{key}", checkpoint_dir, sink, trigger)


def read_first_seen(spark: SparkSession, table_dir: str, key: str = "mid") -> DataFrame:
    """(key, first_day) for every key, from all upserted versions."""
    versions = read_versions(spark, table_dir, f"{key} string, first_day date")
    return versions.groupBy(key).agg(F.min("first_day").alias("first_day"))


def compact_active_users(spark: SparkSession, table_dir: str, compact_dir: str, days: list[str]) -> None:
    """Fold all versions of closed days into one partition per day under ``compact_dir``.

    Run once no later post can change those days; readers then read the
    compacted days plus the versions of open days.
    """
    current = read_active_users(spark, table_dir).where(F.col("log_date").isin([F.lit(d).cast("date") for d in days]))
    overwrite_partitions(current, compact_dir, ["log_date"])


def read_active_users(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current daily-active-user table from all upserted versions."""
    winner = F.struct(F.col("ts"), F.col("mid").isNull(), F.col("mid"), F.col("post_id"))
    current = read_keyed_table(spark, table_dir, ["log_date", "uid"], winner, pick_max=False, schema=_ACTIVE_USERS)
    return current.select(*ACTIVE_USER_COLUMNS)


def start_coupon_alert_job(
    posts: DataFrame,
    state_dir: str,
    alerts_dir: str,
    checkpoint_dir: str,
    length_s: int = 300,
    slide_s: int = 5,
    min_accounts: int = 3,
    wait_s: int = ALERT_WAIT_S,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Flag coupon abuse per device window and keep at most one alert per device-minute.

    Each micro-batch stores its events as device panes under ``state_dir/panes``
    (by day) and moves the clock, the latest pane seen.  A window is judged once
    the clock is ``wait_s`` seconds past its end.  Posts that come later, however
    late, have the device-minutes around them judged again from all stored panes: an
    alert that changes replaces the stored one, and one that no longer holds is
    withdrawn.  A replayed batch rewrites its own panes, clock and alerts.
    """
    pane_s = alerts._pane_seconds(length_s, slide_s)
    wait, span, day = -(-wait_s // pane_s), length_s // pane_s, max(1, 86400 // pane_s)
    evts = logs.events(posts).where(F.col("mid").isNotNull())
    panes_dir, clock_dir = f"{state_dir}/panes", f"{state_dir}/clock"
    pane_type = "mid string, pane long, posts array<struct<t:long,event_id:string,post_id:long>>, uids array<string>, items array<string>, browsed boolean, pane_day long"
    minute = F.floor((F.col("end") * pane_s) / 60).cast("long")

    def device_minutes(panes: DataFrame, after: int, until: int) -> DataFrame:
        """The device-minutes in which windows over these panes end, for ends in (after, until]."""
        ends = alerts.ascending(F.greatest(F.col("pane") + 1, F.lit(after + 1)), F.least(F.col("pane") + span, F.lit(until)))
        return panes.select("mid", F.explode(ends).alias("end")).select("mid", minute.alias("minute")).distinct()

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        panes = alerts.device_panes(batch, length_s, slide_s, order_millis=True)
        panes = panes.withColumn("pane_day", F.floor(F.col("pane") / day).cast("long")).persist()
        numbered = panes.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        overwrite_partitions(numbered.repartition("pane_day"), panes_dir, ["pane_day", "batch_id"])
        earliest, latest = panes.agg(F.min("pane"), F.max("pane")).first()
        clocks = read_versions(spark, clock_dir, "clock long").where(F.col("batch_id") < int(batch_id))
        before = clocks.agg(F.max("clock")).first()[0]
        clock = max((x for x in (before, latest) if x is not None), default=None)
        write_batch_version(spark.createDataFrame([(clock,)], "clock long"), clock_dir, batch_id)
        judged, until = (-(2**40) if before is None else before - wait), 0 if clock is None else clock - wait
        if earliest is None:
            until = judged
        # Minutes of windows that are due now, and of windows judged before that the batch adds to.
        stored = read_versions(spark, panes_dir, pane_type).where(F.col("batch_id") <= int(batch_id))
        first = min(judged, earliest if earliest is not None else judged) - 2 * span - 120 // pane_s
        stored = stored.where((F.col("pane_day") >= first // day) & (F.col("pane") >= first) & (F.col("pane") < until))
        late = device_minutes(panes, -(2**40), judged)
        affected = device_minutes(stored, judged, until).union(late).distinct().persist()
        # All panes that a window ending in an affected minute holds, found by blocks of its length.
        block_s = length_s + 60
        blocks = F.sequence(F.floor((F.col("minute") * 60 - length_s) / block_s), F.floor((F.col("minute") * 60 + 59) / block_s))
        wanted = affected.select("mid", F.explode(blocks).alias("block")).distinct()
        needed = stored.withColumn("block", F.floor(F.col("pane") * pane_s / block_s)).join(wanted, ["mid", "block"], "left_semi")
        runs = alerts.window_segments(alerts.merged_panes(needed), length_s, slide_s, min_accounts=min_accounts)
        windows = alerts.alert_columns(alerts.segments_to_windows(runs, length_s, slide_s))
        windows = windows.where(F.unix_micros("window_end") <= until * pane_s * alerts.MICROS)
        found = alerts.throttle_alerts(windows)
        key = affected.select(F.concat_ws("_", "mid", F.col("minute").cast("string")).alias("alert_id"), F.col("mid").alias("device"))
        # A minute without an alert is written too, without a time: it withdraws what is stored.
        rows = key.join(found, "alert_id", "left").select("alert_id", F.col("device").alias("mid"), "ts", "uids", "item_ids", "events")
        known = read_versions(spark, alerts_dir, ALERT_COLUMNS).where(F.col("batch_id") < int(batch_id)).select("alert_id").distinct()
        withdrawn = rows.where("ts is null").join(known, "alert_id", "left_semi")
        write_batch_version(rows.where("ts is not null").union(withdrawn), alerts_dir, batch_id)
        panes.unpersist()
        affected.unpersist()

    return _start(evts, "coupon_alert_job", checkpoint_dir, sink, trigger)


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """Stored alerts as they stand now: one per alert_id, withdrawn ones left out."""
    current = read_keyed_table(spark, alerts_dir, ["alert_id"], F.col("batch_id"), schema=ALERT_COLUMNS)
    return current.where("ts is not null")


def read_alert_revisions(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """How late posts changed stored alerts, from when each was first raised to now (see ``alert_revisions``)."""
    raised = read_keyed_table(spark, alerts_dir, ["alert_id"], F.col("batch_id"), pick_max=False, schema=ALERT_COLUMNS)
    return alerts.alert_revisions(raised, read_alerts(spark, alerts_dir))


def start_change_capture(
    entries: DataFrame,
    topics_dir: str,
    checkpoint_dir: str,
    routes=changes.CHANGE_ROUTES,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Route captured row changes to topic folders as camelCase JSON, in sequence order.

    A replayed entry (same sequence) is published once; the checkpoint makes a
    restart resume after the last published batch.
    """
    routed, seen_dir = changes.routed_changes(entries, routes, drop_replays=False), f"{checkpoint_dir}/published"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = first_deliveries(batch, batch_id, seen_dir, "sequence", ("row_index", "topic")).persist()
        # Files of a topic, read by name, hold its rows in order; a busy topic is written by many tasks.
        ordered = batch.repartitionByRange("topic", "sequence", "row_index").sortWithinPartitions("topic", "sequence", "row_index")
        out = ordered.select("sequence", "row_index", "value", "topic", F.lit(int(batch_id)).cast("long").alias("batch_id"))
        overwrite_partitions(out, topics_dir, ["topic", "batch_id"])
        _publish_positions(batch, batch_id, seen_dir, "sequence")
        batch.unpersist()

    return _start(routed, "change_capture", checkpoint_dir, sink, trigger)


def start_user_dimension(
    entries: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert the current row of each user from captured inserts and updates."""
    rows = changes.table_rows(entries, "user_info", ["INSERT", "UPDATE"], changes.USER_INFO_FIELDS)
    rows = rows.where(F.col("id").isNotNull() & (F.col("id") != F.lit(""))).drop("event_type", "executed_at")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(batch, table_dir, batch_id)

    return _start(rows, "user_dimension", checkpoint_dir, sink, trigger)


def read_users(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current users: the change with the highest (sequence, row_index) per id."""
    current = read_keyed_table(spark, table_dir, ["id"], F.struct("sequence", "row_index"), schema=f"{_USERS}, {_CHANGE}")
    return current.select(
        F.col("id").alias("user_id"),
        "login_name",
        "nick_name",
        "name",
        "phone_num",
        "email",
        "user_level",
        "birthday",
        "gender",
        "create_time",
        "operate_time",
        "sequence",
    )


ORDER_STATE_FIELDS = ["id", "order_status", "user_id", "total_amount", "create_time", "operate_time", "province_id"]
_STATE = ", ".join(f"{f} string" for f in ORDER_STATE_FIELDS)


def start_orders_current(
    entries: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Merge captured order inserts, updates and deletes into the current order table.

    Every change is stored as a version keyed by id; a delete is kept as a
    tombstone so that it hides earlier versions.  Replaying a batch rewrites
    its own version, so replaying the same changes gives the same table.
    """
    rows = changes.table_rows(entries, "order_info", ["INSERT", "UPDATE", "DELETE"], ORDER_STATE_FIELDS)
    rows = rows.where(F.col("id").isNotNull() & (F.col("id") != F.lit(""))).drop("executed_at")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(batch, table_dir, batch_id)

    return _start(rows, "orders_current", checkpoint_dir, sink, trigger)


def read_orders_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current orders: the latest change per id, ids whose latest change is a delete left out."""
    current = read_keyed_table(spark, table_dir, ["id"], F.struct("sequence", "row_index"), schema=f"{_STATE}, event_type string, {_CHANGE}")
    live = current.where(F.col("event_type") != F.lit("DELETE"))
    return live.select(*ORDER_STATE_FIELDS, F.col("sequence").alias("last_sequence"))


def start_topic_publisher(
    messages: DataFrame,
    bootstrap_servers: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish unkeyed ``(topic, value)`` rows to Kafka, each row to its own topic.

    Feed it the routed output of the intake or change-capture operators
    (``logs.stamp_and_route`` filtered to routable posts, or
    ``changes.routed_changes``).  Needs the Spark Kafka connector.
    """
    writer = (
        messages.select("topic", F.col("value").cast("string").alias("value"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint_dir)
    )
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def start_orders_from_changes(
    entries: DataFrame,
    orders_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Turn captured order inserts into masked, dated order rows upserted by id.

    Rows without an id or with an impossible create_time go to the quarantine
    with their reason; the orders table keeps, per id, the row with the
    highest (sequence, row_index).
    """
    rows = changes.inserted_orders(entries)
    staged = rows.withColumn("reason", orders.captured_order_reject_reason(F.col("id"), F.col("create_time")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.where(F.col("reason").isNull())
        write_batch_version(orders.prepare_orders(good, keep=["sequence", "row_index"]), orders_dir, batch_id)
        bad = batch.where(F.col("reason").isNotNull()).select("sequence", "row_index", "id", "create_time", "reason")
        write_batch_version(bad, quarantine_dir, batch_id)
        batch.unpersist()

    return _start(staged, "orders_from_changes", checkpoint_dir, sink, trigger)


def read_orders_from_changes(spark: SparkSession, orders_dir: str) -> DataFrame:
    """Orders from the change log: the latest inserted row per id."""
    current = read_keyed_table(spark, orders_dir, ["id"], F.struct("sequence", "row_index"), schema=f"{_ORDER}, {_CHANGE}")
    return current.select(*orders.ORDER_FIELDS, "create_date", "create_hour")


def start_preview(df: DataFrame, name: str, rows: int = 1000, trigger: dict | None = None) -> StreamingQuery:
    """Print up to ``rows`` rows of every micro-batch to the console, for watching a stream."""
    writer = df.writeStream.queryName(name).format("console").option("numRows", str(rows)).option("truncate", "false")
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def start_order_ingest(
    records: DataFrame,
    orders_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Bind, mask and upsert order messages by id; quarantine rejected messages."""
    bound = orders.bound_messages(records, orders.ORDER_TOPIC, orders.ORDER_FIELDS)
    reason = orders.order_reject_reason(F.col("is_object"), F.col("id"), F.col("create_time"))
    staged = bound.withColumn("reason", reason)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.where(F.col("reason").isNull())
        prepared = orders.prepare_orders(good, keep=orders.MESSAGE_KEYS)
        write_batch_version(prepared, orders_dir, batch_id)
        rejected = batch.where(F.col("reason").isNotNull()).select("kafka_partition", "msg_offset", "reason", "value")
        write_batch_version(rejected, quarantine_dir, batch_id)
        batch.unpersist()

    return _start(staged, "order_ingest", checkpoint_dir, sink, trigger)


def read_orders(spark: SparkSession, orders_dir: str) -> DataFrame:
    """Current orders table: the latest message per id."""
    current = read_keyed_table(spark, orders_dir, ["id"], F.struct(*orders.MESSAGE_KEYS), schema=f"{_ORDER}, broker_ts timestamp, kafka_partition int, msg_offset long")
    return current.select(*orders.ORDER_FIELDS, "create_date", "create_hour")


def start_order_line_join(
    records: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    within_s: int = 120,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Join the order and order-line streams under two-minute event-time watermarks.

    Each side keeps state only as long as a matching message can still
    arrive; pairs are appended once, so a restart from the checkpoint adds no
    duplicate pair.
    """
    delay = f"{int(within_s)} seconds"
    unique = records.withWatermark("broker_ts", delay).dropDuplicatesWithinWatermark(
        ["topic", "kafka_partition", "msg_offset"]
    )
    o = orders.bound_messages(unique, orders.ORDER_TOPIC, ["id", "user_id", "province_id"])
    o = o.where(F.col("is_object") & F.col("id").isNotNull() & (F.col("id") != F.lit("")))
    line = orders.bound_messages(unique, orders.LINE_TOPIC, ["id", "order_id", "sku_id", "sku_num", "order_price"])
    line = line.where(F.col("is_object") & F.col("id").isNotNull() & (F.col("id") != F.lit("")))
    pairs = orders.join_lines_to_orders(o, line, within_s)
    writer = (
        pairs.writeStream.queryName("order_line_join")
        .outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"processingTime": "2 seconds"}))
    )
    return writer.start()


def start_startup_store(posts: DataFrame, store_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the dashboard's first startups of accounts and devices current (see ``dashboard.hourly_figures``)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        dashboard.store_startups(batch, store_dir, batch_id)

    return _start(posts, "startup_store", checkpoint_dir, sink, trigger)


def start_order_store(records: DataFrame, store_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the dashboard's orders by creation day current."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        dashboard.store_orders(batch, store_dir, batch_id)

    return _start(records, "order_store", checkpoint_dir, sink, trigger)


def start_quarantine_collection(outcomes: DataFrame, collection_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the rejected records of one source to ``collection_dir`` with their source and reason.

    ``outcomes`` comes from :mod:`shopstream.operators.quarantine`.  A batch
    without rejected records writes nothing; a replayed batch replaces what it
    appended, and a re-delivered record is appended once.
    """
    seen_dir = f"{checkpoint_dir}/appended"

    def sink(batch: DataFrame, batch_id: int) -> None:
        rejected = first_deliveries(batch, batch_id, seen_dir, "position", ("row_index",)).where(F.col("outcome") != quarantine.OK).persist()
        if not rejected.isEmpty():
            rows = rejected.select("source", "log_date", F.col("outcome").alias("reason"), "record", F.lit(int(batch_id)).cast("long").alias("batch_id"))
            overwrite_partitions(rows, collection_dir, ["source", "batch_id"])
            _publish_positions(rejected, batch_id, seen_dir, "position")
        rejected.unpersist()

    return _start(outcomes, "quarantine_collection", checkpoint_dir, sink, trigger)


DOCUMENTS = (
    "line_id string, order_id string, dt date, user_id string, user_gender string, user_age int, user_level string,"
    " sku_id string, sku_name string, sku_num long, order_price decimal(18,2), is_joined boolean"
)


def start_sale_documents(
    records: DataFrame, entries: DataFrame, skus: DataFrame, state_dir: str, documents_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep a sale document for every order line, however far apart line, order and user arrive.

    ``state_dir`` holds all orders, lines and users.  A batch finds the lines that
    its rows touch, directly or through their order or buyer, and writes their
    documents again, keyed by line_id.  A line without an order waits.
    """
    states = sale_documents.message_states(records).union(sale_documents.user_states(entries))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch_version(batch, state_dir, batch_id)
        stored = read_versions(spark, state_dir, sale_documents.STATES).where(F.col("batch_id") <= int(batch_id)).drop("batch_id")
        new = spark.read.schema(sale_documents.STATES).parquet(f"{state_dir}/batch_id={int(batch_id)}")

        def ids(rows: DataFrame, kind: str, column: str, name: str) -> DataFrame:
            return rows.where((F.col("kind") == kind) & F.col(column).isNotNull()).select(F.col(column).alias(name)).distinct()

        def of_kind(kind: str, column: str, keys: DataFrame) -> DataFrame:
            rows = stored.where(F.col("kind") == kind)
            return rows.join(keys, rows[column] == keys[keys.columns[0]], "left_semi")

        orders_touched = ids(new, sale_documents.ORDER, "id", "key").union(
            ids(of_kind(sale_documents.ORDER, "user_id", ids(new, sale_documents.USER, "id", "key")), sale_documents.ORDER, "id", "key")
        )
        lines_touched = ids(new, sale_documents.LINE, "id", "key").union(
            ids(of_kind(sale_documents.LINE, "order_id", orders_touched), sale_documents.LINE, "id", "key")
        ).distinct()
        lines = sale_documents.latest_states(of_kind(sale_documents.LINE, "id", lines_touched)).persist()
        order_rows = sale_documents.latest_states(of_kind(sale_documents.ORDER, "id", ids(lines, sale_documents.LINE, "order_id", "key"))).persist()
        users = sale_documents.latest_states(of_kind(sale_documents.USER, "id", ids(order_rows, sale_documents.ORDER, "user_id", "key")))
        documents = sale_documents.sale_documents(lines.union(order_rows).union(users), skus).withColumn("is_joined", F.lit(True))
        # A line that has moved to an order that is not there yet takes its document back.
        waiting = lines.select(F.col("id").alias("line_id")).join(documents.select("line_id"), "line_id", "left_anti").withColumn("is_joined", F.lit(False))
        write_batch_version(documents.unionByName(waiting, allowMissingColumns=True), documents_dir, batch_id)
        lines.unpersist()
        order_rows.unpersist()

    return _start(states, "sale_documents", checkpoint_dir, sink, trigger)


def read_sale_documents(spark: SparkSession, documents_dir: str) -> DataFrame:
    """Sale documents as they stand now, one per line_id; no rows before the first batch."""
    current = read_keyed_table(spark, documents_dir, ["line_id"], F.col("batch_id"), schema=DOCUMENTS)
    return current.where("is_joined").drop("is_joined")


ORDER_STATES = "id string, state struct<broker_ts:timestamp,message_id:long,order_status:string,total_amount:string,arrived_at:timestamp>, messages long"


def start_order_states(messages: DataFrame, states_dir: str, quarantine_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert orders from messages that come late and out of order, and quarantine rejected ones.

    Each batch writes its latest state and its number of messages per order; the
    highest position wins however late it comes, so no watermark drops a message.
    """
    bound = orders.bound_order_states(messages)
    seen_dir = f"{checkpoint_dir}/accepted"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = first_deliveries(batch, batch_id, seen_dir, "message_id").persist()
        write_batch_version(orders.latest_order_states(batch.where("reason is null")), states_dir, batch_id)
        write_batch_version(batch.where("reason is not null").select("message_id", "reason", "value"), quarantine_dir, batch_id)
        _publish_positions(batch, batch_id, seen_dir, "message_id")
        batch.unpersist()

    return _start(bound, "order_states", checkpoint_dir, sink, trigger)


def read_order_states(spark: SparkSession, states_dir: str) -> DataFrame:
    """Current orders with how late the message behind each came (see ``orders.orders_with_lateness``)."""
    versions = read_versions(spark, states_dir, ORDER_STATES)
    return orders.with_lateness(versions.groupBy("id").agg(F.max("state").alias("state"), F.sum("messages").alias("messages")))
