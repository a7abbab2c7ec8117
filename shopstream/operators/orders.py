"""Orders: bind lenient JSON, reject, de-duplicate, mask, and total revenue.

Order messages are unkeyed JSON after-images.  Producers disagree on key
style (``totalAmount`` or ``total_amount``) and on value types (text or
numbers), so keys bind to record fields ignoring case and underscores, the
later of two matching keys winning, and values are read as text.

An order id may be sent more than once; the message with the latest
``(broker_ts, kafka_partition, msg_offset)`` is the order.  Re-delivered
copies of a message share that key, so taking the maximum also absorbs them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.json_fields import is_object, lenient_entries, lenient_field, plain_number
from shopstream.functions.text import mask_name, mask_phone, money
from shopstream.functions.times import as_date, is_local_datetime, local_date, local_hour
from shopstream.sources.tables import ORDER_MESSAGES, TOPIC_RECORDS, drop_copies

ORDER_TOPIC = "order_info"
LINE_TOPIC = "order_detail"

# Order record fields in record order.
ORDER_FIELDS = [
    "id",
    "province_id",
    "consignee",
    "order_comment",
    "consignee_tel",
    "order_status",
    "payment_way",
    "user_id",
    "img_url",
    "total_amount",
    "expire_time",
    "delivery_address",
    "create_time",
    "operate_time",
    "tracking_no",
    "parent_order_id",
    "out_trade_no",
    "trade_body",
]

LINE_FIELDS = ["id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num", "create_time"]

# Fields the revenue reports read; binding only these keeps the plan narrow.
REVENUE_FIELDS = ["id", "user_id", "province_id", "total_amount", "create_time"]

MESSAGE_KEYS = ["broker_ts", "kafka_partition", "msg_offset"]


def bound_fields(msgs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """All columns, is_object, and one text column for each field that ``value`` binds leniently.

    The parse stands in a generator, so filters on the fields stay above it and
    a message is parsed once, whatever its columns are used for.
    """
    read = msgs.select("*", F.explode(F.array(lenient_entries(F.col("value")))).alias("_entries"))
    bound = [plain_number(lenient_field(F.col("_entries"), f), F.col("value")).alias(f) for f in fields]
    return read.select(*msgs.columns, is_object(F.col("_entries")).alias("is_object"), *bound)


def bound_messages(msgs: DataFrame, topic: str, fields: Sequence[str]) -> DataFrame:
    """Messages of one topic with fields bound leniently (copies not yet removed).

    Columns: kafka_partition, msg_offset, broker_ts, value, is_object, and one
    text column per field.
    """
    m = msgs.where(F.col("topic") == F.lit(topic))
    return bound_fields(m.select("kafka_partition", "msg_offset", "broker_ts", "value"), fields)


def order_reject_reason(is_object: Column, order_id: Column, create_time: Column) -> Column:
    """First failing check of an order message, NULL when it becomes an order."""
    return (
        F.when(~is_object, F.lit("bad_json"))
        .when(order_id.isNull() | (order_id == F.lit("")), F.lit("no_id"))
        .when(~is_local_datetime(create_time), F.lit("bad_create_time"))
    )


def captured_order_reject_reason(order_id: Column, create_time: Column) -> Column:
    """Why a captured order row cannot become an order, NULL when it can."""
    return F.when(order_id.isNull() | (order_id == F.lit("")), F.lit("no_id")).when(
        ~is_local_datetime(create_time), F.lit("bad_create_time")
    )


def order_rejects(msgs: DataFrame) -> DataFrame:
    """Order messages that cannot become order rows: kafka_partition, msg_offset, reason, value."""
    b = bound_messages(msgs, ORDER_TOPIC, ["id", "create_time"])
    reason = order_reject_reason(F.col("is_object"), F.col("id"), F.col("create_time"))
    out = b.select("kafka_partition", "msg_offset", reason.alias("reason"), "value").where(F.col("reason").isNotNull())
    return out.dropDuplicates(["kafka_partition", "msg_offset"])


def latest_orders(msgs: DataFrame, fields: Sequence[str] = ORDER_FIELDS) -> DataFrame:
    """Valid orders, one per id from the latest message; columns are ``fields`` as text."""
    fields = list(fields)
    for required in ("id", "create_time"):
        if required not in fields:
            fields.append(required)
    b = bound_messages(msgs, ORDER_TOPIC, fields)
    ok = b.where(order_reject_reason(F.col("is_object"), F.col("id"), F.col("create_time")).isNull())
    others = [f for f in fields if f != "id"]
    latest = ok.groupBy("id").agg(F.max(F.struct(*MESSAGE_KEYS, *others)).alias("l"))
    return latest.select("id", *[F.col(f"l.{f}").alias(f) for f in others])


def prepare_orders(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Mask names and phones, type the amount and derive creation date and hour.

    Fields missing from ``orders`` come out NULL; the result has the full
    order record columns plus create_date and create_hour, then ``keep``.
    """
    present = set(orders.columns)

    def text(f: str) -> Column:
        return F.col(f) if f in present else F.lit(None).cast("string")

    cols = []
    for f in ORDER_FIELDS:
        if f == "consignee":
            cols.append(mask_name(text(f)).alias(f))
        elif f == "consignee_tel":
            cols.append(mask_phone(text(f)).alias(f))
        elif f == "total_amount":
            cols.append(money(text(f)).alias(f))
        else:
            cols.append(text(f).alias(f))
    cols.append(local_date(text("create_time")).alias("create_date"))
    cols.append(local_hour(text("create_time")).alias("create_hour"))
    return orders.select(*cols, *keep)


def revenue_orders(msgs: DataFrame) -> DataFrame:
    """Orders narrowed to what revenue reports need: id, user_id, province_id,
    total_amount (decimal), create_date, create_hour."""
    o = latest_orders(msgs, REVENUE_FIELDS)
    return o.select(
        "id",
        "user_id",
        "province_id",
        money(F.col("total_amount")).alias("total_amount"),
        local_date(F.col("create_time")).alias("create_date"),
        local_hour(F.col("create_time")).alias("create_hour"),
    )


def _amount_sum() -> Column:
    return F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(18,2)")


def order_amount_total(orders: DataFrame, day: str) -> DataFrame:
    """One row: create_date, order_amount (0 when none) and orders for ``day``."""
    d = as_date(day)
    on_day = orders.where(F.col("create_date") == F.lit(d))
    return on_day.agg(_amount_sum().alias("order_amount"), F.count("*").alias("orders")).select(
        F.lit(d).alias("create_date"), "order_amount", "orders"
    )


def order_amount_by_hour(orders: DataFrame, day: str) -> DataFrame:
    """Per creation hour of ``day``: order_amount and orders; empty hours absent."""
    on_day = orders.where(F.col("create_date") == F.lit(as_date(day)))
    return on_day.groupBy("create_hour").agg(_amount_sum().alias("order_amount"), F.count("*").alias("orders"))


def order_amount_daily_series(orders: DataFrame) -> DataFrame:
    """Per creation day: orders, order_amount and distinct buyers."""
    buyer = F.when(F.col("user_id") != F.lit(""), F.col("user_id"))
    return orders.groupBy("create_date").agg(
        F.count("*").alias("orders"),
        F.sum("total_amount").cast("decimal(18,2)").alias("order_amount"),
        F.count_distinct(buyer).alias("buyers"),
    )


def order_hour_map(orders: DataFrame) -> DataFrame:
    """Per creation day, a sparse map from hour to order amount."""
    per_hour = orders.groupBy("create_date", "create_hour").agg(_amount_sum().alias("amount"))
    return per_hour.groupBy("create_date").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("create_hour", "amount")))).alias("hours")
    )


def sales_by_province(orders: DataFrame, provinces: DataFrame, day: str) -> DataFrame:
    """Orders and amount by delivery province for ``day``, with the province name.

    The province table is a fixed-size dimension; Spark broadcasts it when its
    measured size is under the broadcast threshold.
    """
    on_day = orders.where(F.col("create_date") == F.lit(as_date(day)))
    per = on_day.groupBy("province_id").agg(F.count("*").alias("orders"), _amount_sum().alias("order_amount"))
    names = provinces.select(F.col("province_id").cast("string").alias("pid"), F.col("name").alias("province_name"))
    joined = per.join(names, per["province_id"] == names["pid"], "left")
    return joined.select("province_id", "province_name", "orders", "order_amount")


def order_lines_and_orders(msgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order and order-line messages that are JSON objects with an id (copies removed)."""
    msgs = drop_copies(msgs, TOPIC_RECORDS)
    orders = bound_messages(msgs, ORDER_TOPIC, ["id", "user_id", "province_id"]).where(
        F.col("is_object") & F.col("id").isNotNull() & (F.col("id") != F.lit(""))
    )
    lines = bound_messages(msgs, LINE_TOPIC, ["id", "order_id", "sku_id", "sku_num", "order_price"]).where(
        F.col("is_object") & F.col("id").isNotNull() & (F.col("id") != F.lit(""))
    )
    return orders, lines


def join_lines_to_orders(orders: DataFrame, lines: DataFrame, within_s: int = 120) -> DataFrame:
    """Pair each line with its order when broker times are within ``within_s`` seconds.

    Equi-join on order id with a time-range condition, so the same plan runs
    as a stream-stream join under watermarks.
    """
    o = orders.select(
        F.col("id").alias("order_id"),
        F.col("user_id"),
        F.col("province_id"),
        F.col("broker_ts").alias("order_broker_ts"),
    )
    line = lines.select(
        F.col("id").alias("line_id"),
        F.col("order_id").alias("line_order_id"),
        "sku_id",
        F.col("sku_num").try_cast("bigint").alias("sku_num"),
        money(F.col("order_price")).alias("order_price"),
        F.col("broker_ts").alias("line_broker_ts"),
    )
    cond = (
        (o["order_id"] == line["line_order_id"])
        & (line["line_broker_ts"] >= o["order_broker_ts"] - F.expr(f"INTERVAL {int(within_s)} SECONDS"))
        & (line["line_broker_ts"] <= o["order_broker_ts"] + F.expr(f"INTERVAL {int(within_s)} SECONDS"))
    )
    joined = o.join(line, cond, "inner")
    return joined.select(
        "order_id",
        "line_id",
        "user_id",
        "province_id",
        "sku_id",
        "sku_num",
        "order_price",
        "order_broker_ts",
        "line_broker_ts",
    )


def bound_order_states(messages: DataFrame) -> DataFrame:
    """Messages with order states, their fields bound, and the reason why one is rejected."""
    fields = ["id", "create_time", "order_status", "total_amount"]
    bound = bound_fields(messages.select("message_id", "broker_ts", "arrived_at", "value"), fields)
    return bound.withColumn("reason", order_reject_reason(F.col("is_object"), F.col("id"), F.col("create_time")))


def latest_order_states(accepted: DataFrame) -> DataFrame:
    """Per id, the state with the highest broker_ts, then message_id, and the number of messages (no copies among them)."""
    state = F.struct("broker_ts", "message_id", "order_status", "total_amount", "arrived_at")
    return accepted.groupBy("id").agg(F.max(state).alias("state"), F.count("*").alias("messages"))


def with_lateness(states: DataFrame) -> DataFrame:
    """The state of each order as columns, with how late its message was read."""
    late = F.unix_micros("state.arrived_at") - F.unix_micros("state.broker_ts")
    return states.select(
        "id",
        "state.order_status",
        F.col("state.total_amount").try_cast("decimal(18,2)").alias("total_amount"),
        "state.broker_ts",
        "state.arrived_at",
        F.floor(late / 1000).cast("long").alias("lateness_ms"),
        "messages",
    )


def orders_with_lateness(messages: DataFrame) -> DataFrame:
    """Current state of each order from messages that come late and out of order.

    The accepted message with the highest broker_ts, then message_id, wins,
    however late it was read; ``lateness_ms`` tells how late that was and
    ``messages`` counts the accepted messages.  The largest lateness is the
    watermark with which a stream would lose no order.
    """
    accepted = bound_order_states(messages).where("reason is null").drop("value", "is_object", "reason")
    return with_lateness(latest_order_states(drop_copies(accepted, ORDER_MESSAGES)))
