"""DuckDB SQL stating what the order-topic jobs return, with default parameters.

Keys bind to fields ignoring case and underscores: for each field the last
key of the object whose normalised form matches is read.
"""

WS = "' ' || chr(9) || chr(10) || chr(13)"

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

VALID_TIME = (
    "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
    " AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)


def bind(field: str) -> str:
    """SQL reading one field from ``obj`` (with its key list ``ks``) leniently."""
    norm = field.replace("_", "").lower()
    key = f"list_filter(ks, lambda k: lower(replace(k, '_', '')) = '{norm}')[-1]"
    return f"json_extract_string(obj, '$.\"' || {key} || '\"') AS {field}"


def messages_cte(topic: str, fields: list[str], tag: str = "", first: bool = True) -> str:
    """Distinct messages of a topic with fields bound, as CTEs m, o, b, f suffixed by ``tag``."""
    cols = ",\n       ".join(bind(f) for f in fields)
    lead = "WITH" if first else ","
    return f"""
{lead} m{tag} AS (SELECT DISTINCT * FROM topic_records WHERE topic = '{topic}'),
o{tag} AS (SELECT kafka_partition, msg_offset, broker_ts, value,
             CASE WHEN json_valid(trim(value, {WS})) AND json_type(trim(value, {WS})) = 'OBJECT'
                  THEN trim(value, {WS})::JSON END AS obj
      FROM m{tag}),
b{tag} AS (SELECT *, json_keys(obj) AS ks FROM o{tag}),
f{tag} AS (SELECT kafka_partition, msg_offset, broker_ts, value, obj,
       {cols}
      FROM b{tag})
"""


def latest_orders_cte(fields: list[str], first: bool = True, tag: str = "") -> str:
    """Valid orders, one per id from the latest message (CTE named ``latest``)."""
    return messages_cte("order_info", fields, tag=tag, first=first) + f"""
, valid AS (SELECT * FROM f{tag} WHERE obj IS NOT NULL AND id IS NOT NULL AND id <> ''
                                AND {VALID_TIME.format(c='create_time')}),
latest AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY broker_ts DESC, kafka_partition DESC, msg_offset DESC) AS rn
    FROM valid) WHERE rn = 1)
"""


def revenue_cte(first: bool = True, tag: str = "") -> str:
    """Orders narrowed to id, user_id, province_id, total_amount, create_date, create_hour (CTE ``orders``)."""
    return latest_orders_cte(["id", "user_id", "province_id", "total_amount", "create_time"], first, tag) + """
, orders AS (SELECT id, user_id, province_id, TRY_CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
                    CAST(substr(create_time, 1, 10) AS DATE) AS create_date, substr(create_time, 12, 2) AS create_hour
             FROM latest)
"""


REVENUE_CTE = revenue_cte()

ORDER_AMOUNT_TOTAL_SQL = REVENUE_CTE + """
SELECT DATE '2025-12-10' AS create_date,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS order_amount, count(*) AS orders
FROM orders WHERE create_date = DATE '2025-12-10'
"""

ORDER_AMOUNT_BY_HOUR_SQL = REVENUE_CTE + """
SELECT create_hour, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS order_amount, count(*) AS orders
FROM orders WHERE create_date = DATE '2025-12-10' GROUP BY create_hour
"""

ORDER_AMOUNT_DAILY_SERIES_SQL = REVENUE_CTE + """
SELECT create_date, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(18,2)) AS order_amount,
       count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS buyers
FROM orders GROUP BY create_date
"""

ORDER_HOUR_MAP_SQL = REVENUE_CTE + """
, h AS (SELECT create_date, create_hour, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS amount
        FROM orders GROUP BY 1, 2)
SELECT create_date, map(list(create_hour ORDER BY create_hour), list(amount ORDER BY create_hour)) AS hours
FROM h GROUP BY create_date
"""

SALES_BY_PROVINCE_SQL = REVENUE_CTE + """
, per AS (SELECT province_id, count(*) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS order_amount
          FROM orders WHERE create_date = DATE '2025-12-10' GROUP BY province_id)
SELECT per.province_id, p.name AS province_name, per.orders, per.order_amount
FROM per LEFT JOIN provinces p ON CAST(p.province_id AS VARCHAR) = per.province_id
"""

ORDER_REJECTS_SQL = messages_cte("order_info", ["id", "create_time"]) + f"""
SELECT kafka_partition, msg_offset, reason, value FROM (
  SELECT kafka_partition, msg_offset, value,
         CASE WHEN obj IS NULL THEN 'bad_json'
              WHEN id IS NULL OR id = '' THEN 'no_id'
              WHEN create_time IS NULL OR NOT {VALID_TIME.format(c='create_time')} THEN 'bad_create_time' END AS reason
  FROM f) WHERE reason IS NOT NULL
"""

ORDER_INGEST_JOB_SQL = latest_orders_cte(ORDER_FIELDS) + """
SELECT id, province_id,
       CASE WHEN consignee IS NULL THEN NULL ELSE substr(consignee, 1, 1) || '**' END AS consignee,
       order_comment,
       CASE WHEN consignee_tel IS NULL THEN NULL
            WHEN length(consignee_tel) < 11 THEN '****'
            ELSE substr(consignee_tel, 1, 3) || '****' || substr(consignee_tel, 8, 4) END AS consignee_tel,
       order_status, payment_way, user_id, img_url, TRY_CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
       expire_time, delivery_address, create_time, operate_time, tracking_no, parent_order_id, out_trade_no,
       trade_body, CAST(substr(create_time, 1, 10) AS DATE) AS create_date, substr(create_time, 12, 2) AS create_hour
FROM latest
"""

LINES_CTE = """
, orders AS (SELECT id, user_id, province_id, broker_ts FROM fo WHERE obj IS NOT NULL AND id IS NOT NULL AND id <> ''),
lines AS (SELECT id, order_id, sku_id, sku_num, order_price, broker_ts FROM fl
          WHERE obj IS NOT NULL AND id IS NOT NULL AND id <> ''),
pairs AS (SELECT o.id AS order_id, l.id AS line_id, o.user_id, o.province_id, l.sku_id,
                 TRY_CAST(l.sku_num AS BIGINT) AS sku_num, TRY_CAST(l.order_price AS DECIMAL(18,2)) AS order_price,
                 o.broker_ts AS order_broker_ts, l.broker_ts AS line_broker_ts
          FROM orders o JOIN lines l ON l.order_id = o.id
           AND l.broker_ts BETWEEN o.broker_ts - INTERVAL 2 MINUTE AND o.broker_ts + INTERVAL 2 MINUTE)
"""


TWO_TOPICS_CTE = messages_cte("order_info", ["id", "user_id", "province_id"], tag="o") + messages_cte(
    "order_detail", ["id", "order_id", "sku_id", "sku_num", "order_price"], tag="l", first=False
)


ORDER_LINE_JOIN_JOB_SQL = TWO_TOPICS_CTE + LINES_CTE + """
SELECT order_id, line_id, user_id, province_id, sku_id, sku_num, order_price,
       order_broker_ts AT TIME ZONE 'UTC' AS order_broker_ts, line_broker_ts AT TIME ZONE 'UTC' AS line_broker_ts
FROM pairs
"""
