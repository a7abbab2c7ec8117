"""DuckDB SQL stating what the jobs return that build and read stored tables, with default parameters."""

from shopstream.plans.activity_sql import POSTS_CTE
from shopstream.plans.changes_sql import ROWS_CTE, ROWS_CTE_BODY, USERS_PART, field
from shopstream.plans.orders_sql import VALID_TIME, bind, messages_cte, revenue_cte
from shopstream.plans.reports_sql import COUPON_ALERT_JOB_SQL, WINDOWS_CTE
from shopstream.plans.sales_sql import KEYWORD, tokens, truncated

ACCOUNT_RETENTION_JOB_SQL = POSTS_CTE + """
, active AS (SELECT DISTINCT uid, log_date FROM su),
firsts AS (SELECT uid, min(log_date) AS first_date FROM active GROUP BY uid),
cohorts AS (SELECT first_date, count(*) AS accounts FROM firsts GROUP BY first_date),
back AS (SELECT first_date, log_date, count(*) AS returned FROM active JOIN firsts USING (uid) GROUP BY ALL),
grid AS (SELECT first_date, accounts, CAST(unnest(generate_series(first_date, (SELECT max(log_date) FROM su), INTERVAL 1 DAY)) AS DATE) AS log_date
         FROM cohorts)
SELECT first_date, log_date - first_date AS days_after, accounts, coalesce(returned, 0) AS returned
FROM grid LEFT JOIN back USING (first_date, log_date)
"""

COUPON_ABUSE_ACCOUNTS_JOB_SQL = WINDOWS_CTE + COUPON_ALERT_JOB_SQL.removeprefix(WINDOWS_CTE).replace(
    "SELECT alert_id, arg_max(mid", ", alerts AS (SELECT alert_id, arg_max(mid"
) + """)
SELECT uid, count(*) AS alerts, count(DISTINCT mid) AS devices, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT mid, ts, unnest(uids) AS uid FROM alerts) GROUP BY uid
"""

DASHBOARD_STORE_JOB_SQL = POSTS_CTE + revenue_cte(first=False, tag="_rev") + """
, days AS (SELECT log_date FROM starts UNION SELECT create_date FROM orders),
grid AS (SELECT log_date, lpad(CAST(unnest(range(24)) AS VARCHAR), 2, '0') AS hour FROM days),
a AS (SELECT log_date, hour, count(*) AS dau
      FROM (SELECT log_date, uid, min(log_hour) AS hour FROM su GROUP BY ALL) GROUP BY ALL),
d AS (SELECT log_date, hour, count(*) AS new_devices
      FROM (SELECT mid, min(log_date) AS log_date, arg_min(log_hour, received_at) AS hour
            FROM starts WHERE mid <> '' GROUP BY mid) GROUP BY ALL),
o_h AS (SELECT create_date AS log_date, create_hour AS hour, count(*) AS orders, sum(total_amount) AS amount FROM orders GROUP BY ALL)
SELECT log_date, hour, coalesce(dau, 0) AS dau, coalesce(new_devices, 0) AS new_devices, coalesce(orders, 0) AS orders,
       CAST(coalesce(amount, 0) AS DECIMAL(18,2)) AS order_amount
FROM grid LEFT JOIN a USING (log_date, hour) LEFT JOIN d USING (log_date, hour) LEFT JOIN o_h USING (log_date, hour)
"""

_BAD_ORDER = f"WHEN id IS NULL OR id = '' THEN 'no_id' WHEN NOT coalesce({VALID_TIME.format(c='create_time')}, false) THEN 'bad_create_time' ELSE 'ok' END"

QUARANTINE_REPORT_JOB_SQL = POSTS_CTE + messages_cte("order_info", ["id", "create_time"], tag="_q", first=False) + f"""
, entries AS (SELECT DISTINCT sequence, executed_at, rows FROM change_entries
              WHERE entry_type = 'ROWDATA' AND table_name = 'order_info' AND event_type = 'INSERT'),
inserted AS (SELECT executed_at, unnest(rows) AS row FROM entries),
captured AS (SELECT executed_at, list_filter(row, lambda x: x.name = 'id')[-1].value AS id,
                    list_filter(row, lambda x: x.name = 'create_time')[-1].value AS create_time FROM inserted),
outcomes AS (
  SELECT 'log' AS source, log_date, CASE WHEN obj IS NULL THEN 'bad_json' WHEN log_type IS NULL THEN 'no_log_type'
         WHEN log_type <> 'event' AND coalesce(uid, '') = '' THEN 'no_uid' ELSE 'ok' END AS outcome FROM k
  UNION ALL SELECT 'order', CAST(broker_ts AT TIME ZONE 'UTC' AS DATE), CASE WHEN obj IS NULL THEN 'bad_json' {_BAD_ORDER} FROM f_q
  UNION ALL SELECT 'change', CAST(executed_at AT TIME ZONE 'UTC' AS DATE), CASE {_BAD_ORDER} FROM captured)
SELECT source, log_date, outcome, count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY source, log_date) AS share
FROM outcomes GROUP BY source, log_date, outcome
"""

SALE_INDEX_SEARCH_JOB_SQL = f"""
WITH docs AS (SELECT DISTINCT * FROM sale_detail_daily),
m AS (SELECT *, {truncated('user_age', 'INTEGER')} AS age,
             len(list_intersect({tokens('sku_name')}, {tokens(repr(KEYWORD))})) > 0 AS hit FROM docs)
SELECT dt, count(*) AS documents, count(*) FILTER (hit) AS hits,
       count(*) FILTER (hit AND user_gender = 'M') AS male, count(*) FILTER (hit AND user_gender = 'F') AS female,
       count(*) FILTER (hit AND age < 20) AS under_20, count(*) FILTER (hit AND age BETWEEN 20 AND 30) AS from_20_to_30,
       count(*) FILTER (hit AND age > 30) AS over_30, count(DISTINCT user_id) FILTER (hit) AS buyers,
       coalesce(sum(sku_num) FILTER (hit), 0) AS units
FROM m GROUP BY dt
"""


def _latest(tag: str) -> str:
    newest = "ORDER BY broker_ts DESC, kafka_partition DESC, msg_offset DESC"
    return f"(SELECT * FROM f{tag} WHERE obj IS NOT NULL AND id <> '' QUALIFY row_number() OVER (PARTITION BY id {newest}) = 1)"


REALTIME_SALE_DETAIL_JOB_SQL = (
    messages_cte("order_info", ["id", "user_id", "create_time"], tag="_o")
    + messages_cte("order_detail", ["id", "order_id", "sku_id", "sku_num", "order_price"], tag="_l", first=False)
    + ","
    + ROWS_CTE_BODY
    + USERS_PART
    + f"""
, ord AS (SELECT id AS order_id, user_id, CASE WHEN {VALID_TIME.format(c='create_time')} THEN CAST(substr(create_time, 1, 10) AS DATE) END AS dt
          FROM {_latest('_o')}),
line AS (SELECT id AS line_id, order_id, sku_id, sku_num, order_price FROM {_latest('_l')}),
born AS (SELECT *, CASE WHEN regexp_full_match(birthday, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(birthday AS DATE) END AS b FROM users)
SELECT line_id, order_id, dt, ord.user_id, gender AS user_gender, CAST(date_sub('year', b, dt) AS INTEGER) AS user_age, user_level,
       line.sku_id, skus.sku_name, TRY_CAST(CASE WHEN regexp_full_match(sku_num, '[+-]?[0-9]+') THEN sku_num END AS BIGINT) AS sku_num,
       TRY_CAST(order_price AS DECIMAL(18,2)) AS order_price
FROM line JOIN ord USING (order_id) LEFT JOIN born ON born.id = ord.user_id LEFT JOIN skus ON CAST(skus.sku_id AS VARCHAR) = line.sku_id
"""
)

ORDER_INGEST_STREAM_LATENESS_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM order_messages),
o AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS obj FROM m),
b AS (SELECT *, json_keys(obj) AS ks FROM o),
f AS (SELECT message_id, broker_ts, arrived_at, {', '.join(bind(c) for c in ('id', 'create_time', 'order_status', 'total_amount'))} FROM b),
ok AS (SELECT *, count(*) OVER (PARTITION BY id) AS messages FROM f WHERE id <> '' AND {VALID_TIME.format(c='create_time')})
SELECT id, order_status, TRY_CAST(total_amount AS DECIMAL(18,2)) AS total_amount, broker_ts, arrived_at,
       (epoch_us(arrived_at) - epoch_us(broker_ts)) // 1000 AS lateness_ms, messages
FROM ok QUALIFY row_number() OVER (PARTITION BY id ORDER BY broker_ts DESC, message_id DESC) = 1
"""

APP_SESSION_JOB_SQL = POSTS_CTE + """
, s AS (SELECT post_id, mid, uid, received_at AS seen, log_type <> 'event' AS opens, obj->>'eventId' AS event_id, obj->>'pageId' AS page_id,
               received_at - lag(received_at) OVER (PARTITION BY mid, uid ORDER BY received_at, post_id) > INTERVAL 30 MINUTE AS paused
        FROM k WHERE obj IS NOT NULL AND log_type IS NOT NULL AND mid IS NOT NULL),
parts AS (SELECT *, count(*) FILTER (opens OR paused) OVER (PARTITION BY mid, uid ORDER BY seen, post_id ROWS UNBOUNDED PRECEDING) AS part FROM s)
SELECT max(post_id) FILTER (opens) AS session_id, mid, uid, min(seen) AT TIME ZONE 'UTC' AS started_at, max(seen) AT TIME ZONE 'UTC' AS ended_at,
       count(*) FILTER (NOT opens) AS events,
       coalesce(list(page_id ORDER BY seen, post_id) FILTER (NOT opens AND page_id IS NOT NULL), []) AS pages,
       coalesce(histogram(event_id) FILTER (NOT opens AND event_id IS NOT NULL), MAP {}) AS actions
FROM parts GROUP BY mid, uid, part HAVING bool_or(opens)
"""

COUPON_CONVERSION_JOB_SQL = (
    POSTS_CTE
    + messages_cte("order_info", ["id", "user_id"], tag="_o", first=False)
    + messages_cte("order_detail", ["id", "order_id", "sku_id", "sku_num", "order_price"], tag="_l", first=False)
    + f"""
, taken AS (SELECT uid, obj->>'itemId' AS item_id, min(received_at) AS taken_at FROM k
            WHERE log_type = 'event' AND obj->>'eventId' = 'coupon' AND uid <> '' AND obj->>'itemId' <> '' GROUP BY ALL),
bought AS (SELECT user_id AS uid, sku_id AS sku, ord.broker_ts AS bought_at,
                  coalesce(TRY_CAST(CASE WHEN regexp_full_match(sku_num, '[+-]?[0-9]+') THEN sku_num END AS BIGINT), 0) AS num,
                  coalesce(TRY_CAST(order_price AS DECIMAL(18,2)), 0) AS paid
           FROM {_latest('_l')} AS line JOIN {_latest('_o')} AS ord ON ord.id = line.order_id)
SELECT item_id, any_value(sku_name) AS sku_name, count(DISTINCT taken.uid) AS takers, count(DISTINCT taken.uid) FILTER (bought_at IS NOT NULL) AS buyers,
       coalesce(sum(num), 0) AS units, coalesce(sum(num * paid), 0) AS revenue
FROM taken LEFT JOIN bought ON bought.uid = taken.uid AND bought.sku = item_id AND bought_at >= taken_at
LEFT JOIN skus ON CAST(skus.sku_id AS VARCHAR) = item_id GROUP BY item_id
"""
)


def _inserted(table: str, fields: list[str]) -> str:
    """The latest inserted row of each id of a captured table."""
    newest = "row_number() OVER (PARTITION BY id ORDER BY sequence DESC, row_index DESC) = 1"
    columns = ", ".join(field(f) for f in fields)
    return f"(SELECT sequence, row_index, {columns} FROM r WHERE table_name = '{table}' AND event_type = 'INSERT' AND id <> '' QUALIFY {newest})"


ORDER_BUYER_HISTORY_JOB_SQL = ROWS_CTE + f"""
, versions AS (SELECT sequence, row_index, {field('id')}, {field('user_level')}, {field('gender')}
               FROM r WHERE table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE') AND id <> ''),
latest AS (SELECT id, arg_max(coalesce(user_level, ''), (sequence, row_index)) AS latest_level,
                  arg_max(user_level IS NULL, (sequence, row_index)) AS no_level FROM versions GROUP BY id)
SELECT o.id AS order_id, o.user_id, o.sequence, TRY_CAST(o.total_amount AS DECIMAL(18,2)) AS total_amount,
       v.sequence AS user_sequence, v.user_level, v.gender AS user_gender, CASE WHEN NOT no_level THEN latest_level END AS latest_level
FROM {_inserted('order_info', ['id', 'user_id', 'total_amount'])} AS o
LEFT JOIN versions AS v ON v.id = o.user_id AND v.sequence < o.sequence LEFT JOIN latest ON latest.id = o.user_id
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY v.sequence DESC NULLS LAST, v.row_index DESC) = 1
"""

ORDER_RECONCILIATION_JOB_SQL = ROWS_CTE + f"""
, goods AS (SELECT order_id, sum(TRY_CAST(order_price AS DECIMAL(18,2)) * TRY_CAST(CASE WHEN regexp_full_match(sku_num, '[+-]?[0-9]+') THEN sku_num END AS BIGINT)) AS amount
            FROM {_inserted('order_detail', ['id', 'order_id', 'order_price', 'sku_num'])} GROUP BY order_id),
paid AS (SELECT order_id, sum(TRY_CAST(total_amount AS DECIMAL(18,2))) AS amount
         FROM {_inserted('payment_info', ['id', 'order_id', 'total_amount'])} GROUP BY order_id),
gone AS (SELECT DISTINCT {field('id')} FROM r WHERE table_name = 'order_info' AND event_type = 'DELETE'),
s AS (SELECT o.id AS order_id, TRY_CAST(o.total_amount AS DECIMAL(18,2)) AS order_amount, coalesce(goods.amount, 0) AS lines_amount,
             coalesce(paid.amount, 0) AS paid_amount, gone.id IS NOT NULL AS deleted
      FROM {_inserted('order_info', ['id', 'total_amount'])} AS o
      LEFT JOIN goods ON goods.order_id = o.id LEFT JOIN paid ON paid.order_id = o.id LEFT JOIN gone ON gone.id = o.id)
SELECT order_id, order_amount, lines_amount, paid_amount, order_amount - lines_amount AS lines_gap, order_amount - paid_amount AS paid_gap, deleted FROM s
"""

RELATED_SKUS_JOB_SQL = """
WITH bought AS (SELECT DISTINCT user_id, sku_id FROM sale_detail_daily),
n AS (SELECT sku_id, count(*) AS buyers FROM bought GROUP BY sku_id),
pairs AS (SELECT a.sku_id, b.sku_id AS related_sku_id, count(*) AS common_buyers
          FROM bought AS a JOIN bought AS b ON a.user_id = b.user_id AND a.sku_id <> b.sku_id GROUP BY ALL),
s AS (SELECT p.*, round(common_buyers / sqrt(x.buyers * y.buyers), 6) AS similarity
      FROM pairs AS p JOIN n AS x ON x.sku_id = p.sku_id JOIN n AS y ON y.sku_id = p.related_sku_id)
SELECT sku_id, row_number() OVER (PARTITION BY sku_id ORDER BY similarity DESC, related_sku_id) AS rank, related_sku_id, common_buyers, similarity
FROM s QUALIFY rank <= 10
"""
