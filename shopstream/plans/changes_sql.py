"""DuckDB SQL stating what the change-capture jobs return."""

# Distinct entries and one row per changed row of ROWDATA entries (0-based row_index).
ROWS_CTE_BODY = """
e AS (SELECT DISTINCT * FROM change_entries),
x AS (SELECT sequence, table_name, event_type, executed_at, rows, unnest(range(len(rows))) AS row_index
      FROM e WHERE entry_type = 'ROWDATA'),
r AS (SELECT sequence, table_name, event_type, executed_at, CAST(row_index AS INTEGER) AS row_index,
             rows[row_index + 1] AS row FROM x)
"""

ROWS_CTE = "\nWITH" + ROWS_CTE_BODY


def field(name: str) -> str:
    """SQL reading one column's value from a changed row; a repeated name keeps the later value."""
    return f"list_filter(row, lambda p: p.name = '{name}')[-1].value AS {name}"


def camel(expr: str) -> str:
    """SQL turning a lower_underscore name into lowerCamel."""
    parts = f"string_split({expr}, '_')"
    return (
        f"(lower({parts}[1]) || array_to_string(list_transform(list_filter({parts}[2:], lambda q: q <> ''), "
        f"lambda q: upper(q[1]) || lower(q[2:])), ''))"
    )


CDC_ROW_ENTRIES_SQL = """
SELECT DISTINCT sequence, table_name, event_type, executed_at AT TIME ZONE 'UTC' AS executed_at,
       CAST(len(rows) AS INTEGER) AS row_count
FROM change_entries WHERE entry_type = 'ROWDATA' AND len(rows) > 0
"""

CHANGE_LOG_ROWS_SQL = ROWS_CTE + """
SELECT sequence, row_index, table_name, event_type, executed_at AT TIME ZONE 'UTC' AS executed_at,
       map_from_entries(list_transform(row, lambda p: {'k': p.name, 'v': p.value})) AS columns
FROM r
"""

CAMEL_CASE_NAMES_SQL = ROWS_CTE + """
, n AS (SELECT DISTINCT unnest(row).name AS name FROM r)
SELECT name, """ + camel("name") + """ AS camel_name FROM n WHERE name IS NOT NULL
"""


def routed_sql(rules: list[tuple[str, str, str]], with_topic: bool = True) -> str:
    """Routed after-images as camelCase JSON for the given (table, event type, topic) rules."""
    cases = " ".join(f"WHEN table_name = '{t}' AND event_type = '{e}' THEN '{topic}'" for t, e, topic in rules)
    topic_col = "topic, " if with_topic else ""
    return ROWS_CTE + f"""
, routed AS (SELECT *, CASE {cases} END AS topic FROM r)
SELECT sequence, row_index, {topic_col}
       to_json(map_from_entries(list_transform(row, lambda p: {{'k': {camel('p.name')}, 'v': p.value}})))::VARCHAR AS value
FROM routed WHERE topic IS NOT NULL
"""


CHANGE_CAPTURE_JOB_SQL = routed_sql(
    [
        ("order_info", "INSERT", "order_info"),
        ("order_detail", "INSERT", "order_detail"),
        ("user_info", "INSERT", "user_info"),
        ("user_info", "UPDATE", "user_info"),
    ]
)

CDC_ROUTE_ORDERS_SQL = routed_sql([("order_info", "INSERT", "order_info")], with_topic=False)

USER_FIELDS = [
    "id",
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
]

USERS_PART = """
, u AS (SELECT sequence, row_index, """ + ", ".join(field(f) for f in USER_FIELDS) + """
        FROM r WHERE table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE')),
users AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY sequence DESC, row_index DESC) AS rn
                         FROM u WHERE id IS NOT NULL AND id <> '') WHERE rn = 1)
"""

USERS_CTE = ROWS_CTE + USERS_PART

USER_DIMENSION_JOB_SQL = USERS_CTE + """
SELECT id AS user_id, login_name, nick_name, name, phone_num, email, user_level, birthday, gender,
       create_time, operate_time, sequence FROM users
"""

ORDERS_CURRENT_FROM_CHANGES_SQL = ROWS_CTE + """
, c AS (SELECT sequence, row_index, event_type, """ + ", ".join(
    field(f) for f in ["id", "order_status", "user_id", "total_amount", "create_time", "operate_time", "province_id"]
) + """
        FROM r WHERE table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY sequence DESC, row_index DESC) AS rn
                     FROM c WHERE id IS NOT NULL AND id <> '') WHERE rn = 1)
SELECT id, order_status, user_id, total_amount, create_time, operate_time, province_id, sequence AS last_sequence
FROM l WHERE event_type <> 'DELETE'
"""

VALID_TIME = (
    "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
    " AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)

ORDER_INFO_FIELDS = [
    "id",
    "consignee",
    "consignee_tel",
    "total_amount",
    "order_status",
    "user_id",
    "delivery_address",
    "create_time",
    "province_id",
]

ORDER_INGEST_FROM_CHANGES_SQL = ROWS_CTE + """
, c AS (SELECT sequence, row_index, """ + ", ".join(field(f) for f in ORDER_INFO_FIELDS) + """
        FROM r WHERE table_name = 'order_info' AND event_type = 'INSERT'),
v AS (SELECT * FROM c WHERE id IS NOT NULL AND id <> '' AND """ + VALID_TIME.format(c="create_time") + """),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY sequence DESC, row_index DESC) AS rn
                     FROM v) WHERE rn = 1)
SELECT id, province_id,
       CASE WHEN consignee IS NULL THEN NULL ELSE substr(consignee, 1, 1) || '**' END AS consignee,
       CASE WHEN consignee_tel IS NULL THEN NULL
            WHEN length(consignee_tel) < 11 THEN '****'
            ELSE substr(consignee_tel, 1, 3) || '****' || substr(consignee_tel, 8, 4) END AS consignee_tel,
       order_status, user_id, TRY_CAST(total_amount AS DECIMAL(18,2)) AS total_amount, delivery_address,
       create_time, CAST(substr(create_time, 1, 10) AS DATE) AS create_date, substr(create_time, 12, 2) AS create_hour
FROM l
"""

CHANGE_TO_REVENUE_SQL = ROWS_CTE + """
, c AS (SELECT sequence, row_index, """ + ", ".join(field(f) for f in ["id", "total_amount", "create_time"]) + """
        FROM r WHERE table_name = 'order_info' AND event_type = 'INSERT'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY sequence DESC, row_index DESC) AS rn
                     FROM c WHERE id IS NOT NULL AND id <> '' AND """ + VALID_TIME.format(c="create_time") + """) WHERE rn = 1)
SELECT CAST(substr(create_time, 1, 10) AS DATE) AS create_date, count(*) AS orders,
       CAST(sum(coalesce(TRY_CAST(total_amount AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS order_amount
FROM l
GROUP BY 1
"""

SALE_DAILY_ROLLUP_JOB_SQL = USERS_CTE + """
, oc AS (SELECT sequence, row_index, """ + ", ".join(field(f) for f in ["id", "user_id", "create_time"]) + """
         FROM r WHERE table_name = 'order_info' AND event_type = 'INSERT'),
ov AS (SELECT * FROM oc WHERE id IS NOT NULL AND id <> '' AND """ + VALID_TIME.format(c="create_time") + """),
orders AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY sequence DESC, row_index DESC) AS rn
                          FROM ov) WHERE rn = 1),
lc AS (SELECT sequence, row_index, """ + ", ".join(
    field(f) for f in ["id", "order_id", "sku_id", "order_price", "sku_num"]
) + """
       FROM r WHERE table_name = 'order_detail' AND event_type = 'INSERT'),
lines AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY sequence DESC, row_index DESC) AS rn
                         FROM lc WHERE id IS NOT NULL AND id <> '') WHERE rn = 1),
j AS (SELECT strftime(CAST(substr(o.create_time, 1, 10) AS DATE), '%Y-%m-%d') AS dt, o.user_id, l.sku_id, o.id AS oid,
             coalesce(TRY_CAST(l.sku_num AS BIGINT), 0) AS num,
             coalesce(TRY_CAST(l.order_price AS DECIMAL(18,2)), 0) AS price
      FROM lines l JOIN orders o ON l.order_id = o.id),
a AS (SELECT dt, user_id, sku_id, sum(num) AS sku_num, count(DISTINCT oid) AS order_count,
             CAST(sum(price * num) AS DECIMAL(18,2)) AS order_amount
      FROM j GROUP BY dt, user_id, sku_id)
SELECT a.dt, a.user_id, a.sku_id, u.gender AS user_gender, u.user_level, s.price AS order_price, s.sku_name,
       CAST(s.tm_id AS VARCHAR) AS sku_tm_id, CAST(s.category1_id AS VARCHAR) AS sku_category1_id,
       CAST(s.category2_id AS VARCHAR) AS sku_category2_id, CAST(s.category3_id AS VARCHAR) AS sku_category3_id,
       s.category1_name AS sku_category1_name, s.category2_name AS sku_category2_name,
       s.category3_name AS sku_category3_name, CAST(s.spu_id AS VARCHAR) AS spu_id,
       CAST(a.sku_num AS BIGINT) AS sku_num, a.order_count, a.order_amount
FROM a JOIN skus s ON CAST(s.sku_id AS VARCHAR) = a.sku_id
LEFT JOIN users u ON u.id = a.user_id
"""
