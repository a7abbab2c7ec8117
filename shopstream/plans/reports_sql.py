"""DuckDB SQL stating what the alert, report and nested search jobs return, with default parameters."""

from shopstream.plans.activity_sql import POSTS_CTE
from shopstream.plans.changes_sql import ROWS_CTE_BODY, USERS_PART
from shopstream.plans.orders_sql import LINES_CTE, TWO_TOPICS_CTE, revenue_cte
from shopstream.plans.sales_sql import SCORED_CTE, plain_double, share_text, truncated

# Events with a device, and the 300 s windows sliding every 5 s that contain each one.
WINDOWS_CTE = POSTS_CTE + """
, ev AS (SELECT post_id, mid, uid, obj->>'eventId' AS event_id, obj->>'itemId' AS item_id,
                epoch_us(received_at) AS t_us
         FROM k WHERE obj IS NOT NULL AND log_type = 'event' AND mid IS NOT NULL),
w AS (SELECT *, unnest(range(CAST(floor((t_us - 300000000) / 5000000) AS BIGINT) + 1,
                             CAST(floor(t_us / 5000000) AS BIGINT) + 1)) AS j FROM ev),
win AS (SELECT mid, j,
               coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE event_id = 'coupon' AND uid IS NOT NULL))), []) AS uids,
               coalesce(list_sort(list_distinct(list(item_id) FILTER (WHERE event_id = 'coupon' AND item_id IS NOT NULL))), []) AS items,
               coalesce(list(event_id ORDER BY t_us, event_id) FILTER (WHERE event_id IS NOT NULL), []) AS events,
               coalesce(list(event_id ORDER BY t_us // 1000, event_id) FILTER (WHERE event_id IS NOT NULL), []) AS events_ms,
               count(*) FILTER (WHERE event_id = 'coupon') AS coupon_events,
               bool_or(coalesce(event_id = 'clickItem', false)) AS browsed
        FROM w GROUP BY mid, j),
alerting AS (SELECT * FROM win WHERE len(uids) >= 3 AND NOT browsed)
"""

ALERT_DEVICE_WINDOWS_SQL = WINDOWS_CTE + """
SELECT mid, make_timestamp(j * 5000000) AS window_start, make_timestamp(j * 5000000 + 300000000) AS window_end,
       uids AS coupon_uids, items AS coupon_items, events, coupon_events, browsed
FROM win
"""

ALERT_WINDOWS_SQL = WINDOWS_CTE + """
SELECT mid, make_timestamp(j * 5000000) AS window_start, make_timestamp(j * 5000000 + 300000000) AS window_end,
       uids, items AS item_ids, events
FROM alerting
"""

COUPON_ALERT_JOB_SQL = WINDOWS_CTE + """
, keyed AS (SELECT mid || '_' || CAST((j * 5000000 + 300000000) // 60000000 AS VARCHAR) AS alert_id, *,
                   (j * 5000000 + 300000000) // 1000 AS end_ms FROM alerting)
SELECT alert_id, arg_max(mid, end_ms) AS mid, max(end_ms) AS ts, arg_max(uids, end_ms) AS uids,
       arg_max(items, end_ms) AS item_ids, arg_max(events_ms, end_ms) AS events
FROM keyed GROUP BY alert_id
"""

LOGS_AND_ORDERS_CTE = POSTS_CTE + revenue_cte(first=False, tag="_rev")

REPORT_TOTALS_SQL = LOGS_AND_ORDERS_CTE + """
, fm AS (SELECT mid, min(log_date) AS first_day FROM starts WHERE mid IS NOT NULL AND mid <> '' GROUP BY mid)
SELECT 'dau' AS id, '新增日活' AS name,
       CAST((SELECT count(DISTINCT uid) FROM su WHERE log_date = DATE '2025-12-10') AS DECIMAL(18,2)) AS value
UNION ALL
SELECT 'new_mid', '新增用户', CAST((SELECT count(*) FROM fm WHERE first_day = DATE '2025-12-10') AS DECIMAL(18,2))
UNION ALL
SELECT 'order_amount', '新增交易额度',
       CAST((SELECT coalesce(sum(total_amount), 0) FROM orders WHERE create_date = DATE '2025-12-10') AS DECIMAL(18,2))
"""

HOURLY_DAU_CTE = POSTS_CTE + """
, f AS (SELECT log_date, uid, min(received_at) AS first_at FROM su
        WHERE log_date IN (DATE '2025-12-10', DATE '2025-12-09') GROUP BY 1, 2),
h AS (SELECT strftime(first_at AT TIME ZONE 'UTC', '%H') AS hour,
             CAST(count(*) FILTER (WHERE log_date = DATE '2025-12-10') AS DECIMAL(18,2)) AS today,
             CAST(count(*) FILTER (WHERE log_date = DATE '2025-12-09') AS DECIMAL(18,2)) AS yesterday
      FROM f GROUP BY 1)
"""

REPORT_HOURLY_SQL = HOURLY_DAU_CTE + """
SELECT hour, CASE WHEN today > 0 THEN today END AS today, CASE WHEN yesterday > 0 THEN yesterday END AS yesterday
FROM h
"""

REPORT_HOURLY_DENSE_SQL = HOURLY_DAU_CTE + """
, hrs AS (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS hour FROM range(24) r(i))
SELECT hrs.hour, coalesce(h.today, 0)::DECIMAL(18,2) AS today, coalesce(h.yesterday, 0)::DECIMAL(18,2) AS yesterday
FROM hrs LEFT JOIN h USING (hour)
"""

SALE_SEARCH_SQL = SCORED_CTE + """
, facet AS (SELECT value, count, row_number() OVER (ORDER BY count DESC, value) AS rank
            FROM (SELECT user_gender AS value, count(*) AS count FROM hits WHERE user_gender IS NOT NULL GROUP BY 1))
SELECT (SELECT count(*) FROM hits) AS total,
       (SELECT list({'rank': rank, 'user_id': user_id, 'sku_id': sku_id, 'sku_name': sku_name} ORDER BY rank)
        FROM ranked WHERE rank <= 5) AS page,
       (SELECT list({'value': value, 'count': count} ORDER BY rank) FROM facet WHERE rank <= 2) AS facet
"""

REPORT_SALE_DETAIL_SQL = SCORED_CTE + f"""
, tot AS (SELECT count(*) AS total FROM hits),
g AS (SELECT * FROM (VALUES ('M', '男', 1), ('F', '女', 2)) v(gender, name, o)),
gc AS (SELECT g.name, g.o, (SELECT count(*) FROM hits WHERE user_gender = g.gender) AS count FROM g),
a AS (SELECT {truncated('user_age', 'INTEGER')} AS age FROM hits),
bands AS (SELECT * FROM (VALUES ('20以下', 1), ('20到30', 2), ('30以上', 3)) v(band, o)),
ac AS (SELECT CASE WHEN age < 20 THEN '20以下' WHEN age <= 30 THEN '20到30' WHEN age > 30 THEN '30以上' END AS band,
              count(*) AS count FROM a GROUP BY 1)
SELECT CAST((SELECT total FROM tot) AS INTEGER) AS total,
       [{{'title': '男女比例数据分析',
          'options': (SELECT list({{'name': name, 'value': {share_text('count', 'total')}}} ORDER BY o) FROM gc, tot)}},
        {{'title': '年龄分布',
          'options': (SELECT coalesce(list({{'name': ac.band, 'value': {share_text('count', 'total')}}} ORDER BY bands.o), [])
                      FROM ac JOIN bands USING (band), tot)}}] AS stats,
       (SELECT coalesce(list({{'user_id': user_id, 'sku_id': sku_id, 'sku_name': sku_name, 'user_gender': user_gender,
                               'user_age': {truncated('user_age', 'INTEGER')},
                               'order_price': {plain_double('order_price')},
                               'order_amount': {plain_double('order_amount')}}} ORDER BY rank), [])
        FROM ranked WHERE rank <= 5) AS detail
"""

SALE_LINES_WITH_USERS_SQL = TWO_TOPICS_CTE + LINES_CTE + "," + ROWS_CTE_BODY + USERS_PART + """
SELECT p.order_id, p.line_id, p.user_id, p.sku_id, u.gender AS user_gender, u.user_level
FROM pairs p LEFT JOIN users u ON u.id = p.user_id
"""
