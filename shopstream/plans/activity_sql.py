"""DuckDB SQL stating what the log and active-user jobs return, with default parameters.

Each constant is a self-contained query over the input tables registered as
views under their own names.  Tests run it next to the Spark job and compare.
Times are read in UTC with ``AT TIME ZONE 'UTC'`` so the session zone does
not matter.
"""

# Distinct posts with the body parsed when it is a JSON object (white space trimmed).
POSTS_CTE = """
WITH p AS (SELECT DISTINCT post_id, received_at, body FROM log_posts),
t AS (SELECT post_id, received_at, body,
             trim(body, ' ' || chr(9) || chr(10) || chr(13)) AS b FROM p),
o AS (SELECT post_id, received_at, body,
             CASE WHEN json_valid(b) AND json_type(b) = 'OBJECT' THEN b::JSON END AS obj
      FROM t),
k AS (SELECT post_id, received_at, body, obj, obj->>'logType' AS log_type,
             obj->>'uid' AS uid, obj->>'mid' AS mid,
             epoch_us(received_at) // 1000 AS ts,
             CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS log_date,
             strftime(received_at AT TIME ZONE 'UTC', '%H') AS log_hour
      FROM o),
starts AS (SELECT * FROM k WHERE obj IS NOT NULL AND log_type IS NOT NULL AND log_type <> 'event'),
su AS (SELECT * FROM starts WHERE uid IS NOT NULL AND uid <> '')
"""

PARSE_STARTUP_LOGS_SQL = POSTS_CTE + """
SELECT post_id, mid, uid, obj->>'appId' AS app_id, obj->>'area' AS area, obj->>'os' AS os,
       obj->>'channel' AS channel, log_type, obj->>'version' AS version, ts, log_date, log_hour
FROM starts
"""

PARSE_EVENT_LOGS_SQL = POSTS_CTE + """
SELECT post_id, mid, uid, obj->>'appId' AS app_id, obj->>'area' AS area, obj->>'os' AS os,
       obj->>'eventId' AS event_id, obj->>'pageId' AS page_id, obj->>'nextPageId' AS next_page_id,
       obj->>'itemId' AS item_id, ts, log_date, log_hour
FROM k WHERE obj IS NOT NULL AND log_type = 'event'
"""

LOG_REJECTS_SQL = POSTS_CTE + """
SELECT post_id, reason, body FROM (
  SELECT post_id, body,
         CASE WHEN obj IS NULL THEN 'bad_json'
              WHEN log_type IS NULL THEN 'no_log_type'
              WHEN log_type <> 'event' AND (uid IS NULL OR uid = '') THEN 'no_uid' END AS reason
  FROM k) WHERE reason IS NOT NULL
"""

DAU_TOTAL_SQL = POSTS_CTE + """
SELECT DATE '2025-12-10' AS log_date, count(DISTINCT uid) AS dau
FROM su WHERE log_date = DATE '2025-12-10'
"""

DAU_BY_HOUR_SQL = POSTS_CTE + """
, f AS (SELECT uid, min(received_at) AS first_at FROM su WHERE log_date = DATE '2025-12-10' GROUP BY uid)
SELECT strftime(first_at AT TIME ZONE 'UTC', '%H') AS log_hour, count(*) AS dau FROM f GROUP BY 1
"""

DAU_DAILY_SERIES_SQL = POSTS_CTE + """
SELECT log_date, count(DISTINCT uid) AS dau, count(*) AS launches, count(DISTINCT mid) AS devices
FROM su GROUP BY log_date
"""

NEW_DEVICES_SQL = POSTS_CTE + """
, f AS (SELECT mid, min(received_at) AS first_at FROM starts WHERE mid IS NOT NULL AND mid <> '' GROUP BY mid)
SELECT CAST(first_at AT TIME ZONE 'UTC' AS DATE) AS log_date, count(*) AS new_devices FROM f GROUP BY 1
"""

NEW_ACCOUNTS_SQL = POSTS_CTE + """
, f AS (SELECT uid, min(received_at) AS first_at FROM su GROUP BY uid),
n AS (SELECT CAST(first_at AT TIME ZONE 'UTC' AS DATE) AS log_date, count(*) AS new_accounts FROM f GROUP BY 1),
d AS (SELECT log_date, count(DISTINCT uid) AS dau FROM su GROUP BY 1)
SELECT n.log_date, n.new_accounts, d.dau FROM n JOIN d USING (log_date)
"""

ACTIVITY_CARDS_SQL = POSTS_CTE + """
, days AS (SELECT DATE '2025-12-10' AS today, DATE '2025-12-09' AS yesterday),
fm AS (SELECT mid, min(log_date) AS first_day FROM starts WHERE mid IS NOT NULL AND mid <> '' GROUP BY mid),
v AS (
  SELECT 'launches' AS card,
         (SELECT count(*) FROM starts, days WHERE log_date = today) AS today,
         (SELECT count(*) FROM starts, days WHERE log_date = yesterday) AS yesterday
  UNION ALL
  SELECT 'dau',
         (SELECT count(DISTINCT uid) FROM su, days WHERE log_date = today),
         (SELECT count(DISTINCT uid) FROM su, days WHERE log_date = yesterday)
  UNION ALL
  SELECT 'new_devices',
         (SELECT count(*) FROM fm, days WHERE first_day = today),
         (SELECT count(*) FROM fm, days WHERE first_day = yesterday))
SELECT card, today, yesterday,
       CASE WHEN yesterday = 0 THEN NULL ELSE (today - yesterday) / yesterday::DOUBLE END AS change
FROM v
"""

HOURLY_ACTIVE_CUMULATIVE_SQL = POSTS_CTE + """
, f AS (SELECT uid, min(log_hour) AS h FROM su WHERE log_date = DATE '2025-12-10' GROUP BY uid),
hrs AS (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS log_hour FROM range(24) r(i))
SELECT hrs.log_hour,
       (SELECT count(*) FROM f WHERE f.h <= hrs.log_hour) AS active,
       (SELECT count(*) FROM f WHERE f.h = hrs.log_hour) AS new_in_hour
FROM hrs
"""

DAU_HOUR_MAP_SQL = POSTS_CTE + """
, f AS (SELECT log_date, uid, min(received_at) AS first_at FROM su GROUP BY log_date, uid),
h AS (SELECT log_date, strftime(first_at AT TIME ZONE 'UTC', '%H') AS hr, count(*) AS n FROM f GROUP BY 1, 2)
SELECT log_date, map(list(hr ORDER BY hr), list(n ORDER BY hr)) AS hours FROM h GROUP BY log_date
"""

DAU_UNSEEN_USERS_SQL = POSTS_CTE + """
, cut AS (SELECT TIMESTAMPTZ '2025-12-10 12:00:00+00' AS c),
seen AS (SELECT DISTINCT log_date, uid FROM su, cut WHERE received_at < c)
SELECT post_id, log_date, uid, received_at AT TIME ZONE 'UTC' AS received_at
FROM su, cut
WHERE received_at >= c AND NOT EXISTS (SELECT 1 FROM seen WHERE seen.log_date = su.log_date AND seen.uid = su.uid)
"""

DAU_FIRST_ARRIVAL_SQL = POSTS_CTE + """
SELECT log_date, uid, arg_min(post_id, post_id) AS post_id, arg_min(mid, post_id) AS mid, arg_min(ts, post_id) AS ts
FROM su GROUP BY log_date, uid
"""

DAU_JOB_SQL = POSTS_CTE + """
, r AS (SELECT *, row_number() OVER (PARTITION BY log_date, uid ORDER BY ts, mid NULLS LAST, post_id) AS rn FROM su)
SELECT log_date, uid, mid, obj->>'appId' AS app_id, obj->>'area' AS area, obj->>'os' AS os,
       obj->>'channel' AS channel, log_type, obj->>'version' AS version, ts, log_hour
FROM r WHERE rn = 1
"""

LOG_INTAKE_SQL = POSTS_CTE + """
SELECT post_id, log_date, CASE WHEN log_type = 'event' THEN 'event' ELSE 'startup' END AS topic, ts,
       json_merge_patch(obj, json_object('ts', ts))::VARCHAR AS value
FROM k WHERE obj IS NOT NULL AND log_type IS NOT NULL
"""
