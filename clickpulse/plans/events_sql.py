"""Specification SQL (DuckDB dialect) for reports on the shared ``events`` feed."""

# Stand-in log rows: ms from a UTC reading of ts, mapped action, visitor and
# product; rows without ts or without the JSON field k are dropped.
_EVENTS_CTE = r"""
WITH rows AS (
    SELECT event_id,
           epoch_us(ts) // 1000 AS ms,
           CASE event_type WHEN 'view' THEN 'page_view' WHEN 'click' THEN 'add_to_cart'
                ELSE coalesce(event_type, '') END AS action,
           coalesce('Visitor-' || CAST(user_id AS VARCHAR), '') AS visitor,
           TRY_CAST(json_extract_string(props, '$.k') AS INTEGER) AS k
    FROM events WHERE ts IS NOT NULL
), activity AS (
    SELECT event_id, ms, ms - ms % 3600000 AS timestamp_hour, action, visitor,
           'Product-' || CAST(k % 10 AS VARCHAR) AS product
    FROM rows WHERE k IS NOT NULL
), shifted AS (
    SELECT *, CAST(CASE WHEN d = last_day(d) THEN last_day(d + INTERVAL 1 MONTH)
                        ELSE d + INTERVAL 1 MONTH END AS DATE) AS report_date
    FROM (SELECT *, CAST(DATE '1970-01-01' + CAST(floor(timestamp_hour / 86400000.0) AS INTEGER) AS DATE) AS d
          FROM activity)
)
"""

_COUNTS = """
    CAST(count(*) FILTER (WHERE action = 'purchase') AS BIGINT) AS purchase_count,
    CAST(count(*) FILTER (WHERE action = 'add_to_cart') AS BIGINT) AS add_to_cart_count,
    CAST(count(*) FILTER (WHERE action = 'page_view') AS BIGINT) AS page_view_count"""

EVENTS_HOURLY_ACTIVITY_SQL = _EVENTS_CTE + f"""
SELECT product, timestamp_hour, {_COUNTS} FROM activity GROUP BY product, timestamp_hour
"""

EVENTS_HOURLY_VISITORS_SQL = _EVENTS_CTE + """
SELECT product, timestamp_hour, CAST(count(DISTINCT visitor) AS BIGINT) AS unique_visitors
FROM activity GROUP BY product, timestamp_hour
"""

EVENTS_SHIFTED_ACTIVITY_SQL = _EVENTS_CTE + f"""
SELECT product, report_date AS timestamp_hour, {_COUNTS} FROM shifted GROUP BY product, report_date
"""

# Idle expiry over twelve batches b = event_id mod 12, 10 s apart, 34 s
# timeout: a key restarts when two batches with rows are more than four
# batches apart and is live after batch 11 when its last batch is >= 8.
EVENTS_IDLE_EXPIRY_SQL = _EVENTS_CTE + f"""
, per_batch AS (
    SELECT product, timestamp_hour, ((event_id % 12) + 12) % 12 AS b, {_COUNTS}
    FROM activity GROUP BY ALL
), marked AS (
    SELECT *, CASE WHEN lag(b) OVER w IS NULL OR (b - 1 - lag(b) OVER w) * 10 > 34 THEN 1 ELSE 0 END AS restart
    FROM per_batch WINDOW w AS (PARTITION BY product, timestamp_hour ORDER BY b)
), segmented AS (
    SELECT *, sum(restart) OVER (PARTITION BY product, timestamp_hour ORDER BY b) AS seg FROM marked
), last_seg AS (
    SELECT product, timestamp_hour, seg, max(b) AS last_b,
           CAST(sum(purchase_count) AS BIGINT) AS purchase_count,
           CAST(sum(add_to_cart_count) AS BIGINT) AS add_to_cart_count,
           CAST(sum(page_view_count) AS BIGINT) AS page_view_count,
           max(seg) OVER (PARTITION BY product, timestamp_hour) AS top
    FROM segmented GROUP BY product, timestamp_hour, seg
)
SELECT product, timestamp_hour, purchase_count, add_to_cart_count, page_view_count
FROM last_seg WHERE seg = top AND (11 - last_b) * 10 <= 34
"""

EVENTS_HOURLY_UNDER_EXPOSED_SQL = _EVENTS_CTE + f"""
, counts AS (SELECT product, timestamp_hour, {_COUNTS} FROM activity GROUP BY product, timestamp_hour)
SELECT *, CAST(CASE WHEN purchase_count = 0 THEN 0 ELSE page_view_count // purchase_count END AS BIGINT) AS under_exposed
FROM counts
"""
