"""Specification SQL (DuckDB dialect) for the landed-log reports.

Each constant states what one report returns, over views named after the
input tables.  Tests run them in DuckDB and compare with the Spark jobs.
"""

# Valid log lines with their fields and hour bucket: trailing tabs removed,
# exactly seven tab fields, the time a signed integer that fits BIGINT.
_ACTIVITY_CTE = r"""
WITH split AS (
    SELECT file_name, line_no, arrived_at, value,
           string_split(rtrim(value, chr(9)), chr(9)) AS f
    FROM weblog_lines
), activity AS (
    SELECT file_name, line_no, arrived_at,
           TRY_CAST(f[1] AS BIGINT) AS ms,
           TRY_CAST(f[1] AS BIGINT) - TRY_CAST(f[1] AS BIGINT) % 3600000 AS timestamp_hour,
           f[2] AS referrer, f[3] AS action, f[4] AS prevPage,
           f[5] AS visitor, f[6] AS page, f[7] AS product
    FROM split
    WHERE len(f) = 7 AND regexp_full_match(f[1], '[+-]?[0-9]+')
      AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
), dated AS (
    SELECT *, CAST(DATE '1970-01-01' + CAST(floor(timestamp_hour / 86400000.0) AS INTEGER) AS DATE) AS utc_date
    FROM activity
), shifted AS (
    SELECT *, CAST(CASE WHEN utc_date = last_day(utc_date)
                        THEN last_day(utc_date + INTERVAL 1 MONTH)
                        ELSE utc_date + INTERVAL 1 MONTH END AS DATE) AS report_date
    FROM dated
)
"""

_COUNTS = """
    CAST(count(*) FILTER (WHERE action = 'purchase') AS BIGINT) AS purchase_count,
    CAST(count(*) FILTER (WHERE action = 'add_to_cart') AS BIGINT) AS add_to_cart_count,
    CAST(count(*) FILTER (WHERE action = 'page_view') AS BIGINT) AS page_view_count"""

PARSED_ACTIVITY_SQL = _ACTIVITY_CTE + """
SELECT file_name, line_no, timestamp_hour, referrer, action, prevPage, visitor, page, product,
       MAP()::MAP(VARCHAR, VARCHAR) AS inputProps
FROM activity
"""

REJECTED_LINES_SQL = r"""
WITH split AS (
    SELECT file_name, line_no, value, string_split(rtrim(value, chr(9)), chr(9)) AS f
    FROM weblog_lines
)
SELECT file_name, line_no, value,
       CASE WHEN len(f) <> 7 THEN 'field_count' ELSE 'bad_time' END AS reason
FROM split
WHERE len(f) <> 7 OR NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL
"""

HOURLY_ACTIVITY_SQL = _ACTIVITY_CTE + f"""
SELECT product, timestamp_hour, {_COUNTS}
FROM activity GROUP BY product, timestamp_hour
"""

HOURLY_VISITORS_SQL = _ACTIVITY_CTE + """
SELECT product, timestamp_hour, CAST(count(DISTINCT visitor) AS BIGINT) AS unique_visitors
FROM activity GROUP BY product, timestamp_hour
"""

HOURLY_UNDER_EXPOSED_SQL = _ACTIVITY_CTE + f"""
, counts AS (SELECT product, timestamp_hour, {_COUNTS} FROM activity GROUP BY product, timestamp_hour)
SELECT *, CAST(CASE WHEN purchase_count = 0 THEN 0 ELSE page_view_count // purchase_count END AS BIGINT)
          AS under_exposed
FROM counts
"""

DAILY_ACTIVITY_SQL = _ACTIVITY_CTE + f"""
SELECT product, utc_date AS day, {_COUNTS}
FROM dated GROUP BY product, utc_date
"""

ACTIVITY_AND_VISITORS_SQL = _ACTIVITY_CTE + f"""
SELECT product, timestamp_hour, CAST(count(DISTINCT visitor) AS BIGINT) AS unique_visitors, {_COUNTS}
FROM activity GROUP BY product, timestamp_hour
"""

REPORTING_VIEW_SQL = _ACTIVITY_CTE + """
SELECT report_date AS timestamp_hour, referrer, action, prevPage, page, visitor, product FROM shifted
"""

HOUR_CALENDAR_SQL = _ACTIVITY_CTE + """
SELECT DISTINCT timestamp_hour, utc_date, report_date FROM shifted
"""

SHIFTED_ACTIVITY_SQL = _ACTIVITY_CTE + f"""
SELECT product, report_date AS timestamp_hour, {_COUNTS}
FROM shifted GROUP BY product, report_date
"""

SHIFTED_VISITORS_SQL = _ACTIVITY_CTE + """
SELECT product, report_date AS timestamp_hour, CAST(count(DISTINCT visitor) AS BIGINT) AS unique_visitors
FROM shifted GROUP BY product, report_date
"""

FILE_INGEST_SUMMARY_SQL = r"""
WITH split AS (
    SELECT file_name, arrived_at, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM weblog_lines
), classified AS (
    SELECT file_name, arrived_at,
           CASE WHEN len(f) <> 7 THEN 'field_count'
                WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'bad_time'
           END AS reason,
           CASE WHEN len(f) = 7 AND regexp_full_match(f[1], '[+-]?[0-9]+')
                THEN TRY_CAST(f[1] AS BIGINT) - TRY_CAST(f[1] AS BIGINT) % 3600000 END AS timestamp_hour
    FROM split
)
SELECT file_name, max(arrived_at) AS arrived_at,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid_count,
       CAST(count(*) FILTER (WHERE reason = 'field_count') AS BIGINT) AS field_count_rejects,
       CAST(count(*) FILTER (WHERE reason = 'bad_time') AS BIGINT) AS bad_time_rejects,
       min(timestamp_hour) FILTER (WHERE reason IS NULL) AS min_hour,
       max(timestamp_hour) FILTER (WHERE reason IS NULL) AS max_hour
FROM classified GROUP BY file_name
"""

LATE_LINE_COUNTS_SQL = _ACTIVITY_CTE + """
, files AS (SELECT file_name, max(arrived_at) AS arrived_at FROM weblog_lines GROUP BY file_name)
, per_file AS (
    SELECT f.file_name, f.arrived_at,
           (SELECT max(a.ms) FROM activity a WHERE a.arrived_at < f.arrived_at) AS m
    FROM files f
)
SELECT p.file_name, p.arrived_at,
       CAST(count(a.ms) AS BIGINT) AS valid_lines,
       CAST(count(*) FILTER (WHERE a.ms < p.m - 7200000) AS BIGINT) AS late_lines
FROM per_file p LEFT JOIN activity a ON a.file_name = p.file_name
GROUP BY p.file_name, p.arrived_at
"""

DAILY_VISITORS_SQL = _ACTIVITY_CTE + """
SELECT product, utc_date AS day, CAST(count(DISTINCT visitor) AS BIGINT) AS unique_visitors
FROM dated GROUP BY product, utc_date
"""

PRODUCT_VISITORS_SQL = _ACTIVITY_CTE + """
SELECT product, CAST(count(DISTINCT visitor) AS BIGINT) AS unique_visitors FROM activity GROUP BY product
"""

TOTAL_VISITORS_SQL = _ACTIVITY_CTE + """
SELECT CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT visitor) AS BIGINT) AS unique_visitors FROM activity
"""

# A session begins where a visitor's line comes over two hours after the one before it.
VISITOR_SESSIONS_SQL = _ACTIVITY_CTE + f"""
, gaps AS (
    SELECT *, CASE WHEN CAST(ms AS HUGEINT) - lag(ms) OVER (PARTITION BY visitor ORDER BY ms) <= 7200000
                   THEN 0 ELSE 1 END AS begins
    FROM activity
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY visitor ORDER BY ms) AS session FROM gaps
)
SELECT visitor, min(ms) AS session_start, max(ms) AS session_end,
       min(struct_pack(ms := ms, referrer := referrer)).referrer AS entry_referrer,
       count(DISTINCT product) AS products, {_COUNTS}
FROM numbered GROUP BY visitor, session
"""

PURCHASE_FUNNEL_SQL = _ACTIVITY_CTE + """
, viewed AS (
    SELECT product, visitor, min(ms) AS first_view FROM activity WHERE action = 'page_view' GROUP BY ALL
), carted AS (
    SELECT product, visitor, min(ms) AS first_cart FROM activity JOIN viewed USING (product, visitor)
    WHERE action = 'add_to_cart' AND ms >= first_view GROUP BY ALL
), bought AS (
    SELECT DISTINCT product, visitor FROM activity JOIN carted USING (product, visitor)
    WHERE action = 'purchase' AND ms >= first_cart
)
SELECT product,
       (SELECT count(*) FROM viewed v WHERE v.product = p.product) AS viewers,
       (SELECT count(*) FROM carted c WHERE c.product = p.product) AS carters,
       (SELECT count(*) FROM bought b WHERE b.product = p.product) AS buyers,
       (SELECT count(DISTINCT visitor) FROM activity a WHERE a.product = p.product AND action = 'purchase') AS all_buyers
FROM (SELECT DISTINCT product FROM activity) p
"""

# Of files with the same numbered lines only the first to arrive is loaded.
STORE_LOAD_SQL = _ACTIVITY_CTE + f"""
, contents AS (
    SELECT file_name, min(arrived_at) AS arrived_at,
           CAST(list_sort(list(DISTINCT struct_pack(line_no := line_no, value := value))) AS VARCHAR) AS content
    FROM weblog_lines GROUP BY file_name
), loaded AS (
    SELECT file_name FROM contents QUALIFY row_number() OVER (PARTITION BY content ORDER BY arrived_at, file_name) = 1
)
SELECT product, timestamp_hour, {_COUNTS}, count(DISTINCT visitor) AS unique_visitors
FROM activity WHERE file_name IN (SELECT file_name FROM loaded) GROUP BY product, timestamp_hour
"""

# Each run's report is counted anew from all files that arrived before the run.
REPORT_RESTATEMENTS_SQL = STORE_LOAD_SQL.split("SELECT product, timestamp_hour,")[0] + f"""
, arrived AS (
    SELECT *, date_trunc('hour', arrived_at) + INTERVAL 1 HOUR AS run_time
    FROM activity WHERE file_name IN (SELECT file_name FROM loaded)
), figures AS (
    SELECT r.run_time, a.product, a.timestamp_hour, {_COUNTS}, count(DISTINCT visitor) AS unique_visitors
    FROM (SELECT DISTINCT run_time FROM arrived) r JOIN arrived a ON a.run_time <= r.run_time
    GROUP BY ALL
), compared AS (
    SELECT *, lag(purchase_count) OVER w AS old_purchase_count, lag(add_to_cart_count) OVER w AS old_add_to_cart_count,
           lag(page_view_count) OVER w AS old_page_view_count, lag(unique_visitors) OVER w AS old_unique_visitors
    FROM figures WINDOW w AS (PARTITION BY product, timestamp_hour ORDER BY run_time)
)
SELECT run_time, product, timestamp_hour, purchase_count, add_to_cart_count, page_view_count, unique_visitors,
       old_purchase_count, old_add_to_cart_count, old_page_view_count, old_unique_visitors
FROM compared
WHERE old_unique_visitors IS NOT NULL AND (purchase_count, add_to_cart_count, page_view_count, unique_visitors)
   <> (old_purchase_count, old_add_to_cart_count, old_page_view_count, old_unique_visitors)
"""

# The middle delay is the least one that half of the delays don't exceed.
RETURN_DELAY_SQL = VISITOR_SESSIONS_SQL.replace("SELECT visitor, min(ms)", ", sessions AS (SELECT visitor, min(ms)") + """
), delays AS (
    SELECT visitor, CAST(session_start AS HUGEINT) - lag(session_end) OVER (PARTITION BY visitor ORDER BY session_start) AS delay FROM sessions
)
SELECT visitor, count(*) AS sessions, CAST(min(delay) AS DECIMAL(20,0)) AS min_delay_ms,
       CAST(list_sort(list(delay) FILTER (WHERE delay IS NOT NULL))[(count(delay) + 1) // 2] AS DECIMAL(20,0)) AS median_delay_ms,
       CAST(max(delay) AS DECIMAL(20,0)) AS max_delay_ms
FROM delays GROUP BY visitor
"""

# Lines with another referrer than 'Internal' are arrivals at the site.
PURCHASES_BY_REFERRER_SQL = _ACTIVITY_CTE + """
, arrivals AS (SELECT visitor, ms, min(referrer) AS referrer FROM activity WHERE referrer <> 'Internal' GROUP BY ALL)
SELECT p.product, a.referrer, count(*) AS purchase_count, count(DISTINCT p.visitor) AS buyers
FROM (SELECT * FROM activity WHERE action = 'purchase') p ASOF LEFT JOIN arrivals a ON p.visitor = a.visitor AND p.ms >= a.ms
GROUP BY p.product, a.referrer
"""

BOUGHT_TOGETHER_SQL = _ACTIVITY_CTE + """
, bought AS (SELECT DISTINCT visitor, product FROM activity WHERE action = 'purchase'),
buyers AS (SELECT product, count(*) AS n FROM bought GROUP BY product),
pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS buyers_both
    FROM bought a JOIN bought b ON a.visitor = b.visitor AND a.product < b.product GROUP BY ALL
)
SELECT product_a, product_b, buyers_both, a.n AS buyers_a, b.n AS buyers_b
FROM pairs JOIN buyers a ON a.product = product_a JOIN buyers b ON b.product = product_b
"""

VISITOR_PERIODS_SQL = _ACTIVITY_CTE + """
SELECT product, epoch_day, count(DISTINCT visitor) AS unique_visitors
FROM (SELECT product, visitor, CAST(utc_date - DATE '1970-01-01' AS BIGINT) AS epoch_day FROM dated)
GROUP BY GROUPING SETS ((product, epoch_day), (product), (epoch_day), ()) HAVING count(*) > 0
"""
