"""Specification SQL (DuckDB dialect) for jobs over broker records and documents.

DuckDB cannot decode invalid UTF-8 to U+FFFD directly.  Bodies that fail a
strict decode are decoded in its ``'replace'`` mode, which marks each
invalid byte with '?', and the marks are turned into U+FFFD; this holds as
long as such bodies carry no literal '?'.
"""

_TEXT = "coalesce(try(decode(value)), replace(decode(value, 'replace'), '?', chr(65533)))"

_CLICK_CTE = rf"""
WITH msgs AS (
    SELECT topic, "partition", "offset", "timestamp",
           regexp_replace({_TEXT}, '\n$', '') AS line
    FROM kafka_records WHERE topic = 'weblog-lines' AND value IS NOT NULL
), split AS (
    SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM msgs
), activity AS (
    SELECT topic, "partition", "offset", "timestamp", line, TRY_CAST(f[1] AS BIGINT) AS ms,
           TRY_CAST(f[1] AS BIGINT) - TRY_CAST(f[1] AS BIGINT) % 3600000 AS timestamp_hour,
           f[3] AS action, f[5] AS visitor, f[7] AS product
    FROM split
    WHERE len(f) = 7 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
)
"""

_CLICK_SPLIT_CTE = _CLICK_CTE[: _CLICK_CTE.index("), activity AS")] + ")\n"

KAFKA_HOURLY_ACTIVITY_SQL = _CLICK_CTE + """
SELECT product, timestamp_hour,
       CAST(count(*) FILTER (WHERE action = 'purchase') AS BIGINT) AS purchase_count,
       CAST(count(*) FILTER (WHERE action = 'add_to_cart') AS BIGINT) AS add_to_cart_count,
       CAST(count(*) FILTER (WHERE action = 'page_view') AS BIGINT) AS page_view_count
FROM activity GROUP BY product, timestamp_hour
"""

KAFKA_HOURLY_VISITORS_SQL = _CLICK_CTE + """
SELECT product, timestamp_hour, CAST(count(DISTINCT visitor) AS BIGINT) AS unique_visitors
FROM activity GROUP BY product, timestamp_hour
"""

KAFKA_REJECTED_SQL = _CLICK_SPLIT_CTE + """
SELECT topic, "partition", "offset", line,
       CASE WHEN len(f) <> 7 THEN 'field_count' ELSE 'bad_time' END AS reason
FROM split
WHERE len(f) <> 7 OR NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL
"""

KAFKA_DECODED_VALUES_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", {_TEXT} AS value_text
FROM kafka_records WHERE topic = 'weblog-lines'
"""

# Tokens: '' gives one empty token; otherwise trailing spaces are removed and
# the rest split at every single space (nothing left gives no token).
_CHAT_TOKENS_CTE = f"""
WITH msgs AS (
    SELECT topic, "partition", "offset", "timestamp", {_TEXT} AS text
    FROM kafka_records WHERE topic = 'chat-messages' AND value IS NOT NULL
), toks AS (
    SELECT *, CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(text, ' '), ' ') END AS words
    FROM msgs
)
"""

KAFKA_WORD_COUNT_SQL = _CHAT_TOKENS_CTE + """
SELECT word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest(words) AS word FROM toks) GROUP BY word
"""

WORD_TOKENS_SQL = _CHAT_TOKENS_CTE + """
SELECT topic, "partition", "offset", CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS position,
       unnest(words) AS word
FROM toks
"""

STREAM_WORD_COUNT_BATCHES_SQL = _CHAT_TOKENS_CTE + """
SELECT to_timestamp((epoch_us("timestamp") // 2000000) * 2) AS batch_start, word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT "timestamp", unnest(words) AS word FROM toks)
GROUP BY ALL
"""

DOCUMENTS_WORD_COUNT_SQL = """
WITH msgs AS (SELECT unnest(string_split(text, chr(10))) AS text FROM documents WHERE text IS NOT NULL),
toks AS (
    SELECT CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(text, ' '), ' ') END AS words
    FROM msgs
)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest(words) AS word FROM toks) GROUP BY word
"""

ENCODED_LINES_SQL = """
SELECT event_id,
       coalesce(CAST(epoch_us(event_time) // 1000 AS VARCHAR), '') || chr(9) || coalesce(referrer, '') || chr(9)
       || coalesce(action, '') || chr(9) || coalesce(prev_page, '') || chr(9) || coalesce(visitor, '') || chr(9)
       || coalesce(page, '') || chr(9) || coalesce(product, '') AS line
FROM page_events
"""

# Landing files read back: every encoded line split at its newlines.
LANDING_PUBLISH_SQL = f"""
WITH enc AS ({ENCODED_LINES_SQL})
SELECT unnest(string_split(line, chr(10))) AS value FROM enc
"""

# Keyless messages: the line's UTF-8 bytes plus one newline.
CLICK_MESSAGES_SQL = f"""
WITH enc AS ({ENCODED_LINES_SQL})
SELECT NULL::BLOB AS key, encode(line || chr(10)) AS value, 'weblog-lines' AS topic FROM enc
"""

FORWARDED_LINES_SQL = """
SELECT NULL::BLOB AS key, encode(value || chr(10)) AS value, 'weblog-lines' AS topic FROM weblog_lines
"""

# Archived click bodies read back: decoded, one final newline removed, split at newlines.
KAFKA_ARCHIVE_SQL = f"""
SELECT unnest(string_split(regexp_replace({_TEXT}, '\\n$', ''), chr(10))) AS value
FROM kafka_records WHERE topic = 'weblog-lines' AND value IS NOT NULL
"""

KAFKA_HOURLY_UNDER_EXPOSED_SQL = f"""
WITH counts AS ({KAFKA_HOURLY_ACTIVITY_SQL})
SELECT *, CAST(CASE WHEN purchase_count = 0 THEN 0 ELSE page_view_count // purchase_count END AS BIGINT) AS under_exposed
FROM counts
"""

KAFKA_EVENT_DELAY_SQL = _CLICK_CTE + """
, delays AS (
    SELECT date_trunc('hour', "timestamp") AS send_hour, CAST(epoch_us("timestamp") // 1000 AS HUGEINT) - ms AS delay
    FROM activity
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY send_hour ORDER BY delay) AS reached, count(*) OVER (PARTITION BY send_hour) AS total
    FROM delays
)
SELECT send_hour, count(*) AS valid_messages, count(*) FILTER (WHERE delay > 7200000) AS late_messages,
       CAST(min(delay) FILTER (WHERE 100 * reached >= 50 * total) AS DECIMAL(20, 0)) AS median_delay_ms,
       CAST(min(delay) FILTER (WHERE 100 * reached >= 99 * total) AS DECIMAL(20, 0)) AS p99_delay_ms
FROM ranked GROUP BY send_hour
"""

# A key restarts when more than the timeout lies between two slots with lines of it.
KAFKA_IDLE_EXPIRY_SQL = _CLICK_CTE + """
, per_slot AS (
    SELECT product, timestamp_hour, epoch_us("timestamp") // 10000000 AS slot,
           count(*) FILTER (WHERE action = 'purchase') AS purchases,
           count(*) FILTER (WHERE action = 'add_to_cart') AS cart_adds,
           count(*) FILTER (WHERE action = 'page_view') AS page_views
    FROM activity GROUP BY ALL
), marked AS (
    SELECT *, CASE WHEN (slot - 1 - lag(slot) OVER k) * 10 <= timeout_seconds THEN 0 ELSE 1 END AS restart
    FROM per_slot, (VALUES (34), (7200)) AS t(timeout_seconds)
    WINDOW k AS (PARTITION BY timeout_seconds, product, timestamp_hour ORDER BY slot)
), lives AS (
    SELECT *, sum(restart) OVER (PARTITION BY timeout_seconds, product, timestamp_hour ORDER BY slot DESC) - restart AS later
    FROM marked
), totals AS (
    SELECT timeout_seconds, product, timestamp_hour, CAST(sum(purchases) AS BIGINT) AS purchase_count,
           CAST(sum(cart_adds) AS BIGINT) AS add_to_cart_count, CAST(sum(page_views) AS BIGINT) AS page_view_count,
           max(slot) AS slot
    FROM lives WHERE later = 0 GROUP BY timeout_seconds, product, timestamp_hour
)
SELECT timeout_seconds, product, timestamp_hour, purchase_count, add_to_cart_count, page_view_count,
       CASE WHEN purchase_count = 0 THEN 0 ELSE page_view_count // purchase_count END AS under_exposed
FROM totals
WHERE ((SELECT max(epoch_us("timestamp") // 10000000) FROM kafka_records WHERE topic = 'weblog-lines') - slot) * 10
      <= timeout_seconds
"""
