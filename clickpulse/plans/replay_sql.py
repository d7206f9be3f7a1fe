"""Specification SQL (DuckDB dialect) for the replayed micro-batch outputs.

Files form micro-batches by arrival time: slot = floor(epoch seconds of
arrived_at / 10), every slot from the first to the last file being a batch.
A key restarts at slot s when its previous active slot p has
(s - 1 - p) * 10 > timeout, and a segment whose last active slot is l is
evicted at slot l + timeout // 10 + 1.
"""

from clickpulse.plans.weblog_sql import _ACTIVITY_CTE

_COUNTS = """
    CAST(count(*) FILTER (WHERE action = 'purchase') AS BIGINT) AS purchase_count,
    CAST(count(*) FILTER (WHERE action = 'add_to_cart') AS BIGINT) AS add_to_cart_count,
    CAST(count(*) FILTER (WHERE action = 'page_view') AS BIGINT) AS page_view_count"""

_RUN = """
    CAST(sum(purchase_count) OVER s AS BIGINT) AS purchase_count,
    CAST(sum(add_to_cart_count) OVER s AS BIGINT) AS add_to_cart_count,
    CAST(sum(page_view_count) OVER s AS BIGINT) AS page_view_count"""


def _state_cte(timeout: int | None) -> str:
    """Per (key, slot) state after each batch; ``timeout=None`` never expires."""
    if timeout is None:
        restart = "prev IS NULL"
        ends = "nxt IS NULL"
        evict = "NULL::BIGINT"
    else:
        restart = f"prev IS NULL OR (slot - 1 - prev) * 10 > {timeout}"
        ends = f"nxt IS NULL OR (nxt - 1 - slot) * 10 > {timeout}"
        evict = f"slot + {timeout // 10 + 1}"
    return _ACTIVITY_CTE + f"""
, slotted AS (
    SELECT a.*, epoch_us(a.arrived_at) // 10000000 AS slot FROM activity a
), bounds AS (
    SELECT min(epoch_us(arrived_at) // 10000000) AS first_slot, max(epoch_us(arrived_at) // 10000000) AS last_slot
    FROM weblog_lines
), per_batch AS (
    SELECT product, timestamp_hour, slot, {_COUNTS} FROM slotted GROUP BY product, timestamp_hour, slot
), marked AS (
    SELECT *, lag(slot) OVER k AS prev, lead(slot) OVER k AS nxt
    FROM per_batch WINDOW k AS (PARTITION BY product, timestamp_hour ORDER BY slot)
), flagged AS (
    SELECT *, CASE WHEN {restart} THEN 1 ELSE 0 END AS restart, ({ends}) AS ends_segment, {evict} AS evict_slot
    FROM marked
), segs AS (
    SELECT *, sum(restart) OVER (PARTITION BY product, timestamp_hour ORDER BY slot) AS seg FROM flagged
), state AS (
    SELECT product, timestamp_hour, slot, nxt, restart, ends_segment, evict_slot, seg,
           purchase_count AS batch_purchases, add_to_cart_count AS batch_cart_adds,
           page_view_count AS batch_page_views, {_RUN}
    FROM segs WINDOW s AS (PARTITION BY product, timestamp_hour, seg ORDER BY slot)
)
"""


_KEYCOUNTS = "product, timestamp_hour, purchase_count, add_to_cart_count, page_view_count"

STREAM_BATCH_ACTIVITY_SQL = _state_cte(None) + """
SELECT to_timestamp(slot * 10) AS batch_time, product, timestamp_hour,
       batch_purchases AS purchase_count, batch_cart_adds AS add_to_cart_count, batch_page_views AS page_view_count
FROM state
"""

RUNNING_ACTIVITY_CHANGES_SQL = _state_cte(None) + f"""
SELECT to_timestamp(slot * 10) AS batch_time, {_KEYCOUNTS} FROM state
"""

STREAM_RUNNING_ACTIVITY_SQL = _state_cte(None) + f"""
SELECT {_KEYCOUNTS} FROM state WHERE nxt IS NULL
"""

STATE_TABLE_UPSERT_SQL = _state_cte(None) + f"""
SELECT {_KEYCOUNTS}, to_timestamp(slot * 10) AS last_batch_time FROM state WHERE nxt IS NULL
"""

_UNDER = "CAST(CASE WHEN purchase_count = 0 THEN 0 ELSE page_view_count // purchase_count END AS BIGINT) AS under_exposed"

UNDER_EXPOSED_UPDATES_SQL = _state_cte(7200) + f"""
SELECT to_timestamp(slot * 10) AS batch_time, {_KEYCOUNTS}, {_UNDER} FROM state
"""

STREAM_UNDER_EXPOSED_SQL = _state_cte(7200) + f"""
SELECT {_KEYCOUNTS}, {_UNDER} FROM state, bounds WHERE nxt IS NULL AND (last_slot - slot) * 10 <= 7200
"""

IDLE_EXPIRY_ACTIVITY_SQL = _state_cte(34) + f"""
SELECT {_KEYCOUNTS} FROM state, bounds WHERE nxt IS NULL AND (last_slot - slot) * 10 <= 34
"""

IDLE_EXPIRY_EVICTIONS_SQL = _state_cte(34) + """
SELECT product, timestamp_hour, to_timestamp(evict_slot * 10) AS evicted_at,
       purchase_count, add_to_cart_count, page_view_count
FROM state, bounds WHERE ends_segment AND evict_slot <= last_slot
"""

# A state row is current from its slot until the key's next batch in the same
# segment, or until the segment's eviction.
IDLE_EXPIRY_STATE_SIZE_SQL = _state_cte(34) + """
, spans AS (
    SELECT slot AS from_slot,
           CASE WHEN ends_segment THEN evict_slot ELSE nxt END AS to_slot,
           purchase_count + add_to_cart_count + page_view_count AS held
    FROM state
), slots AS (
    SELECT unnest(generate_series(first_slot, last_slot)) AS slot FROM bounds
)
SELECT to_timestamp(s.slot * 10) AS batch_time,
       CAST(count(p.held) AS BIGINT) AS live_keys,
       CAST(coalesce(sum(p.held), 0) AS BIGINT) AS held_events
FROM slots s LEFT JOIN spans p ON p.from_slot <= s.slot AND s.slot < p.to_slot
GROUP BY s.slot
"""

SLIDING_LATEST_CHANGES_SQL = _state_cte(None) + f"""
, fanned AS (
    SELECT *, unnest(generate_series(slot, least(slot + 4, coalesce(nxt - 1, last_slot), last_slot))) AS e
    FROM state, bounds
)
SELECT to_timestamp((e + 1) * 10) AS window_end, {_KEYCOUNTS} FROM fanned
"""

PUBLISHED_ACTIVITY_SNAPSHOTS_SQL = _state_cte(7200) + f"""
SELECT {_KEYCOUNTS} FROM state, bounds
WHERE nxt IS NULL AND slot + 720 >= greatest(last_slot - 4, first_slot)
"""


def _exact_visitors_cte(timeout: int | None) -> str:
    """Exact distinct visitors of each key since its last restart, after each of its batches."""
    return _state_cte(timeout) + """
, firsts AS (
    SELECT st.product, st.timestamp_hour, st.seg, v.visitor, min(v.slot) AS first_slot
    FROM (SELECT DISTINCT product, timestamp_hour, slot, visitor FROM slotted) v
    JOIN state st ON st.product = v.product AND st.timestamp_hour = v.timestamp_hour AND st.slot = v.slot
    GROUP BY ALL
), news AS (
    SELECT product, timestamp_hour, seg, first_slot AS slot, count(*) AS n FROM firsts GROUP BY ALL
), visitors AS (
    SELECT st.*, CAST(sum(coalesce(n.n, 0)) OVER (PARTITION BY st.product, st.timestamp_hour, st.seg ORDER BY st.slot)
                      AS BIGINT) AS unique_visitors
    FROM state st LEFT JOIN news n
      ON n.product = st.product AND n.timestamp_hour = st.timestamp_hour AND n.seg = st.seg AND n.slot = st.slot
)
"""


# Exact counterparts of the visitor estimates (the estimates must stay within
# max(1, 5%) of these).
EXACT_VISITOR_UPDATES_SQL = _exact_visitors_cte(7200) + """
SELECT to_timestamp(slot * 10) AS batch_time, product, timestamp_hour, unique_visitors FROM visitors
"""

EXACT_LIVE_VISITORS_SQL = _exact_visitors_cte(7200) + """
SELECT product, timestamp_hour, unique_visitors FROM visitors, bounds
WHERE nxt IS NULL AND (last_slot - slot) * 10 <= 7200
"""

EXACT_PUBLISHED_VISITORS_SQL = _exact_visitors_cte(7200) + """
SELECT product, timestamp_hour, unique_visitors FROM visitors, bounds
WHERE nxt IS NULL AND slot + 720 >= greatest(last_slot - 4, first_slot)
"""
