"""Replay operators and parsers against step-by-step Python models on random input.

All lines, visitors and products are made up for the tests.
"""

import random

from pyspark.sql import functions as F

from clickpulse.functions.words import tokens
from clickpulse.operators import logs as L
from clickpulse.plans import replay
from tests.builders import arrival, line, lines_table

ACTIONS = ["page_view", "purchase", "add_to_cart", "signup", "Purchase"]


def _random_activity(seed: int, keys: int = 40, slots: int = 60):
    rng = random.Random(seed)
    files = {}
    events = []  # (slot, product, hour, action, visitor)
    for slot in range(slots):
        rows = []
        for _ in range(rng.randint(0, 6)):
            product = f"P{rng.randrange(keys)}"
            hour = rng.randrange(3) * 3_600_000
            action = rng.choice(ACTIONS)
            visitor = rng.choice(["", "a", "b", "c", "d"])
            rows.append(line(hour + rng.randrange(1000), action, visitor, product))
            events.append((slot, product, hour, action, visitor))
        if rows or slot in (0, slots - 1):
            files[f"f/{slot}"] = (arrival(slot), rows or ["header\tonly"])
    return files, events, slots - 1


def _counts(actions):
    return (actions.count("purchase"), actions.count("add_to_cart"), actions.count("page_view"))


def _simulate(events, last_slot, timeout, interval=10):
    """Run the state machine batch by batch: every slot is a batch."""
    by_slot = {}
    for slot, product, hour, action, visitor in events:
        by_slot.setdefault(slot, {}).setdefault((product, hour), []).append((action, visitor))
    state = {}  # key -> [last_slot, actions, visitors]
    evictions, sizes, updates = [], [], []
    for slot in range(0, last_slot + 1):
        batch = by_slot.get(slot, {})
        for key in list(state):
            if key not in batch and (slot - state[key][0]) * interval > timeout:
                evictions.append((key, slot, _counts(state[key][1])))
                del state[key]
        for key, rows in batch.items():
            entry = state.setdefault(key, [slot, [], set()])
            entry[0] = slot
            entry[1].extend(a for a, _ in rows)
            entry[2].update(v for _, v in rows)
            updates.append((slot, key, _counts(entry[1]), len(entry[2])))
        sizes.append((slot, len(state), sum(sum(_counts(e[1])) for e in state.values())))
    live = {key: (_counts(e[1]), len(e[2])) for key, e in state.items()}
    return live, evictions, sizes, updates


def _slot(ts):
    return int((ts.timestamp() - arrival(0).timestamp()) // 10)


def test_idle_expiry_matches_model(spark):
    for seed, timeout in ((1, 34), (2, 34), (3, 95)):
        files, events, last = _random_activity(seed)
        tables = lines_table(spark, files)
        live, evictions, sizes, updates = _simulate(events, last, timeout)
        got_live = {
            (r.product, r.timestamp_hour): (r.purchase_count, r.add_to_cart_count, r.page_view_count)
            for r in replay.stream_idle_expiry_activity(spark, tables, timeout_seconds=timeout).collect()
        }
        assert got_live == {k: v[0] for k, v in live.items()}
        got_evictions = sorted(
            ((r.product, r.timestamp_hour), _slot(r.evicted_at), (r.purchase_count, r.add_to_cart_count, r.page_view_count))
            for r in replay.idle_expiry_evictions(spark, tables, timeout_seconds=timeout).collect()
        )
        assert got_evictions == sorted(evictions)
        got_sizes = sorted(
            (_slot(r.batch_time), r.live_keys, r.held_events)
            for r in replay.idle_expiry_state_size(spark, tables, timeout_seconds=timeout).collect()
        )
        assert got_sizes == sizes


def test_updates_and_visitors_match_model(spark):
    files, events, last = _random_activity(7)
    tables = lines_table(spark, files)
    _, _, _, updates = _simulate(events, last, 95)
    got = sorted(
        (_slot(r.batch_time), (r.product, r.timestamp_hour), (r.purchase_count, r.add_to_cart_count, r.page_view_count))
        for r in replay.stream_under_exposed_updates(spark, tables, timeout_seconds=95).collect()
    )
    assert got == sorted((s, k, c) for s, k, c, _ in updates)
    visitors = sorted(
        (_slot(r.batch_time), (r.product, r.timestamp_hour), r.unique_visitors)
        for r in replay.stream_visitor_estimate_updates(spark, tables, timeout_seconds=95).collect()
    )
    assert visitors == sorted((s, k, v) for s, k, _, v in updates)


def test_sliding_windows_match_model(spark):
    files, events, last = _random_activity(11)
    tables = lines_table(spark, files)
    _, _, _, updates = _simulate(events, last, 10**9)
    expected = set()
    for end in range(0, last + 1):
        latest = {}
        for slot, key, counts, _ in updates:
            if end - 4 <= slot <= end:
                latest[key] = counts
        expected |= {(end + 1, key, counts) for key, counts in latest.items()}
    got = {
        (_slot(r.window_end), (r.product, r.timestamp_hour), (r.purchase_count, r.add_to_cart_count, r.page_view_count))
        for r in replay.sliding_latest_changes(spark, tables).collect()
    }
    assert got == expected


def _model_parse(value):
    fields = value.rstrip("\t").split("\t")
    if len(fields) != 7:
        return None
    head = fields[0]
    body = head[1:] if head[:1] in "+-" else head
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    ms = int(head)
    if not -(2**63) <= ms < 2**63:
        return None
    hour = abs(ms) // 3_600_000 * 3_600_000 * (1 if ms >= 0 else -1)
    return (hour, *fields[1:])


def test_parse_matches_model(spark):
    rng = random.Random(5)
    pieces = ["1", "-5", "+7", "0012", "9" * 19, "9" * 20, " 3", "x", "", "1.5", "٣", "a b", "é", "​"]
    values = []
    for _ in range(3000):
        n = rng.choice([5, 6, 7, 7, 7, 8])
        fields = [rng.choice(pieces)] + [rng.choice(["", "v", "Acme,\"X\"", "page_view", " "]) for _ in range(n - 1)]
        values.append("\t".join(fields) + "\t" * rng.choice([0, 0, 1, 3]))
    df = spark.createDataFrame(list(enumerate(values)), "id int, value string")
    got = {
        r.id: (r.timestamp_hour, r.referrer, r.action, r.prevPage, r.visitor, r.page, r.product)
        for r in L.parse_lines(df, keep=("id",)).collect()
    }
    want = {i: m for i, v in enumerate(values) if (m := _model_parse(v)) is not None}
    assert got == want


def _model_tokens(text):
    if text == "":
        return [""]
    stripped = text.rstrip(" ")
    return stripped.split(" ") if stripped else []


def test_tokens_match_model(spark):
    rng = random.Random(9)
    alphabet = ["a", "B", " ", " ", "\t", "\n", ",", "é", "字"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 12))) for _ in range(2000)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: r.t for r in df.select("id", tokens(F.col("text")).alias("t")).collect()}
    assert got == {i: _model_tokens(t) for i, t in enumerate(texts)}


def _model_report_date(day):
    import calendar
    import datetime as dt

    year, month = (day.year + 1, 1) if day.month == 12 else (day.year, day.month + 1)
    last_next = calendar.monthrange(year, month)[1]
    if day.day == calendar.monthrange(day.year, day.month)[1]:
        return dt.date(year, month, last_next)
    return dt.date(year, month, min(day.day, last_next))


def test_report_dates_match_calendar_model(spark):
    import datetime as dt

    from clickpulse.functions.calendar import report_date, utc_date

    days = spark.range(-365, 47_500).select((F.col("id") * 86_400_000 + 3_600_000).alias("ms"))
    got = days.select(utc_date(F.col("ms")).alias("d")).select("d", report_date(F.col("d")).alias("r")).collect()
    assert len(got) == 47_865
    epoch = dt.date(1970, 1, 1)
    for row in got:
        assert row.r == _model_report_date(row.d)
    assert got[0].d == epoch - dt.timedelta(days=365)
