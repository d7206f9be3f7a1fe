"""Plain Python versions of what the corpus jobs return, and rows made up to test them."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import xxhash

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, spans string, shard string, score string"

# All texts, names, numbers and addresses here are made up for the tests.
PROSE = "the river was high and the bridge to the old town stood in the water for most of the spring"
TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    PROSE,
    PROSE,
    PROSE.upper() + ".\n" + PROSE + "\n" + PROSE,
    "Café ÉTÉ naïve 中文 \U0001f600 x́ <|endoftext|> end",
    "a" * 5000,
    " ".join(f"word{i} of" for i in range(3000)),
    "Write to ann.b@example.org or +49 (30) 1234-5678, card 4111 1111 1111 1111, host 10.0.0.255 and 300.1.1.1.",
    "1.2.3.4.5.6.7.8 a@b.c_d@e.fg +1 2 4111111111111112 phone 030 123 456 78 \U0001f600 x@y.zz",
    "Account GB82 WEST 1234 5698 7654 32, token = 0123456789abcdef0123456789abcdef",
    "Released under the MIT License. Licensed under CC BY-NC 4.0, GNU General  Public License, apache license",
]


def documents(spark, texts=None):
    """Documents with the given texts; the last two rows are equal, and other columns clash with added ones."""
    texts = TEXTS if texts is None else texts
    rows = [(i, x, None if i % 3 else "en", "src", None, "r", "s", "t", "u") for i, x in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[-1:]], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(links, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def near(prints, most=3):
    values = np.array(prints, np.uint64)
    return [(i, i + 1 + int(j)) for i in range(len(values)) for j in np.flatnonzero(np.bitwise_count(values[i + 1 :] ^ values[i]) <= most)]


def measures(text):
    words = SPACED.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def benchmark_hits(text, items, size=13):
    words, hit, found = PLAIN.findall(lower(text)), set(), set()
    for item, other in items:
        theirs = PLAIN.findall(lower(other))
        n = min(size, len(theirs))
        windows = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if theirs else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def passes_luhn(digits):
    values = [int(x) for x in reversed(digits)]
    return sum(v if i % 2 == 0 else 2 * v - 9 * (v > 4) for i, v in enumerate(values)) % 10 == 0


def personal_data(text):
    kinds = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x, d: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x, d: all(int(p) <= 255 for p in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x, d: 12 <= len(d) <= 19 and passes_luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x, d: 9 <= len(d) <= 15),
    )
    found = [
        (m.start(), rank, kind, m.end())
        for rank, (kind, pattern, valid) in enumerate(kinds)
        for m in re.finditer(pattern, text or "")
        if valid(m.group(), re.sub("[^0-9]", "", m.group()))
    ]
    return sorted(found)
