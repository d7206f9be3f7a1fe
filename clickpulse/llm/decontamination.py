"""Finding and removing benchmark text in training documents.

Every run of 13 words of a benchmark item is a window (an item with fewer
words is one window).  The windows form a small set that is broadcast; each
document's words are hashed in all window lengths at once and looked up in the
set, and every hit is verified word by word.

The set is broadcast only while the benchmark's text stays under
``max_block_bytes``.  A larger benchmark is dealt into blocks under that size,
which pass over the documents one after another.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.tokens import plain_words

WINDOW_WORDS = 13
#: An index takes about a hundred times its text in memory.
MAX_BLOCK_BYTES = 4_000_000
MIN_HIT_PERCENT = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Windows:
    """The windows of one length: their hashes in order, their words' codes and their items."""

    hashes: np.ndarray
    codes: np.ndarray
    items: list[list[str]]


class WindowIndex:
    """All windows of some benchmark items, to be looked up in the words of a document."""

    def __init__(self, items: list[tuple[str, str]], size: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        found: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in plain_words(text)]
            length = min(size, len(codes))
            for start in range(len(codes) - length + 1 if codes else 0):
                found[length][tuple(codes[start : start + length])].add(item)
        # Each word's code is spread over 64 bits by a seed under which no two windows share a hash.
        self.lengths: dict[int, Windows] = {}
        for seed in range(100):
            self.spread = np.random.default_rng(seed).integers(1, 2**63, len(self.vocabulary) + 1, np.uint64)
            self.lengths = {n: self._windows(n, windows) for n, windows in found.items()}
            if all(len(np.unique(w.hashes)) == len(w.hashes) for w in self.lengths.values()):
                return
        raise RuntimeError("no seed gives different hashes to all windows")

    def _windows(self, length: int, windows: dict[tuple[int, ...], set[str]]) -> Windows:
        codes = np.array(list(windows), np.int64).reshape(-1, length)
        hashes = (self.spread[codes] * _powers(int(_BASE), length)).sum(axis=1, dtype=np.uint64)
        order = np.argsort(hashes)
        items = [sorted(x) for x in windows.values()]
        return Windows(hashes[order], codes[order], [items[i] for i in order])

    def search(self, text: str | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Number of words; spans of words inside windows, in order and apart; items they belong to."""
        words = plain_words(text)
        if not words or not self.lengths:
            return len(words), [], []
        look = self.vocabulary.get
        codes = np.fromiter((look(w, 0) for w in words), np.int64, len(words))
        # What a window covers are known words, so runs of them are all that is hashed.
        edges = np.flatnonzero(np.diff(np.concatenate(([0], codes != 0, [0]))))
        shortest = min(self.lengths)
        edge = np.zeros(len(words) + 1, np.int64)
        items: set[str] = set()
        for start, end in edges.reshape(-1, 2):
            if end - start >= shortest:
                self._search_run(codes[start:end], start, edge, items)
        inside = np.cumsum(edge) > 0
        spans = np.flatnonzero(np.diff(np.concatenate(([0], inside.astype(np.int8)))))
        return len(words), [(int(a), int(b)) for a, b in spans.reshape(-1, 2)], sorted(items)

    def _search_run(self, codes: np.ndarray, offset: int, edge: np.ndarray, items: set[str]) -> None:
        spread = self.spread[codes]
        for length, windows in self.lengths.items():
            if length > len(codes):
                continue
            # Horner's rule over all positions at once: word j of a window counts with the j-th power.
            hashes = np.zeros(len(codes) - length + 1, np.uint64)
            for j in range(length - 1, -1, -1):
                hashes = hashes * _BASE + spread[j : j + len(hashes)]
            at = np.minimum(np.searchsorted(windows.hashes, hashes), len(windows.hashes) - 1)
            for start in np.flatnonzero(windows.hashes[at] == hashes):
                if np.array_equal(windows.codes[at[start]], codes[start : start + length]):
                    edge[offset + start] += 1
                    edge[offset + start + length] -= 1
                    items.update(windows.items[at[start]])


def _blocks(benchmark: DataFrame, max_block_bytes: int) -> list[DataFrame]:
    """The benchmark in parts by item, so many that each has a broadcast's size at most on average."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 if total <= max_block_bytes else 2 * -(-total // max_block_bytes)
    return [benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i) for i in range(n)]


def _search(index: Broadcast) -> Callable[..., Column]:
    """A function of a text and the spans and items found in it so far."""

    @F.pandas_udf("n_words long, spans array<array<int>>, items array<string>")
    def search(texts: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = []
        for text, old_spans, old_items in zip(texts, spans, items, strict=True):
            n_words, new_spans, new_items = index.value.search(text)
            rows.append((n_words, united([*old_spans, *new_spans]), sorted({*old_items, *new_items})))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search.asNondeterministic()


def united(spans: Iterable[Sequence[int]]) -> list[list[int]]:
    """The same positions as spans in order that don't touch."""
    out: list[list[int]] = []
    for start, end in sorted((int(a), int(b)) for a, b in spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, max_block_bytes: int = MAX_BLOCK_BYTES
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``spans`` are pairs of word positions, end exclusive, that benchmark
    windows cover, ``n_hit`` is their number of words, and ``items`` the ids of
    the benchmark items as sorted strings.  Input columns of those names are
    replaced.  A null text has no words; items without words or id match nothing.
    """
    added = ("n_words", "n_hit", "spans", "items")
    columns = [c for c in docs.columns if c.lower() not in added]
    rows = docs.select(F.struct(*columns).alias("row")).withColumns(
        {"spans": F.array().cast("array<array<int>>"), "items": F.array().cast("array<string>")}
    )
    blocks = _blocks(benchmark.where("item_id is not null"), max_block_bytes)
    for i, block in enumerate(blocks):
        items = [(str(x.item_id), x.text) for x in block.select("item_id", "text").collect()]
        search = _search(docs.sparkSession.sparkContext.broadcast(WindowIndex(items, window_words)))
        rows = rows.select("row", search("row.text", "spans", "items").alias("found")).select("row", "found.*")
        if i < len(blocks) - 1:
            rows = rows.checkpoint()
    n_hit = F.aggregate("spans", F.lit(0), lambda n, span: n + span[1] - span[0])
    return rows.select("row.*", "n_words", n_hit.cast("long").alias("n_hit"), "spans", "items")


def contaminated(n_hit: Column, n_words: Column, min_hit_percent: int = MIN_HIT_PERCENT) -> Column:
    """Whether benchmark windows cover that share of the words."""
    return (n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, min_hit_percent: int = MIN_HIT_PERCENT) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    found = find_benchmark_text(docs.select(F.struct(*docs.columns).alias("kept"), "text"), benchmark)
    return found.where(~contaminated(F.col("n_hit"), F.col("n_words"), min_hit_percent)).select("kept.*")
