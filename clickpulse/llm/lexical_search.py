"""Exact ranking of documents for text queries, with ball trees over sparse word weights.

A document is a sparse vector with a weight for each query word that it holds.
The weight grows with the word's count, less and less so, and shrinks with the
document's length.  A query is a vector of its words' rarities, and a document's
score is the product of the two.  Weights and rarities are whole numbers.

All documents are indexed.  Their vectors are dealt into blocks, and each block
becomes a tree of balls: a ball has a centre and a radius that reaches all its
documents.  The radius is measured along each word apart, so only a query's own
words count: no document in a ball can score more than the query's product with
the centre plus that with the radius.  A query looks into the most promising ball
first, and stops when no ball left can beat the documents it has.
The bounds are rounded up by more than the error of their arithmetic, so nothing
is missed; documents themselves are scored exactly.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickpulse.llm.tokens import plain_words
from clickpulse.sources.workspace import written

MOST = 20
LEAF_DOCS = 16
BLOCK_DOCS = 1_024
#: Queries are broadcast in blocks of about this many bytes of text.
MAX_BLOCK_BYTES = 1_000_000
#: How much a bound is raised, as a share of the sizes involved: far above the rounding of 64-bit floats.
_MARGIN = 1e-9
_SIGNS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_VECTORS = "doc_id long, n long, words array<int>, counts array<long>"

#: The same ranking of ``documents`` for ``benchmark``, by joining all words.
RANKED_DOCUMENTS_SQL = f"""
WITH doc_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{_SIGNS}')) AS term
    FROM documents
), item_terms AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{_SIGNS}')) AS term
    FROM benchmark
), sizes AS (SELECT doc_id, count(*) AS n FROM doc_terms GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM sizes),
counts AS (SELECT doc_id, term, count(*) AS tf FROM doc_terms WHERE term IN (SELECT term FROM item_terms) GROUP BY ALL),
rarities AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, corpus GROUP BY term),
weights AS (
    SELECT doc_id, term, w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // words))) AS weight
    FROM counts JOIN sizes USING (doc_id) JOIN rarities USING (term), corpus
), scores AS (SELECT item_id, doc_id, sum(weight)::BIGINT AS score FROM item_terms JOIN weights USING (term) GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= {MOST}
"""


@dataclass(frozen=True)
class Corpus:
    """``documents`` with words, and ``words`` in all of them together, repeats included."""

    documents: int
    words: int

    def rarity(self, holders: int) -> int:
        """A word's weight in a query, by the number of documents that hold it."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))

    def damping(self, n: np.ndarray) -> np.ndarray:
        """What counts are held against: 100 for a document of mean length, and more for a longer one."""
        return 75 + 25 * n * self.documents // max(1, self.words)


def word_weights(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """Weight of a word in a document that holds it ``counts`` times."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * damping)


class BallTree:
    """Documents of one block, by sparse vectors in rows: ``ends`` of the rows, their ``words`` and ``weights``.

    ``rarity`` has a number for each word; the tree keeps documents together that share rare ones.
    """

    def __init__(self, ends: np.ndarray, words: np.ndarray, weights: np.ndarray, rarity: np.ndarray):
        self.known, columns = np.unique(words, return_inverse=True)
        self.weights = np.zeros((len(ends), len(self.known)), np.int32)
        self.weights[np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)), columns] = weights
        self.order = np.arange(len(ends))
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        self._grow(0, len(ends), (self.weights * np.sqrt(rarity[self.known])).astype(np.float32))
        balls = [self.weights[self.order[a:b]] for a, b in self.spans]
        self.centres = np.array([x.mean(axis=0) for x in balls])
        self.radii = np.array([np.maximum(x.max(axis=0) - c, c - x.min(axis=0)) for x, c in zip(balls, self.centres, strict=True)])

    def _grow(self, start: int, end: int, points: np.ndarray) -> int:
        """Make a ball of the documents at ``start`` to ``end`` in order, and balls of its halves; returns its number."""
        number = len(self.spans)
        self.spans.append((start, end))
        self.children.append(None)
        if end - start > LEAF_DOCS:
            # The halves are nearer to one or to the other of two documents far apart.
            rows = points[self.order[start:end]]
            first = rows[((rows - rows.mean(axis=0)) ** 2).sum(axis=1).argmax()]
            second = rows[((rows - first) ** 2).sum(axis=1).argmax()]
            self.order[start:end] = self.order[start:end][np.argsort(rows @ (second - first), kind="stable")]
            middle = (start + end) // 2
            self.children[number] = (self._grow(start, middle, points), self._grow(middle, end, points))
        return number

    def search(self, query: dict[int, int], best: Best, ids: np.ndarray) -> None:
        """Offer ``best`` every document that may be among the best for ``query``, a weight for each word."""
        at = np.flatnonzero(np.isin(self.known, list(query)))
        weights = np.array([query[w] for w in self.known[at].tolist()], np.int64)
        bounds = ((self.centres[:, at] + self.radii[:, at]) @ weights * (1 + _MARGIN) + 1).tolist()
        queue = [(-bounds[0], 0)]
        while queue and -queue[0][0] >= best.least:
            _, number = heapq.heappop(queue)
            if self.children[number]:
                for child in self.children[number]:
                    heapq.heappush(queue, (-bounds[child], child))
            else:
                rows = self.order[slice(*self.spans[number])]
                best.offer(self.weights[np.ix_(rows, at)] @ weights, ids[rows])


class Best:
    """The documents with the highest scores above 0 so far; of equal scores, the smallest ids."""

    def __init__(self, most: int):
        self.most, self.least = most, 1
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        first = np.lexsort((ids, -scores))[: self.most]
        self.scores, self.ids = scores[first], ids[first]
        if len(first) == self.most:
            self.least = int(self.scores[-1])


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each document with words, their number and the counts of those in ``vocabulary``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look = known.value.get
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                words = plain_words(text.as_py())
                if words:
                    found = Counter(map(look, words))
                    found.pop(None, None)
                    rows.append((doc_id.as_py(), len(words), list(found), list(found.values())))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], ["doc_id", "n", "words", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, _VECTORS)


def _search_block(docs: DataFrame, items: list[str | None], most: int) -> DataFrame:
    """Documents that may be the best for some queries, ``item`` being a query's place in ``items``."""
    texts = [Counter(plain_words(text)) for text in items]
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*texts)))}
    vectors = written(_vectors(docs, vocabulary), "word-vectors")
    total = vectors.agg(F.count("*"), F.sum("n")).first()
    corpus = Corpus(total[0], total[1] or 0)
    holders = dict(vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect())  # one row a query word
    rarity = [corpus.rarity(holders.get(i, 0)) for i in range(len(vocabulary))]
    queries = [{vocabulary[w]: n * rarity[vocabulary[w]] for w, n in text.items()} for text in texts]
    shared = docs.sparkSession.sparkContext.broadcast((queries, np.array(rarity)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, rarity = shared.value
        best = [Best(most) for _ in queries]
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCS):
                ids, n, words, counts = batch.slice(at, BLOCK_DOCS).columns
                sizes = np.diff(words.offsets.to_numpy())
                counts, damping = counts.flatten().to_numpy(), corpus.damping(n.to_numpy())
                tree = BallTree(np.cumsum(sizes), words.flatten().to_numpy(), word_weights(counts, np.repeat(damping, sizes)), rarity)
                for query, found in zip(queries, best, strict=True):
                    tree.search(query, found, ids.to_numpy())
        items = np.repeat(np.arange(len(best)), [len(x.ids) for x in best])
        columns = [items, *(np.concatenate([np.empty(0, np.int64), *(getattr(x, name) for x in best)]) for name in ("ids", "scores"))]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["item", "doc_id", "score"])

    return vectors.where("doc_id is not null and size(words) > 0").mapInArrow(search, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, most: int = MOST, max_block_bytes: int = MAX_BLOCK_BYTES) -> DataFrame:
    """The ``most`` best documents for each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other
    columns don't matter.  Only scores above 0 count, and of equal scores the
    smaller ``doc_id`` comes first.  Documents without words or with a null text
    are left out of all counts.  A document without id counts, but isn't found.
    Each row of ``queries`` is a query of its own; those without words find nothing.
    """
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // max_block_bytes) or 1
    dealt = queries.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"))
    names = StructType([StructField("item", LongType()), queries.schema["item_id"]])
    ranked = []
    for block in range(blocks):
        items = dealt.where(F.col("block") == block).collect()  # about max_block_bytes
        in_order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        best = _search_block(docs, [x.text for x in items], most).withColumn("rank", F.row_number().over(in_order))
        ids = docs.sparkSession.createDataFrame([(i, x.item_id) for i, x in enumerate(items)], names)
        ranked.append(best.where(F.col("rank") <= most).join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, ranked)
