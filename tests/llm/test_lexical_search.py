"""Document ranking against its SQL and against plain Python."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from clickpulse.llm import lexical_search as L
from tests.compare import as_multiset, duck, spark_rows
from tests.conftest import data_dir
from tests.llm import brute_force as B


def _ranked(documents, queries, most):
    """The ranking worked out word by word."""
    held = {i: Counter(B.PLAIN.findall(B.lower(x))) for i, x in documents}
    held = {i: x for i, x in held.items() if x}
    everything = sum(x.total() for x in held.values())
    corpus, out = L.Corpus(len(held), everything), []
    for item, text in queries:
        scores = Counter()
        for word in B.PLAIN.findall(B.lower(text)):
            rarity = corpus.rarity(sum(word in x for x in held.values()))
            for i, x in held.items():
                m = 75 + 25 * x.total() * len(held) // everything
                scores[i] += rarity * (10**9 * x[word] // (1000 * x[word] + 12 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:most]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


def test_ranking_equals_sql(spark):
    tables = data_dir("sf0.01")
    found = L.rank_documents(*(spark.read.parquet(f"{tables}/{x}.parquet") for x in ("documents", "benchmark")))
    assert as_multiset(spark_rows(found)) == as_multiset(duck(tables, L.RANKED_DOCUMENTS_SQL, ("documents", "benchmark")))


def test_ranking_of_odd_rows_equals_brute_force(spark):
    # Made-up prose with many equal texts, so that scores tie; queries with repeated, unknown and no words.
    choose = random.Random(8)
    vocabulary = [f"w{int(choose.paretovariate(0.6)) % 400}é" for _ in range(4000)]
    texts = [" ".join(choose.choices(vocabulary, k=choose.randrange(40))) for _ in range(400)] * 3 + [None, "", "W1É w1é!"]
    docs = B.documents(spark, texts).distinct()
    queries = [(1, texts[0]), (2, "w1é W2é w2é unknown"), (3, ""), (4, None), (5, "unknown"), (1, texts[5]), (None, "w3é")]
    asked = spark.createDataFrame([(*q, "x") for q in queries], "item_id long, text string, doc_id string")
    want = _ranked(list(enumerate(texts)), queries[:-1], 7)
    for block_bytes in (10**6, 100):
        rows = L.rank_documents(docs.repartition(3), asked, 7, block_bytes).collect()
        assert sorted(map(tuple, (r for r in rows if r.item_id))) == want
        assert {r.doc_id for r in rows if r.item_id is None} == {x[2] for x in _ranked(list(enumerate(texts)), [(0, "w3é")], 7)}
    assert L.rank_documents(docs.limit(0), asked).collect() == L.rank_documents(docs, asked.limit(0)).collect() == []
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert L.rank_documents(unnamed, asked).collect() == []


def test_most_documents_are_pruned():
    # Made-up vectors in groups of near copies: a query made for one group needs few of the others.
    choose = np.random.default_rng(3)
    groups = choose.integers(0, 5000, (64, 20))
    words = np.sort(np.repeat(groups, 16, axis=0), axis=1)
    tree = L.BallTree(np.arange(20, 20 * 1025, 20), words.ravel(), np.full(words.size, 400_000), np.full(5000, 5000))
    seen = []

    class Counted(L.Best):
        def offer(self, scores, ids):
            seen.extend(ids)
            super().offer(scores, ids)

    best = Counted(10)
    tree.search(dict.fromkeys(groups[7].tolist(), 5000), best, np.arange(1024))
    assert best.ids.tolist() == list(range(7 * 16, 7 * 16 + 10)) and len(seen) < 200
