"""The corpus pipeline on a small folder of tables."""

import os

import corpus_pipeline
from tests.llm import brute_force as B


def test_stages_take_effect_and_keep_clean_documents(spark, scratch_dir):
    # Made-up documents: clean ones, a copy, junk, benchmark text and personal data.
    prose = [" ".join(f"the {name}{i} and" for i in range(60)) for name in ("river", "tower", "market", "garden")]
    item = " ".join(f"question{i}" for i in range(20))
    texts = [prose[0], prose[1], prose[0], "### " * 80, prose[2] + " " + item, prose[3] + " ann@example.org", None]
    B.documents(spark, texts).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert sorted(rows) == [0, 1, 5]
    assert rows[0].text == prose[0] and rows[5].text == prose[3] + " <EMAIL>"
    assert all(r.n_tokens * 4 == len(r.ids) for r in rows.values())
