"""Every column of the corpus reports against plain Python."""

import hashlib
import os
import struct
import zlib

import pytest

from clickpulse.llm import bpe, reports
from tests.llm import brute_force as B

ITEMS = [(1, B.PROSE), (2, "Bridge, to the OLD"), (10, "account"), (3, None)]
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    B.documents(spark).distinct().write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def _rows(found, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in found.collect()}


def _sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def _ids(text):
    return bpe.text_encoder(bpe.vocabulary_file()).tokenizer.encode(text or "", add_special_tokens=False).ids


def _packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_tokens(spark, tables):
    decode = bpe.text_encoder(bpe.vocabulary_file()).tokenizer.decode
    found = _rows(reports.token_round_trip(spark, tables), "n_tokens", "ids_sha256", "decoded_sha256")
    assert found == {
        i: (len(ids), _sha(_packed(ids)), _sha(decode(ids, skip_special_tokens=False))) for i, ids in enumerate(map(_ids, B.TEXTS))
    }
    start, want = 0, {}
    for i, ids in enumerate(map(_ids, B.TEXTS)):
        want[i] = (start, len(ids) + 1, zlib.crc32(_packed([*ids, 1])))
        start += len(ids) + 1
    assert _rows(reports.packed_tokens(spark, tables), "start", "n_tokens", "ids_crc32") == want


def test_shards(spark, tables):
    found = _rows(reports.document_shards(spark, tables), "size", "text_crc32", "law", "grown_shard")
    assert found == {i: (len((x or "").encode()) + 1, zlib.crc32((x or "").encode()), "bytes", None) for i, x in enumerate(B.TEXTS)}


def test_licenses(spark, tables):
    found = _rows(reports.license_labels(spark, tables), "n_words", "n_base", "first_word", "last_word", "base_labels")
    for i, text in enumerate(B.TEXTS):
        words = B.PLAIN.findall(B.lower(text))
        places = [
            (at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()
        ]
        starts = [at for at, _ in places] or [None]
        assert found[i] == (len(words), len(places), min(starts), max(starts), ",".join(sorted({x for _, x in places})))


def test_quality(spark, tables):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for i, (*measures, failed, kept) in _rows(reports.quality_rule_results(spark, tables), *names).items():
        assert tuple(measures) == B.measures(B.TEXTS[i])
        assert failed == (measures[0] < 50 or 100 * measures[4] > 50 * measures[0]) and not (failed and kept)


def test_benchmark_text(spark, tables):
    found = _rows(reports.benchmark_hits(spark, tables), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    for i, text in enumerate(B.TEXTS):
        n_words, n_hit, items = B.benchmark_hits(text, ITEMS)
        assert found[i] == (n_words, n_hit, len(items), _sha(",".join(items)), n_hit > 0 and 20 * n_hit >= n_words)


def test_personal_data(spark, tables):
    kinds = ("email", "ip", "card", "phone")
    found = _rows(reports.personal_data_spans(spark, tables), *(f"n_{x}" for x in kinds), "base_sha256", "spans")
    for i, text in enumerate(B.TEXTS):
        spans = B.personal_data(text)
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert found[i][:5] == (*(sum(x[2] == kind for x in spans) for kind in kinds), _sha(",".join(listed)))
        assert set(listed) <= set(found[i][5].split(","))


def test_near_duplicates(spark, tables):
    prints = [B.fingerprint(x) for x in B.TEXTS]
    groups = B.components(B.near(prints), range(len(prints)))
    found = _rows(reports.near_duplicate_groups(spark, tables), "fingerprint", "component_id")
    assert found == {i: (f"{prints[i]:016x}", groups[i]) for i in range(len(prints))}
