"""Corpus jobs against brute force, on texts with odd rows: null, empty, long, repeated, clashing columns."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import bpe, components, decontamination, licenses, pii, quality_classifier, quality_rules, sharding, simhash, token_files
from clickpulse.llm.logistic import fold
from clickpulse.llm.quality_classifier import score_quality
from clickpulse.llm.toxicity import score_toxicity, word_counts
from tests.llm import brute_force as B


def _ids(encoder, text):
    return np.array(encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, bpe.ID_TYPE)


def test_tree_encoding_equals_the_library():
    encoder = bpe.TextEncoder(bpe.vocabulary_file(), leaf_chars=7)
    signs = ["a", "The", "'s", " ", "\n", "\t", "1", "é", "É", "́", "中", "<|endoftext|>", "<|", "!", ".", ", ", "\x1c", "\0", "ing", "J̌"]
    choose = random.Random(5)
    texts = ["".join(choose.choices(signs, k=choose.randrange(60))) for _ in range(3000)]
    assert encoder.encode(texts) == [_ids(encoder, x).tobytes() for x in texts]


def test_texts_without_spaces_are_joined_from_small_windows(monkeypatch):
    encoder, choose = bpe.TextEncoder(bpe.vocabulary_file(), leaf_chars=500), random.Random(7)
    texts = ["".join(choose.choices(signs, k=20_000)) for signs in ("abcdefghijklmnopqrstuvwxyz", ["the", "é", "'s", "1", "中", "!", "<|endoftext|>"])]
    want, sent = [_ids(encoder, x).tobytes() for x in texts], []
    whole = encoder._library
    monkeypatch.setattr(encoder, "_library", lambda parts: sent.extend(len(x) for x in parts if "\0" not in x) or whole(parts))
    assert encoder.encode(texts) == want
    assert max(sent, default=0) <= 1_000  # no text is encoded whole again
    # Where one sign is repeated, windows only agree with the halves once they hold all of them.
    assert encoder.encode(["a" * 20_001, "abc" * 7_000]) == [_ids(encoder, x).tobytes() for x in ("a" * 20_001, "abc" * 7_000)]


def test_vocabularies_that_tell_capitals_are_refused():
    with pytest.raises(ValueError, match="white space|capitals"):
        bpe.TextEncoder(bpe.vocabulary_file(name="byte_bpe_50k.json"))


def test_documents_encode_and_decode(spark):
    encoder = bpe.text_encoder(bpe.vocabulary_file())
    rows = bpe.encode_documents(B.documents(spark), bpe.vocabulary_file(), decode=True).collect()
    assert len(rows) == len(B.TEXTS) + 1
    for row in rows:
        ids = _ids(encoder, row.text)
        assert (bytes(row.ids), row.n_tokens) == (ids.tobytes(), len(ids))
        assert row.decoded == encoder.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def test_packing_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 13, 1001)
    for width in (13, 16, 32):
        packed = token_files.pack(ids, width)
        assert len(packed) == -(-len(ids) * width // 8)
        for start, end in ((0, 1001), (3, 8), (1000, 1001), (5, 5)):
            assert token_files.unpack(packed, width, start, end).tolist() == ids[start:end].tolist()


def test_token_files_hold_every_document_in_order(spark, scratch_dir):
    encoder, path = bpe.text_encoder(bpe.vocabulary_file()), os.path.join(scratch_dir, "files")
    token_files.write_token_files(B.documents(spark).repartition(3), path, bpe.vocabulary_file(), 1)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    texts = [*enumerate(B.TEXTS), (len(B.TEXTS) - 1, B.TEXTS[-1])]
    everything = []
    for row, (doc_id, text) in zip(rows, texts, strict=True):
        ids = [*_ids(encoder, text).tolist(), 1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, len(everything), len(ids))
        assert np.frombuffer(row.ids, bpe.ID_TYPE).tolist() == ids
        everything += ids
    assert token_files.read_tokens(spark, path, 40, 3000).tolist() == everything[40:3000]


def test_components_of_random_graphs(spark):
    choose = random.Random(2)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(2000, i) for i in range(2001, 2100)]
    links = [(choose.randrange(200), choose.randrange(200)) for _ in range(120)] + chain + star
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = [(a, b) for a, b in links if a != b]
    want = B.components(linked, {x for pair in linked for x in pair})
    assert found.keys() == want.keys()
    assert len(set(found.values())) == len(set(want.values())) == len({(found[n], want[n]) for n in want})


def test_fingerprint_links_lose_none(spark):
    choose = random.Random(3)
    values = [0, -1, 1 << 62]
    for _ in range(60):
        start = choose.getrandbits(64) - (1 << 63)
        values += [start] + [start ^ sum(1 << b for b in choose.sample(range(63), k)) for k in (1, 2, 3, 3, 4, 5)]
    values = sorted(set(values))
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "print long")).collect()
    want = {frozenset((values[i], values[j])) for i, j in B.near([v % (1 << 64) for v in values])}
    assert {frozenset((x.a, x.b)) for x in links} == want


def test_near_duplicates(spark):
    rows = simhash.near_duplicates(B.documents(spark)).collect()
    prints = [B.fingerprint(x) for x in B.TEXTS]
    want = B.components(B.near(prints), range(len(prints)))
    assert sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in rows) == sorted(
        (i, prints[i], want[i]) for i in [*range(len(prints)), len(prints) - 1]
    )
    kept = simhash.one_of_each_group(B.documents(spark))
    assert kept.columns == B.documents(spark).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_benchmark_text(spark):
    # A long item, one shorter than a window, one without words, a null one and one without id.
    items = [(1, B.PROSE), (2, "Bridge, to the OLD"), (3, "..."), (4, None), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (10**6, 60):
        rows = decontamination.find_benchmark_text(B.documents(spark), benchmark, max_block_bytes=block).collect()
        assert len(rows) == len(B.TEXTS) + 1
        for row in rows:
            assert (row.n_words, row.n_hit, row["items"]) == B.benchmark_hits(row.text, [x for x in items if x[0]])
    kept = decontamination.remove_contaminated(B.documents(spark), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 7, 8, 9, 10, 11, 12, 13, 13]


def test_quality_measures(spark):
    rows = quality_rules.with_measures(B.documents(spark)).collect()
    assert len(rows) == len(B.TEXTS) + 1
    for row in rows:
        found = tuple(row.measures[x] for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert found == B.measures(row.text)
    clean = " ".join(f"{x}{i} and the" for i, x in enumerate(B.PROSE.split() * 2))
    kept = quality_rules.keep_good(B.documents(spark, [clean, None, "short", "### " + "$$$ ### " * 60, B.PROSE * 9]))
    assert [r.doc_id for r in kept.collect()] == [0]


def test_stop_words_are_only_asked_of_languages_that_have_a_list(spark):
    # Made-up texts without any known stop word.
    texts = [" ".join(f"{x}{i}" for i in range(80)) for x in ("слово", "言葉", "sana")]
    rows = [(i, x, lang) for i, (x, lang) in enumerate(zip([*texts, texts[2], texts[2]], ["ru", "ja", None, "en-GB", "fi"], strict=True))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in quality_rules.keep_good(docs).collect()) == [0, 1, 2, 4]
    assert quality_rules.keep_good(docs.drop("lang")).count() == 5


def test_personal_data(spark):
    rows = pii.find_personal_data(B.documents(spark)).collect()
    assert len(rows) == len(B.TEXTS) + 1
    for row in rows:
        base = [(x.start, x["rank"], x.kind, x.end) for x in row.spans if x["rank"] < len(pii.BASE_KINDS)]
        assert base == B.personal_data(row.text)
    kinds = {r.doc_id: {x.kind for x in r.spans} for r in rows}
    assert kinds[12] == {"iban", "secret"} and "local_phone" in kinds[11]
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(B.documents(spark)).collect()}
    assert masked[0] is None and masked[4] == B.PROSE
    assert masked[10] == "Write to <EMAIL> or <PHONE>, card <CARD>, host <IP> and 300.1.1.1."
    assert not any(B.personal_data(x) for x in masked.values())


def _found(spark, texts, kind):
    rows = pii.find_personal_data(B.documents(spark, texts)).distinct().orderBy("doc_id").collect()
    return [[r.text[x.start : x.end] for x in r.spans if x.kind == kind] for r in rows]


def test_account_numbers_end_before_the_next_word(spark):
    # Example numbers from the standard's documentation, in made-up sentences.
    spaced, plain = "DE89 3704 0044 0532 0130 00", "DE89370400440532013000"
    texts = [f"{spaced} Please pay", f"{plain} BIC COBADEFFXXX", f"{spaced} EUR 100", f"{plain} GB82 WEST 1234 5698 7654 32 OK", f"{plain}0 A"]
    assert _found(spark, texts, "iban") == [[spaced], [plain], [spaced], [plain, "GB82 WEST 1234 5698 7654 32"], []]


def test_phones_in_a_row_and_secrets_in_capitals(spark):
    # Made-up numbers and a made-up token.
    texts = ["Tel 0171 2345678 0172 3456789", "0171 2345678 0172 3456789 0173 4567890 (mobile)", "phone 212 555 0123 212 555 0124"]
    assert _found(spark, texts, "local_phone") == [
        ["0171 2345678", "0172 3456789"], ["0171 2345678", "0172 3456789", "0173 4567890"], ["212 555 0123", "212 555 0124"]
    ]
    token = "0123456789ABCDEF" * 2
    assert _found(spark, [f'TOKEN = "{token}"', token], "secret") == [[token], []]


def test_many_matches_keep_their_places(spark):
    text = " ".join(f"é{i} m{i}@example.org" for i in range(700))
    row = pii.find_personal_data(B.documents(spark, [text])).first()
    assert [(x.start, x["rank"], x.kind, x.end) for x in row.spans] == B.personal_data(text)


def test_licenses(spark):
    rows = licenses.find_licenses(B.documents(spark)).collect()
    assert len(rows) == len(B.TEXTS) + 1
    for row in rows:
        words = B.PLAIN.findall(B.lower(B.TEXTS[row.doc_id]))
        want = sorted(
            (t.label, i)
            for t in licenses.PHRASES
            for phrase in [t.words.split()]
            for i in range(len(words) - len(phrase) + 1)
            if words[i : i + len(phrase)] == phrase
        )
        assert (row.n_words, sorted((x.label, x.start) for x in row.licenses if x.phrase)) == (len(words), want)
    # A word is left out and one added, so the notice lies on three neighbouring diagonals.
    notice = "Redistribution and use in source or also binary forms with or without modification are permitted"
    found = licenses.find_licenses(B.documents(spark, [notice])).first().licenses
    assert [x.label for x in found] == ["bsd"] and 0.75 <= found[0].score < 1


def test_notices_need_their_telling_words(spark):
    texts = [
        "GNU General Public License version 2", "subject to the terms of the GNU General Public License",
        "GNU Affero General Public License version 3", "Mozilla Public License version 2.0",
        "GNU General Public License, version 3", "subject to the terms of the Mozilla Public License", "Apache License, Version 2.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software",
    ]
    rows = licenses.find_licenses(B.documents(spark, texts)).distinct().orderBy("doc_id").collect()
    assert [[x.label for x in r.licenses if not x.phrase] for r in rows] == [[], [], [], [], ["gpl-3.0"], ["mpl-2.0"], ["apache-2.0"], []]


def test_license_texts(spark):
    # Each text as a comment with a made-up first line; then with one word added and one left out, and longer texts with another one changed.
    def changed(words):
        if len(words) <= 32:
            return [*words[:2], "also", *words[2:-2], words[-1]]
        return [*words[:9], "herewith", *words[10:14], "also", *words[14:-4], *words[-3:]]

    comment = lambda words: "Made by Ann\n# " + "\n# ".join(" ".join(words[i : i + 9]).capitalize() for i in range(0, len(words), 9)) + ", see below"
    templates = [t.words.split() for t in licenses.TEXTS]
    texts = [comment(words) for words in templates] + [comment(changed(words)) for words in templates] + [comment(words[: len(words) // 3]) for words in templates]
    rows = licenses.find_licenses(B.documents(spark, texts), notices=licenses.TEXTS).distinct().collect()
    found = {r.doc_id: {x.label: (x.start, x.score) for x in r.licenses if not x.phrase} for r in rows}
    for i, t in enumerate(licenses.TEXTS):
        assert found[i] == {t.label: (3, 1.0)}
        assert list(found[i + len(templates)]) == [t.label] and 0.5 <= found[i + len(templates)][t.label][1] < 1
        assert found[i + 2 * len(templates)] == {}


def test_shards_are_contiguous_and_balanced(spark):
    rows = spark.createDataFrame([(i // 2, i % 7 * 10, "x") for i in range(2000)] + [(None, None, "y")], "id long, bytes long, slot string")
    placed = sorted(sharding.balanced_shards(rows.repartition(5), "bytes", ["id"], 16).collect(), key=lambda r: (r.shard, r.slot))
    assert [r.id or 0 for r in placed] == sorted(r.id or 0 for r in placed) and len(placed) == 2001
    sizes = [sum(r.bytes or 0 for r in placed if r.shard == k) for k in range(16)]
    assert max(sizes) - min(sizes) <= 2 * 60
    for k in range(16):
        assert [r.slot for r in placed if r.shard == k] == list(range(sum(r.shard == k for r in placed)))


@pytest.mark.parametrize(("score", "label", "bad"), [(score_toxicity, "toxic", "blorpish"), (score_quality, "quality", "### $$$")])
def test_scores_find_held_out_documents(spark, score, label, bad):
    # Made-up prose; every fifth document holds made-up bad words.
    choose = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(choose.choices(vocabulary, k=60) + [bad] * (6 * (i % 5 == 0))) for i in range(1500)] + [None, ""]
    docs = B.documents(spark, texts).withColumn("label", F.lit("other"))
    marked = (F.col("doc_id") % 5 == 0) == F.lit(label == "toxic")
    labels = docs.select("doc_id", marked.cast("int").alias(label)).distinct()
    rows = score(docs, labels).join(labels, "doc_id").where(fold(F.col("doc_id")) == 0).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert np.mean([(r.score >= 0.5) == (r[label] == 1) for r in rows]) > 0.95
    assert score(docs, labels.limit(0)).count() == len(texts) + 1


def test_all_documents_teach_as_in_plain_python(spark):
    choose = np.random.default_rng(9)
    rows = choose.normal(size=(500, sum(quality_classifier.WIDTHS))).astype("<f2")
    features = spark.createDataFrame([(x.tobytes(),) for x in rows], "views binary").repartition(3)
    teachers, pupils = ([choose.normal(size=n + 1) / 4 for n in quality_classifier.WIDTHS] for _ in range(2))
    found = quality_classifier._taught_by_all(features, teachers, pupils)
    chance = lambda x, w: 1 / (1 + np.exp(-(w[0] + float(np.dot(x, w[1:])))))
    want = [np.zeros(n + 2) for n in quality_classifier.WIDTHS]
    for row in rows.astype(float):
        views = row[: quality_classifier.WIDTHS[0]], row[quality_classifier.WIDTHS[0] :]
        for i in (0, 1):
            given = chance(views[1 - i], teachers[1 - i])
            if given > 0.98 or given < 0.02:
                error = (given > 0.5) - chance(views[i], pupils[i])
                want[i] += np.concatenate(([1, error], error * views[i]))
    assert want[0][0] > 10 and want[1][0] > 10
    assert all(np.allclose(a, b) for a, b in zip(found, want, strict=True))


def test_toxicity_knows_rare_forms_by_their_pieces(spark):
    # Made-up prose; every fifth document holds two forms of a made-up insult, each form in a few documents only.
    choose = random.Random(6)
    vocabulary = [f"{a}{b}" for a in ("mel", "tor", "san", "ir", "pa") for b in ("do", "vin", "kel", "ra", "sut", "om", "ne", "ji")]
    forms = [f"blorp{a}{b}" for a in "aeiou" for b in ("n", "st", "k", "lig", "m", "ren", "x", "t", "d", "sch", "f", "gt")]
    texts = [" ".join(choose.choices(vocabulary, k=40) + choose.sample(forms, 2 * (i % 5 == 0))) for i in range(1000)]
    docs = B.documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")).distinct()
    rows = score_toxicity(docs, labels).where((fold(F.col("doc_id")) == 0) & (F.col("doc_id") % 5 == 0)).collect()
    assert len(rows) > 20 and np.mean([r.score >= 0.5 for r in rows]) > 0.9


def test_toxicity_counts_every_document_and_label(spark):
    docs = spark.range(50_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("Same w"), F.col("id") % 1000).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    learnt = docs.where(fold(F.col("doc_id")) > 1).count()
    row = word_counts(docs, labels).where("word = 'same'").first()
    assert (row.n, row.ordinary + row.toxic) == (50_000, learnt)


def test_empty_tables(spark):
    none = B.documents(spark).limit(0)
    benchmark = none.select(F.col("doc_id").alias("item_id"), "text")
    for found in (
        bpe.encode_documents(none, bpe.vocabulary_file()),
        simhash.near_duplicates(none),
        simhash.one_of_each_group(none),
        decontamination.find_benchmark_text(none, benchmark),
        quality_rules.with_measures(none),
        pii.find_personal_data(none),
        licenses.find_licenses(none),
        sharding.balanced_shards(none, "n_chars", ["doc_id"], 4),
    ):
        assert found.collect() == []
    assert decontamination.find_benchmark_text(B.documents(spark), benchmark).where("n_hit > 0").count() == 0
