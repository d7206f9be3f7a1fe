"""Toxicity scores from two Kneser-Ney word models, one of toxic and one of ordinary documents.

Each model discounts its class's counts of a word and gives what it takes away
to the word's pieces, runs of ``PIECE`` characters.  So a rare word, or a form of
it that no labelled document holds, is judged by the words that share its pieces.
The pieces' counts are discounted in turn, in favour of the number of different
words that hold a piece anywhere in the corpus.  A document's score comes from
its words' differences of log-probability, calibrated on labelled documents that
the counts have not seen.

All documents and labelled rows are counted.  The counts and weights are tables,
written once and joined to the documents' words.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.licenses import plain_words
from clickpulse.llm.logistic import fit_logistic, fold, labelled_sample
from clickpulse.sources.workspace import written

MAX_CALIBRATION = 40_000
DISCOUNT = 0.75
PIECE = 5
#: So many of the commonest words are broadcast, which spares most words of the documents a shuffle.
COMMON_WORDS = 50_000
#: Tables of two numbers a row are broadcast up to this many rows, and joined by a shuffle beyond.
BROADCAST_ROWS = 2_000_000
_FEATURES = ("mean", "peak", "loudness")


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _words(text: Column) -> Column:
    """The text's different words."""
    return F.array_distinct(plain_words(F.lower(text)))


def _pieces(word: Column) -> Column:
    """The different runs of ``PIECE`` characters in the word and the signs for its start and end."""
    whole = F.concat(F.lit("^"), word, F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(whole) - PIECE + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substr(whole, at, F.lit(PIECE))))


def word_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each word, how many documents hold it: ``n`` of all, ``ordinary`` and ``toxic`` of those to learn from."""
    known = labels.select(F.col("doc_id").alias("label_id"), F.col("toxic").cast("int").alias("label"))
    known = known.where((fold(F.col("label_id")) > 1) & F.col("label").isNotNull()).groupBy("label_id").agg(F.max("label").alias("label"))
    known, docs = _small(known), docs.select("doc_id", "text")
    words = docs.join(known, docs["doc_id"] == known["label_id"], "left").select(F.explode(_words(docs["text"])).alias("word"), "label")
    return words.groupBy("word").agg(
        F.count("*").alias("n"), F.count_if(F.col("label") != 1).alias("ordinary"), F.count_if(F.col("label") == 1).alias("toxic")
    )


def _log_ratio(counts: DataFrame, shared: str, tilt: Column) -> Column:
    """Log-probability in the toxic model less that in the ordinary one, for rows of ``counts``.

    Both give the same share to the lower order: ``shared`` counts, moved towards a class by ``tilt``.
    """
    kept = lambda name: F.greatest(F.col(name) - DISCOUNT, F.lit(0.0))
    sums = counts.agg(
        F.sum(shared), *(f(x) for x in ("toxic", "ordinary") for f in (F.sum, lambda name: F.sum(kept(name))))
    ).first()
    everything, toxic, kept_toxic, ordinary, kept_ordinary = (float(x or 0) for x in sums)
    if not toxic or not ordinary:
        return F.lit(0.0)
    backoff = max(1 - kept_toxic / toxic, 1 - kept_ordinary / ordinary)
    lower = F.col(shared) * (backoff / everything)
    model = lambda name, total, lean: kept(name) * ((1 - backoff) / max(total, 1.0)) + lower * F.exp(lean / 2)
    return F.log(model("toxic", kept_toxic, tilt)) - F.log(model("ordinary", kept_ordinary, -tilt))


def word_weights(counts: DataFrame) -> DataFrame:
    """``word_hash``, ``n`` and ``weight``, the difference of log-probabilities, for each word of ``counts``."""
    held = counts.select("*", F.explode(_pieces(F.col("word"))).alias("piece"))
    pieces = written(held.groupBy("piece").agg(
        F.count("*").alias("words"), F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")
    ), "toxicity-pieces")
    # The others lean to neither side.
    leans = pieces.where("ordinary + toxic > 0").select(
        F.xxhash64("piece").alias("piece_hash"), _log_ratio(pieces, "words", F.lit(0.0)).alias("lean")
    )
    leaning = held.withColumn("piece_hash", F.xxhash64("piece")).join(_small(leans), "piece_hash", "left")
    leaning = leaning.groupBy("word", "n", "ordinary", "toxic").agg(F.avg(F.coalesce("lean", F.lit(0.0))).alias("lean"))
    return leaning.select(F.xxhash64("word").alias("word_hash"), "n", _log_ratio(counts, "n", F.col("lean")).alias("weight"))


def _text_key(text: Column) -> list[Column]:
    known = F.coalesce(text, F.lit(""))
    return [F.xxhash64(known).alias("text_hash"), F.octet_length(known).alias("text_size")]


def text_features(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """For each different text with words: their number, and their weights' mean, maximum and log-mean-exp."""
    common = F.broadcast(weights.orderBy(F.desc("n"), "word_hash").limit(COMMON_WORDS).select("word_hash", "weight"))
    hashes = F.transform(_words(docs["text"]), lambda word: F.xxhash64(word))
    words = docs.select(*_text_key(docs["text"]), hashes.alias("hashes"))
    words = words.select("text_hash", "text_size", F.size("hashes").alias("n_words"), F.explode("hashes").alias("word_hash"))
    rare = words.join(common, "word_hash", "left_anti").join(weights.select("word_hash", "weight"), "word_hash")
    weight = F.col("weight")
    # Equal texts add up to the same means.
    return words.join(common, "word_hash").unionByName(rare).groupBy("text_hash", "text_size", "n_words").agg(
        F.avg(weight).alias("mean"), F.max(weight).alias("peak"), F.log(F.avg(F.exp(weight))).alias("loudness")
    )


def score_toxicity(docs: DataFrame, labels: DataFrame, max_calibration: int = MAX_CALIBRATION) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that a document is toxic.

    ``labels`` has ``doc_id`` and ``toxic``.  All its rows are learnt from but
    those in fold 0; the few calibration weights are fitted on fold 1 of a
    sample of ``max_calibration``.  Null and empty texts get the score of a text
    that says nothing; without labels every score is 0.5.  An input column
    ``score`` is replaced.
    """
    counts = written(word_counts(docs, labels), "toxicity-counts")
    weights = written(word_weights(counts), "toxicity-weights")
    found = written(text_features(docs, weights), "toxicity-features")

    def with_features(rows: DataFrame) -> DataFrame:
        text_hash, text_size = _text_key(rows["text"])
        return rows.join(found, (text_hash == found["text_hash"]) & (text_size == found["text_size"]), "left")

    n_words = F.coalesce(found["n_words"], F.lit(1)).cast("double")
    mean, peak, loudness = (F.coalesce(found[x], F.lit(0.0)) for x in _FEATURES)
    features = [mean, mean * F.sqrt(n_words), peak, F.log(n_words), loudness]
    sample = F.broadcast(labelled_sample(labels, "toxic", max_calibration).where("fold = 1"))  # at most max_calibration rows
    unseen = with_features(docs.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("label_id")))
    rows = np.array(unseen.select(*features, F.col("label").cast("double")).toPandas(), float).reshape(-1, len(features) + 1)
    constant, *slopes = fit_logistic(rows[:, :-1], rows[:, -1], ridge=0.1).tolist()
    total = sum((slope * x for slope, x in zip(slopes, features, strict=True)), F.lit(constant))
    return with_features(docs).withColumn("score", 1 / (1 + F.exp(-total))).drop(*(found[x] for x in found.columns))
