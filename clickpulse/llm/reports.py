"""Training-data jobs over a folder of tables: most return one row for each document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import bpe, token_files
from clickpulse.llm.decontamination import contaminated, find_benchmark_text
from clickpulse.llm.lexical_search import rank_documents
from clickpulse.llm.licenses import find_licenses
from clickpulse.llm.logistic import fold
from clickpulse.llm.pii import BASE_KINDS, find_personal_data
from clickpulse.llm.quality_classifier import score_quality
from clickpulse.llm.quality_rules import BASE_RULES, passes, with_measures
from clickpulse.llm.sentence_pieces import encode_pieces, model_file
from clickpulse.llm.sharding import balanced_shards
from clickpulse.llm.simhash import near_duplicates
from clickpulse.llm.toxicity import score_toxicity
from clickpulse.sources.tables import read_table
from clickpulse.sources.workspace import checkpoint_root, fresh_dir

SHARDS = 16
END_ID = 1


def _documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    checkpoint_root(spark)
    return read_table(spark, tables_dir, "documents").select(*columns)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    docs = _documents(spark, tables_dir, "doc_id", "text")
    return bpe.encode_documents(docs, bpe.vocabulary_file(), decode=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def _scored(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled ones."""
    docs = _documents(spark, tables_dir, "doc_id", "text")
    return _scored(score_toxicity(docs, read_table(spark, tables_dir, "labels")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from the labelled ones."""
    docs = _documents(spark, tables_dir, "doc_id", "text", "lang", "source", "n_chars")
    return _scored(score_quality(docs, read_table(spark, tables_dir, "labels")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A place for every document in one of 16 shards of nearly equal bytes, contiguous by id."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, tables_dir, "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return balanced_shards(rows, "size", ["doc_id", "text_crc32"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that each document names, and where the first and last phrase stand."""
    base = F.filter("licenses", lambda x: x["phrase"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")
    starts = F.transform(base, lambda x: x["start"])
    return find_licenses(_documents(spark, tables_dir, "doc_id", "text")).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["score"])), F.lit(0.0)).alias("score"),
    )


def quality_rule_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures behind the quality rules for each document, and whether it passes them."""
    measures = F.col("measures")
    return with_measures(_documents(spark, tables_dir, "doc_id", "text", "lang")).select(
        "doc_id",
        *(f"measures.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (~passes(measures, BASE_RULES)).alias("base_failed"),
        passes(measures).alias("kept"),
    )


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_benchmark_text(_documents(spark, tables_dir, "doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in the packed token files, as read back from them."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, tables_dir, "doc_id", "text"), path, bpe.vocabulary_file(), END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, by kind."""
    base = F.filter("spans", lambda x: x["rank"] < len(BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    return find_personal_data(_documents(spark, tables_dir, "doc_id", "text")).select(
        "doc_id",
        *(count(kind.name).alias(f"n_{kind.name}") for kind in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id that links of near-equal fingerprints lead to."""
    return near_duplicates(_documents(spark, tables_dir, "doc_id", "text")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item's words best."""
    return rank_documents(_documents(spark, tables_dir, "doc_id", "text"), read_table(spark, tables_dir, "benchmark"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and digests of every document's sentence pieces and of the text they decode to."""
    pieces = encode_pieces(_documents(spark, tables_dir, "doc_id", "text"), model_file())
    return pieces.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
