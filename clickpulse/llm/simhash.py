"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it set.  Documents whose fingerprints differ in at most
``max_bits`` bits are linked, and linked documents form components.

Two fingerprints that differ in at most three bits differ in at most one bit
of their upper or of their lower half.  So each half is a table key: a
fingerprint looks up its own half and every half one bit away from it, and the
whole distance of what it finds is verified.  Only different fingerprints take
part, so a group of equal texts counts as one row here, whatever its size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.llm.tokens import spaced_words

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
_HALF_BITS = 32


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` words joined by spaces; of all words if there are fewer."""
    if not words:
        return np.empty(0, np.uint64)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= size:
        return np.array([digest(joined, HASH_SEED)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    return np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1:].tolist(), strict=True)), np.uint64, len(starts)
    )


def fingerprint_of(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words."""
    hashes = shingle_hashes(spaced_words(text), size)
    bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        rows = hashes[part : part + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Long column of fingerprints.  Null counts as a text without words."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(x, size) for x in texts], dtype="int64")

    return of_texts.asNondeterministic()(text)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (``a``, ``b``) of different values of column ``print`` at most ``max_bits`` bits apart.

    ``prints`` must hold each value once.  ``max_bits`` can be 1 to 3; a pair may come twice.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")
    low = F.col("print").bitwiseAND(F.lit((1 << _HALF_BITS) - 1))
    halves = F.array(
        F.struct(F.lit(0).alias("half"), F.shiftrightunsigned("print", _HALF_BITS).alias("value")),
        F.struct(F.lit(1).alias("half"), low.alias("value")),
    )
    table = prints.select("print", F.explode(halves).alias("key")).select("print", "key.*")
    # Of two halves one bit apart, the one with the bit clear finds the other.
    flips = F.transform(
        F.filter(
            F.array(*(F.lit(1 << bit) for bit in range(_HALF_BITS))),
            lambda bit: F.col("value").bitwiseAND(bit) == 0,
        ),
        lambda bit: F.col("value").bitwiseOR(bit),
    )
    lookups = table.select(
        F.col("print").alias("a"), "half", "value", F.explode(F.concat(F.array("value"), flips)).alias("key")
    )
    found = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    once = (F.col("key") != F.col("value")) | (F.col("a") < F.col("b"))
    entries = table.select(F.col("print").alias("b"), F.col("half").alias("b_half"), F.col("value").alias("b_key"))
    return lookups.join(
        entries, (F.col("half") == F.col("b_half")) & (F.col("key") == F.col("b_key")) & once & found
    ).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each row of ``docs`` without its text, with its fingerprint and component.

    Adds ``fingerprint`` (long), ``component`` (a fingerprint that stands for
    the component) and ``component_id`` (the smallest ``doc_id`` in it, null if
    it has none); input columns of those names are replaced.  Texts without
    words, null included, share fingerprint 0.
    """
    added = ("fingerprint", "component", "component_id")
    others = [docs[c] for c in docs.columns if c.lower() not in ("text", *added)]
    marked = docs.select(*others, fingerprint(docs["text"], shingle_words).alias("fingerprint")).checkpoint()
    prints = marked.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(prints.select("print"), max_bits))
    named = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.select("print", "component").join(smallest, "component")
    return marked.join(groups, marked["fingerprint"] == groups["print"]).select(
        *(marked[c] for c in marked.columns), groups["component"], groups["component_id"]
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` that stay when each component keeps one document.

    The document with the smallest ``doc_id`` stays; of several with that id,
    the one whose text has the smallest hash, and of equal rows one.
    """
    text_hash = F.xxhash64("text")
    keyed = docs.select("doc_id", "text", text_hash.alias("text_hash"))
    first = (
        near_duplicates(keyed, shingle_words, max_bits)
        .groupBy("component")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"))
        .select(F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash"))
    )
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), text_hash.alias("hash"))
    kept = rows.join(first, F.col("id").eqNullSafe(F.col("first_id")) & (F.col("hash") == F.col("first_hash")), "left_semi")
    equal_rows = Window.partitionBy("id", "hash").orderBy("hash")
    return kept.withColumn("copy", F.row_number().over(equal_rows)).where("copy = 1").select("row.*")
