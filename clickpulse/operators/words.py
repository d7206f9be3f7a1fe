"""Word tokens and word counts over messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.words import tokens


def word_tokens(messages: DataFrame, text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token with its 0-based position in the message."""
    return messages.select(
        *[F.col(c) for c in keep], F.posexplode(tokens(F.col(text))).alias("position", "word")
    ).withColumn("position", F.col("position").cast("int"))


def word_counts(messages: DataFrame, text: str = "text", keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each distinct token (byte-for-byte) per optional extra key."""
    words = messages.select(*[F.col(c) for c in keys], F.explode(tokens(F.col(text))).alias("word"))
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def text_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each newline-separated piece of a text as one message; empty pieces kept, null text none."""
    return docs.where(F.col(text).isNotNull()).select(F.explode(F.split(F.col(text), "\n", -1)).alias("text"))
