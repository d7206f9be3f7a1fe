"""Tokenising messages the way the word-count job does.

A message is split at every single U+0020 space.  Leading or doubled spaces
give empty tokens, which are counted; trailing spaces give none.  The empty
message gives one empty token and a message of spaces gives none.  Tabs,
newlines, punctuation, case and Unicode form stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(text: Column) -> Column:
    """Array of tokens of a message; empty when the message yields none."""
    trimmed = F.rtrim(text, F.lit(" "))
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def decode_utf8(body: Column) -> Column:
    """Message bytes as text, each invalid UTF-8 byte becoming U+FFFD; null stays null."""
    return F.make_valid_utf8(body.cast("string"))
