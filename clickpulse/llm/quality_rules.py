"""Quality rules for documents: a table of thresholds, compiled into one projection.

Each rule bounds a measure of the text, such as the share of signs or of stop
words.  All measures are expressions on the text column, so a table of rules
becomes one condition that Spark evaluates beside the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.arrays import let

_SPACES = r"[\x20\x09-\x0D]+"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_NOT_SYMBOLS = "[^#*$%&|<>]+"
REPEAT_WINDOW = 3

# Very common words, by language.
STOP_WORDS = {
    "en": "a and are as at be by for from in is it of on or that the this to was with",
    "de": "auf das dem den der des die ein eine für ist mit nicht sich und von zu",
    "fr": "au dans de des du en est et la le les par pas pour que qui sur un une",
    "es": "como con de del el en es la las los no para por que se su un una y",
}


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie between ``least`` and ``most``."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")


BASE_RULES = (Rule("n_words", least=50), Rule("repeated_word_share", most=0.5))
RULES = (
    *BASE_RULES,
    Rule("mean_word_chars", least=2, most=20),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.02),
    Rule("repeated_line_share", most=0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words inside windows of three words that the text holds twice or more."""
    last = F.size(words) - REPEAT_WINDOW

    def covered(windows: Column) -> Column:
        same = lambda i, window: F.get(windows, i)["hash"].eqNullSafe(window["hash"])
        again = F.filter(windows, lambda w, i: same(i + 1, w) | (F.when(i > 0, same(i - 1, w)).otherwise(False)))
        places = F.transform(again, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))
        return F.size(F.array_distinct(F.flatten(places)))

    def repeated(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
        all_differ = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_differ, 0).otherwise(let(F.sort_array(placed), covered))

    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    return F.when(last > 0, let(hashes, repeated)).otherwise(0)


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with one struct column ``measures``; an input column of that name is replaced.

    A null text has no words.  Shares of a text without words or lines are 0.
    The share of stop words is null unless the column ``lang`` names a language
    whose stop words are known, as in ``en`` or ``en-GB``.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    lang = docs["lang"] if "lang" in docs.columns else F.lit(None).cast("string")
    known = F.lower(F.regexp_extract(lang, "^[A-Za-z]+", 0)).isin([*STOP_WORDS])
    stop_words = sorted(set(" ".join(STOP_WORDS.values()).split()))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(_NOT_SPACE)))
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            F.length(F.regexp_replace(text, _NOT_SYMBOLS, "")).alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))).alias("lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda word: word.isin(stop_words))).alias("n_stop_words"),
        )

    found = let(F.array_remove(F.split(text, _SPACES), ""), counts)
    ratio = lambda part, whole: F.coalesce(part / F.nullif(whole.cast("double"), F.lit(0.0)), F.lit(0.0))
    measures = let(found, lambda x: F.struct(
        *(x[name].cast("long").alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_repeat_words")),
        x["lines"]["again"].cast("long").alias("n_dup_lines"),
        ratio(x["word_chars"], x["n_words"]).alias("mean_word_chars"),
        ratio(x["n_symbols"], x["n_words"]).alias("symbols_per_word"),
        F.when(known, ratio(x["n_stop_words"], x["n_words"])).alias("stop_word_share"),
        ratio(x["lines"]["again"], x["lines"]["all"]).alias("repeated_line_share"),
        ratio(x["n_repeat_words"], x["n_words"]).alias("repeated_word_share"),
    ))
    return docs.withColumn("measures", measures)


def passes(measures: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The rules as one condition on a struct of measures.  A rule doesn't apply where its measure is null."""
    met = lambda rule: F.coalesce(measures[rule.measure].between(rule.least, rule.most), F.lit(True))
    return reduce(lambda done, rule: done & met(rule), rules, F.lit(True))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass all rules, unchanged."""
    rows = with_measures(docs.select(F.struct(*docs.columns).alias("row"), "text", *(c for c in docs.columns if c == "lang")))
    return rows.where(passes(F.col("measures"), rules)).select("row.*")
