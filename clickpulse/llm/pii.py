"""Personal data in texts: patterns propose, check digits confirm, words nearby decide.

Each kind has a pattern, a check of what it matched, and a score.  Words such as
"phone" or "token" shortly before or after a match raise its score; it counts
from ``MIN_SCORE``.  So numbers that could be anything are only reported where
their surroundings name them.

The patterns start only where a longer match can't begin earlier, and give
nothing back once matched, or a few signs at most.  That changes no result, and
keeps the time for long runs of letters or digits proportional to their length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.arrays import let, running_totals, total

MIN_SCORE = 0.5
CONTEXT_SCORE = 0.4
CONTEXT_CHARS = 40


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the digits' last one is the Luhn check digit of the others."""

    def value(place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int")
        return F.when(place % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return total(F.transform(F.sequence(F.lit(0), F.length(digits) - 1), value)) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an international account number's check digits are right."""
    turned = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))

    def add(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, sign: F.when(sign == "", rest).otherwise(add(rest, sign))) == 1


def _is_address(ip: Column) -> Column:
    return F.forall(F.split(ip, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255)


def _is_card(found: Column) -> Column:
    return let(_digits(found), lambda x: F.when(F.length(x).between(12, 19), passes_luhn(x)).otherwise(False))


def _is_phone(found: Column) -> Column:
    return F.length(_digits(found)).between(9, 15)


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    context: str
    #: A sign that every match has, if there is a rare one.
    sign: str = ""


#: Countries by the length of their international account numbers.
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD TG",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(
    rf"(?:{names.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, names in _ACCOUNT_LENGTHS.items()
)
# A number ends with a group of digits: before another number, at best one that starts with 0, or else as late as it can.
_PHONE_SIGN, _NEXT_PHONE = r"[\x20().-]{0,2}[0-9]", r"(?:[\x20().-]{0,2}[0-9]){8}"
_LOCAL_PHONE = (
    rf"[0-9(](?:(?:[\x20().-]?[0-9]){{8,14}}?(?![0-9])(?=\x20\(?0{_NEXT_PHONE})"
    rf"|(?:[\x20().-]?[0-9]){{8,14}}?(?![0-9])(?={_PHONE_SIGN}{_NEXT_PHONE})"
    r"|(?:[\x20().-]?[0-9]){8,14}(?![0-9]))"
)
_PHONE_WORDS = r"(?i)\b(?:phone|telephone|tel|mobile|cell|call|fax|telefon|handy|teléfono|téléphone)\b"
BASE_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True), 0.6, r"(?i)\b(?:e-?mail|contact|write to)\b", "@",
    ),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", _is_address, 0.5, r"(?i)\b(?:ip|address|host|server)\b", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, 0.5, r"(?i)\b(?:card|credit|visa|karte|carte|tarjeta)\b"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, 0.5, _PHONE_WORDS, "+"),
)
MORE_KINDS = (
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{_ACCOUNT})(?![A-Za-z0-9])",
         lambda x: passes_mod_97(F.translate(x, " ", "")), 0.6, r"(?i)\b(?:iban|account|konto|compte|cuenta)\b"),
    Kind("local_phone", rf"(?<![0-9+().-]){_LOCAL_PHONE}", _is_phone, 0.2, _PHONE_WORDS),
    Kind("secret", r"(?<![A-Za-z0-9])[0-9A-Fa-f]{32,64}+(?![A-Za-z0-9])",
         lambda _: F.lit(True), 0.2, r"(?i)\b(?:token|secret|password|passwd|api[_ -]?key|key)\b"),
)
KINDS = (*BASE_KINDS, *MORE_KINDS)


def _matches(text: Column, kind: Kind, use: Callable[[Column, Column], Column], none: Column) -> Column:
    """``use(found, parts)`` of the matches and the texts before, between and after them; or ``none``."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    parts = F.split(text, F.lit(kind.pattern), -1)
    seen = let(found, lambda x: F.when(F.size(x) > 0, let(parts, lambda between: use(x, between))).otherwise(none))
    return F.when(F.contains(text, F.lit(kind.sign)), seen).otherwise(none) if kind.sign else seen


def _near(found: Column, parts: Column, i: Column) -> Column:
    """What stands around match ``i``, up to three other matches on either side included."""
    chars, none = F.lit(CONTEXT_CHARS), F.lit("")
    before = [F.coalesce(F.concat(F.right(F.get(parts, i - k), chars), F.get(found, i - k)), none) for k in (3, 2, 1)]
    after = [F.coalesce(F.concat(F.get(found, i + k), F.left(F.get(parts, i + k + 1), chars)), none) for k in (1, 2, 3)]
    return F.concat(
        F.right(F.concat(*before, F.right(parts[i], chars)), chars), F.lit(" \n "), F.left(F.concat(F.left(parts[i + 1], chars), *after), chars)
    )


def _score(kind: Kind, found: Column, parts: Column, i: Column) -> Column:
    near = _near(found, parts, i)
    score = F.lit(kind.score) + F.when(F.rlike(near, F.lit(kind.context)), CONTEXT_SCORE).otherwise(0.0)
    return F.when(kind.check(found[i]), score).otherwise(0.0)


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    def spans(found: Column, parts: Column) -> Column:
        ends = running_totals(F.zip_with(found, F.slice(parts, 1, F.size(found)), lambda x, part: F.length(x) + F.length(part)))
        whole = let(ends, lambda end: F.transform(found, lambda x, i: F.struct(
            (end[i] - F.length(x)).cast("long").alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
            end[i].cast("long").alias("end"), _score(kind, found, parts, i).alias("score"),
        )))
        return F.filter(whole, lambda span: span["score"] >= MIN_SCORE)

    return _matches(text, kind, spans, F.array().cast("array<struct<start:long,rank:int,kind:string,end:long,score:double>>"))


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``docs`` with ``spans``: ``start``, ``rank``, ``kind``, ``end`` and ``score``, in that order.

    Positions are code points, end exclusive; ``rank`` is the kind's place in
    ``kinds``.  Matches of one kind don't overlap, those of different kinds can.
    An input column ``spans`` is replaced.  A null text has no spans.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.withColumn("spans", F.sort_array(F.concat(*(_spans(text, i, kind) for i, kind in enumerate(kinds)))))


def _without(text: Column, kind: Kind) -> Column:
    def replaced(found: Column, parts: Column) -> Column:
        name = F.lit(f"<{kind.name.upper()}>")
        kept = F.transform(found, lambda x, i: F.concat(
            parts[i], F.when(_score(kind, found, parts, i) >= MIN_SCORE, name).otherwise(x)
        ))
        return F.concat(F.array_join(kept, ""), F.element_at(parts, -1))

    return let(text, lambda x: _matches(x, kind, replaced, x))


def masked(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """The text with each piece of personal data replaced by its kind, as in ``<EMAIL>``.  Null stays null.

    Kinds are replaced one after another, so of overlapping matches the first kind's is replaced whole.
    """
    return reduce(_without, kinds, text)


def mask_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; other columns and all rows stay."""
    return docs.withColumn("text", masked(docs["text"], kinds))
