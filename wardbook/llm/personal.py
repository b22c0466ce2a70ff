"""Personal data in texts: patterns, checksum validators and context words.

A regular expression proposes spans of each kind. Validators confirm them: parts of an
ip address up to 255, the Luhn sum of a card, the mod-97 sum of a bank account, the
number of digits of a phone. Words shortly before a span that name its kind raise its
score. Kinds marked as certain are always reported; the others need ``MIN_SCORE``.

Everything is a column expression: no shuffle, and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEAR = 40
MIN_SCORE = 0.5
_SPAN = "array<struct<start:long,end:long,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """The digits, every second one from the right doubled, add up to a multiple of ten."""
    number = F.reverse(_digits(value))

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(number, at, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(at % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def _mod97(value: Column) -> Column:
    """The account number with its first four characters last, letters as 10 to 35, is 1 mod 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, at: Column) -> Column:
        code = F.ascii(F.substring(turned, at, F.lit(1)))
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _always(value: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    certain: bool = True


# A card's pattern takes the whole run of digits with single blanks or hyphens between
# them, if it has 14 to 19 digits.
KINDS = [
    Kind("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", _always, 0.9,
         "mail|contact|write|write to|@"),
    Kind("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         lambda v: v.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
                           r"(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"),
         0.6, r"\bip\b|address|host|server"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])", _luhn,
         0.7, "card|credit|visa|master|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda v: F.length(_digits(v)).between(10, 15), 0.7,
         r"phone|call|tel\b|mobile|fax|telefon"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
                 r"(?![A-Za-z0-9])", _mod97, 0.8, r"iban|account|konto|compte|cuenta", False),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda v: ~v.rlike("^(000|666|9)|-00-|-0000$"), 0.3,
         r"\bssn\b|social security|tax id|insurance number", False),
]


def _found(text: Column, pattern: str) -> Column:
    """Matches with their positions in code points, the end exclusive.

    The pieces between the matches give the positions.
    """
    pieces = F.split(text, pattern, -1)

    def add(done: Column, value: Column) -> Column:
        spans = done["spans"]
        start = done["at"] + F.length(F.get(pieces, F.size(spans))).cast("long")
        end = start + F.length(value)
        return F.struct(end.alias("at"), F.concat(spans, F.array(F.struct(
            start.alias("start"), end.alias("end"), value.alias("value")))).alias("spans"))

    nothing = F.array().cast(_SPAN)
    spans = F.aggregate(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        F.struct(F.lit(0).cast("long").alias("at"), nothing.alias("spans")),
                        add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(nothing)


def _kind_spans(text: Column, rank: int, kind: Kind) -> Column:
    """Confirmed and scored spans of one kind."""
    def scored(span: Column) -> Column:
        first = F.greatest(span["start"] - NEAR, F.lit(0))
        before = F.substring(text, (first + 1).cast("int"), (span["start"] - first).cast("int"))
        named = F.lower(before).rlike(kind.context)
        score = F.lit(kind.score) + F.when(named, (1 - kind.score) * 0.7).otherwise(0.0)
        return F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"),
                        F.lit(kind.name).alias("kind"), span["end"].alias("end"),
                        span["value"].alias("value"), score.alias("score"))

    valid = F.filter(_found(text, kind.pattern), lambda s: kind.valid(s["value"]))
    spans = F.transform(valid, scored)
    return spans if kind.certain else F.filter(spans, lambda s: s["score"] >= MIN_SCORE)


def personal_spans(text: Column) -> Column:
    """All confirmed spans of a text, by start and then in the order of ``KINDS``.

    An array of structs: ``start``, ``rank`` (place in KINDS), ``kind``, ``end``, ``value``
    and ``score`` from 0 to 1. A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(_kind_spans(text, i, k) for i, k in enumerate(KINDS))))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``spans`` (see ``personal_spans``), in place of one so named."""
    return docs.withColumn("spans", personal_spans(F.col("text")))
