"""Column expressions shared by the jobs.

All helpers return native Spark ``Column`` expressions, so they compile into
whole-stage generated code and never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable member phone: exactly ten characters with no slash and no ASCII
# letter. Digits are not required; surrounding spaces count as characters.
PHONE_LENGTH = 10
PHONE_BAD_CHARS = r"[/A-Za-z]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_phone(c: str | Column) -> Column:
    """True when the phone is ten characters with no slash or letter."""
    c = col(c)
    return (F.length(c) == PHONE_LENGTH) & ~c.rlike(PHONE_BAD_CHARS)


def phone_reason(c: str | Column) -> Column:
    """NULL for a usable phone, otherwise why it was rejected."""
    c = col(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.length(c) != PHONE_LENGTH, F.lit("length"))
        .when(c.rlike(PHONE_BAD_CHARS), F.lit("characters"))
    )


def month_gap(target: str | Column, version: str | Column) -> Column:
    """Calendar-month distance plus one: the version month itself is gap 1."""
    t, v = col(target), col(version)
    return (
        (F.year(t) - F.year(v)) * 12 + F.month(t) - F.month(v) + 1
    ).cast("int")


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def starts_with_any(c: str | Column, prefixes: list[str]) -> Column:
    c = col(c)
    return reduce(lambda a, b: a | b, [c.startswith(p) for p in prefixes])


def to_double(c: str | Column) -> Column:
    return col(c).cast("double")


# Pack-size tokens in product names and the unit count each stands for; the
# Arabic and Chinese numeral spellings are equivalent.
PACK_TOKENS: list[tuple[list[str], int]] = [
    (["2入", "二入"], 2),
    (["3入", "三入"], 3),
    (["4入", "四入"], 4),
    (["5入", "五入"], 5),
]


def pack_factor(name: str | Column, tokens=PACK_TOKENS) -> Column:
    """Product of the factors of every pack token contained in ``name``.

    Matching is by substring, so several tokens multiply; a NULL name gives 1.
    """
    name = col(name)
    factors = [
        F.when(
            reduce(lambda a, b: a | b, [name.contains(t) for t in spellings]),
            F.lit(factor),
        ).otherwise(F.lit(1))
        for spellings, factor in tokens
    ]
    product = reduce(lambda a, b: a * b, factors)
    return F.when(name.isNull(), F.lit(1)).otherwise(product)


# Whitespace removed at either end of cleaned text: Unicode white space and
# separators, plus the ASCII information separators Python also strips.
UNICODE_EDGE_SPACE = r"(?U)^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$"
BLANK_TEXT = r"(?U)^[\s\p{Z}\x{1C}-\x{1F}\x{85}]*$"


def strip_unicode(c: str | Column) -> Column:
    return F.regexp_replace(col(c), UNICODE_EDGE_SPACE, "")


def is_blank(c: str | Column) -> Column:
    c = col(c)
    return c.isNull() | c.rlike(BLANK_TEXT)


def remove_symbols(c: str | Column) -> Column:
    """Drop every character of Unicode category So (emoji, stars, arrows)."""
    return F.regexp_replace(col(c), r"\p{So}", "")
