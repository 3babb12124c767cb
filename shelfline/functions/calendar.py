"""Date-text cleansing: local-era dates, calendar checks and zodiac signs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.columns import col

# The local era counts years from 1912, so era year Y is Gregorian Y + 1911.
ERA_OFFSET = 1911

ERA_SEPARATED = r"^(\d{1,3})([/.\-])(\d{1,2})\2(\d{1,2})$"
ERA_COMPACT = r"^(\d{2,3})(\d{4})$"
GREGORIAN_SEPARATED = r"^(\d{4})([/.\-])(\d{1,2})\2(\d{1,2})$"
GREGORIAN_COMPACT = r"^(\d{4})(\d{2})(\d{2})$"


def era_to_gregorian(text: str | Column) -> Column:
    """Era date text to Gregorian text, or NULL when it is not an era date.

    ``Y/M/D``, ``Y.M.D`` and ``Y-M-D`` (Y of 1 to 3 digits) keep their
    separator and the month and day as written; a 6 or 7 digit string keeps
    its last four digits as MMDD. No calendar check happens here.
    """
    t = F.trim(col(text))
    sep_year = F.regexp_extract(t, ERA_SEPARATED, 1).cast("int") + ERA_OFFSET
    separated = F.concat(
        sep_year.cast("string"),
        F.regexp_extract(t, ERA_SEPARATED, 2),
        F.regexp_extract(t, ERA_SEPARATED, 3),
        F.regexp_extract(t, ERA_SEPARATED, 2),
        F.regexp_extract(t, ERA_SEPARATED, 4),
    )
    compact = F.concat(
        (F.regexp_extract(t, ERA_COMPACT, 1).cast("int") + ERA_OFFSET).cast("string"),
        F.regexp_extract(t, ERA_COMPACT, 2),
    )
    return F.when(t.rlike(ERA_SEPARATED), separated).when(t.rlike(ERA_COMPACT), compact)


def calendar_date(text: str | Column) -> Column:
    """Parse Gregorian text (separated or ``yyyyMMdd``); NULL when not real."""
    t = col(text)
    sep = t.rlike(GREGORIAN_SEPARATED)
    y = F.when(sep, F.regexp_extract(t, GREGORIAN_SEPARATED, 1)).otherwise(
        F.regexp_extract(t, GREGORIAN_COMPACT, 1)).cast("int")
    m = F.when(sep, F.regexp_extract(t, GREGORIAN_SEPARATED, 3)).otherwise(
        F.regexp_extract(t, GREGORIAN_COMPACT, 2)).cast("int")
    d = F.when(sep, F.regexp_extract(t, GREGORIAN_SEPARATED, 4)).otherwise(
        F.regexp_extract(t, GREGORIAN_COMPACT, 3)).cast("int")
    shaped = sep | t.rlike(GREGORIAN_COMPACT)
    month_ok = shaped & m.between(1, 12) & (y >= 1)
    first = F.when(month_ok, F.make_date(y, m, F.lit(1)))
    real = month_ok & (d >= 1) & (d <= F.dayofmonth(F.last_day(first)))
    return F.when(real, F.make_date(y, m, d))


# Zodiac signs: the day of each month on which its sign begins, January to
# December, and the sign that begins then. Earlier days of a month carry the
# previous month's sign.
SIGN_CHANGES = [
    (1, 20, "Aquarius"),
    (2, 19, "Pisces"),
    (3, 21, "Aries"),
    (4, 20, "Taurus"),
    (5, 21, "Gemini"),
    (6, 21, "Cancer"),
    (7, 23, "Leo"),
    (8, 23, "Virgo"),
    (9, 23, "Libra"),
    (10, 23, "Scorpio"),
    (11, 22, "Sagittarius"),
    (12, 22, "Capricorn"),
]


def zodiac_sign(date: str | Column) -> Column:
    """Sign of a date; the empty string for NULL."""
    d = col(date)
    md = F.month(d) * 100 + F.dayofmonth(d)
    expr = F.when(d.isNull(), F.lit(""))
    previous = SIGN_CHANGES[-1][2]
    for month, day, sign in SIGN_CHANGES:
        expr = expr.when(md < month * 100 + day, F.lit(previous))
        previous = sign
    return expr.otherwise(F.lit(SIGN_CHANGES[-1][2]))
