"""Column expressions that read the text measures of a session.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and behave the same whatever the session's ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain whole number: optional minus sign and decimal digits, nothing else.
WHOLE_NUMBER = r"\A-?[0-9]+\z"
# A decimal number as text, with an optional exponent.
DECIMAL_NUMBER = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_whole(text: Column | str) -> Column:
    """True when the text is a plain whole number, NULL when the text is NULL."""
    return _col(text).rlike(WHOLE_NUMBER)


def whole_int(text: Column | str, width: str = "int") -> Column:
    """Read text as a 32-bit (``width='int'``) or 64-bit (``'bigint'``) integer.

    NULL when the text is absent, is not a plain whole number (``'12.0'``,
    ``' 5'``, ``'1e3'``) or does not fit the width. This is how the scorecard
    reads revenue: with ``'int'``, purchases above 2,147,483,647 drop out of the
    totals; ``'bigint'`` gives the true totals.
    """
    c = _col(text)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast(width))


def text_as_double(text: Column | str) -> Column:
    """Read numeric text as a double, NULL when it is not a number."""
    return F.when(_col(text).rlike(DECIMAL_NUMBER), _col(text).try_cast("double"))


def year_of(date: Column | str = "date") -> Column:
    """Year of a ``yyyyMMdd`` integer date: the first four characters of its text.

    No calendar check is made; a NULL date gives a NULL year.
    """
    return F.substring(_col(date).cast("string"), 1, 4).try_cast("int")


def one_spelling(visitor: Column | str) -> Column:
    """A visitor id without leading zeros where it has digits only; other ids as they are."""
    digits = F.regexp_replace(_col(visitor), r"\A0+(?=[0-9])", "")
    return F.when(_col(visitor).rlike(r"\A[0-9]+\z"), digits).otherwise(_col(visitor))


def calendar_day(date: Column | str = "date") -> Column:
    """A ``yyyyMMdd`` integer as a date; NULL when it is no day of the calendar."""
    text = _col(date).cast("string")
    return F.when(F.length(text) == 8, F.try_to_date(text, "yyyyMMdd"))


def rounded_ratio(numerator: Column | str, denominator: Column | str, factor: float = 1) -> Column:
    """``numerator / denominator * factor`` rounded half up to two decimals.

    Spark rounds the shortest decimal form of the double, so 23/40 gives 0.58.
    A NULL numerator or a zero denominator gives NULL.
    """
    quotient = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    if factor != 1:
        quotient = quotient * F.lit(float(factor))
    return F.round(quotient, 2)
