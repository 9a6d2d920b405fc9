"""Scalar column expressions.

Everything here builds a ``Column`` from built-in Spark SQL functions, so it
runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first; month numbers are positions in this list.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# English weekday names, Monday first.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# A whole number without spaces, as text fields must spell an int column.
INT_LITERAL = r"^[+-]?[0-9]+$"
# A decimal number without spaces, optionally with an exponent.
DOUBLE_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_in(column: Column | str, values: Iterable) -> Column:
    """1 when the value is one of ``values``, else 0; NULL gives 0."""
    return F.when(_col(column).isin(list(values)), F.lit(1)).otherwise(F.lit(0))


def month_number(month: Column | str) -> Column:
    """1-12 for an English month name in any letter case, else NULL."""
    names = F.array(*[F.lit(m.lower()) for m in MONTH_NAMES])
    pos = F.array_position(names, F.lower(_col(month)))
    return F.when(pos > 0, pos.cast("int"))


def month_name(number: Column | str) -> Column:
    """Capitalised English month name for 1-12, else NULL."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    n = _col(number)
    return F.when(n.between(1, 12), F.get(names, n - 1))


def timestamp_from_parts(
    year: Column | str, month: Column | str, day: Column | str, hour: Column | str
) -> Column:
    """Zoneless timestamp of an hour from its parts, the month as an English name.

    NULL when a part is NULL, the month is no month name, or the date or hour
    does not exist (30 February, hour 24).  Built as ``TIMESTAMP_NTZ`` so no
    daylight-saving shift can move it.
    """
    return F.try_make_timestamp_ntz(
        _col(year), month_number(month), _col(day), _col(hour), F.lit(0), F.lit(0)
    )


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Calendar date from year, English month name and day; NULL when invalid."""
    ts = F.try_make_timestamp_ntz(
        _col(year), month_number(month), _col(day), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.to_date(ts)


def parse_timestamp(column: Column | str) -> Column:
    """Read load-time text in ISO-8601 or space-separated form without a pattern.

    A trailing zone designator is accepted and dropped; unreadable text is NULL.
    """
    return _col(column).try_cast("timestamp_ntz")


def token_at(column: Column | str, sep: str, index: int) -> Column:
    """0-based element of the text split on the literal ``sep``; NULL if absent."""
    parts = F.split(_col(column), re.escape(sep), -1)
    return F.get(parts, F.lit(index))


def is_int_literal(text: Column | str) -> Column:
    """True when the text is a whole number without spaces that fits a 32-bit int."""
    t = _col(text)
    return t.rlike(INT_LITERAL) & t.try_cast("int").isNotNull()


def is_double_literal(text: Column | str) -> Column:
    """True when the text is a plain decimal number without spaces."""
    return _col(text).rlike(DOUBLE_LITERAL)


def strict_int(text: Column | str) -> Column:
    """Text to int, NULL unless it is a valid literal without spaces ('75.000' is not)."""
    t = _col(text)
    return F.when(t.rlike(INT_LITERAL), t.try_cast("int"))


def strict_double(text: Column | str) -> Column:
    """Text to double, NULL unless it is a valid decimal literal without spaces."""
    t = _col(text)
    return F.when(t.rlike(DOUBLE_LITERAL), t.try_cast("double"))


def replace_if_contains(probe: Column | str, needle: str, new: Column, old: Column | str) -> Column:
    """``new`` where ``probe`` holds ``needle``, else ``old`` (also for a NULL probe)."""
    return F.when(_col(probe).contains(needle), new).otherwise(_col(old))


def _exact_div(a: Column, b: Column) -> Column:
    """Floor of a / b for non-negative longs, exactly (no floating point)."""
    multiple = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (multiple / b.cast("decimal(38,0)")).cast("long")


def hundredths_percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole in exact integer arithmetic, rounded half up, in hundredths."""
    p = _col(part).cast("long")
    w = _col(whole).cast("long")
    return F.when(w > 0, _exact_div(p * 20000 + w, w * 2))


def percent(part: Column | str, whole: Column | str) -> Column:
    """Exact percentage rounded half up to two decimals, as a double (23 of 160 is 14.38)."""
    return (hundredths_percent(part, whole) / F.lit(100.0)).cast("double")
