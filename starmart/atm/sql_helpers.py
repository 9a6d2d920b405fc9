"""Expression builders for the reference SQL (DuckDB dialect) kept beside each query."""

from __future__ import annotations

from starmart.functions.columns import MONTH_NAMES

_LOWER_MONTHS = "[" + ", ".join(f"'{m.lower()}'" for m in MONTH_NAMES) + "]"
_MONTHS = "[" + ", ".join(f"'{m}'" for m in MONTH_NAMES) + "]"


def month_number(month: str = "month") -> str:
    """1-12 for an English month name in any case, else NULL."""
    return f"list_position({_LOWER_MONTHS}, lower({month}))"


def month_name(number: str) -> str:
    return f"CASE WHEN {number} BETWEEN 1 AND 12 THEN {_MONTHS}[{number}] END"


def valid_date(year: str = "year", month: str = "month", day: str = "day") -> str:
    """Calendar date from the parts, NULL when a part is NULL or the date does not exist."""
    return f"TRY_CAST(printf('%04d-%02d-%02d', {year}, {month_number(month)}, {day}) AS DATE)"


def hour_ts(year: str = "year", month: str = "month", day: str = "day", hour: str = "hour") -> str:
    """Zoneless timestamp of the hour, NULL when invalid."""
    return (
        f"CASE WHEN {hour} BETWEEN 0 AND 23 THEN "
        f"CAST({valid_date(year, month, day)} + {hour} * INTERVAL 1 HOUR AS TIMESTAMP) END"
    )


def typed_token(index: int, kind: str) -> str:
    """The token of a shifted ``message_text`` at a 0-based position as int, double or string, NULL if invalid."""
    token = f"string_split(message_text, '|')[{index + 1}]"
    if kind == "int":
        return f"CASE WHEN regexp_full_match({token}, '[+-]?[0-9]+') THEN TRY_CAST({token} AS INTEGER) END"
    if kind == "double":
        number = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
        return f"CASE WHEN regexp_full_match({token}, '{number}') THEN TRY_CAST({token} AS DOUBLE) END"
    return f"NULLIF({token}, '')"


def pct(part: str, whole: str) -> str:
    """Exact percentage rounded half up to two decimals, in integer arithmetic."""
    return f"CAST((20000 * {part} + {whole}) // (2 * {whole}) AS DOUBLE) / 100"


INACTIVE_COUNTS = (
    "COUNT(*) AS total_transaction_count, "
    "CAST(COUNT(*) FILTER (WHERE atm_status = 'Inactive') AS BIGINT) AS inactive_count"
)
