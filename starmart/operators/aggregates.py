"""Grouped counts, sums and rates.

All of them are single ``groupBy().agg()`` calls, planned by Spark as a
partial aggregate before the shuffle and a final one after it, so a hot key
collapses to one row per task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import percent


def sum_by(
    df: DataFrame,
    keys: Sequence[Column | str],
    measure: str,
    name: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Sum of ``measure`` per group after an optional filter.

    Groups with no surviving row vanish; a group whose values are all NULL
    sums to NULL.
    """
    if where is not None:
        df = df.where(where)
    return df.groupBy(*keys).agg(F.sum(measure).alias(name or f"sum_{measure}"))


def matches(condition: Column) -> Column:
    """1 where ``condition`` is true, else 0 (a NULL condition does not match)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def count_if_by(
    df: DataFrame,
    keys: Sequence[Column | str],
    condition: Column,
    total: str = "total_transaction_count",
    matching: str = "inactive_count",
) -> DataFrame:
    """Total and matching rows per group in one pass."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(total),
        F.sum(matches(condition)).cast("long").alias(matching),
    )


def rate_by(
    df: DataFrame,
    keys: Sequence[Column | str],
    condition: Column,
    total: str = "total_transaction_count",
    matching: str = "inactive_count",
    rate: str = "inactive_count_percent",
) -> DataFrame:
    """:func:`count_if_by` plus the matching share in percent, exact and rounded half up."""
    counted = count_if_by(df, keys, condition, total, matching)
    return counted.withColumn(rate, percent(F.col(matching), F.col(total)))


def grouping_id_of(columns: Sequence[str], grouped: Sequence[str]) -> int:
    """Spark's ``grouping_id()`` for one grouping set over ``columns``.

    Bit ``n-1-i`` is set when column ``i`` is not grouped, so the first
    column is the highest bit.
    """
    n = len(columns)
    return sum(1 << (n - 1 - i) for i, c in enumerate(columns) if c not in grouped)
