"""Merging new batches into loaded dimensions and facts without renumbering.

Existing rows and keys never change.  New natural keys are found with a
NULL-safe anti join against the loaded table and numbered after its largest
key, so merging the same batch twice adds nothing the second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import number_rows
from starmart.session import cut_lineage


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], prefix: str) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[f"{prefix}{c}"])
        cond = e if cond is None else cond & e
    return cond


def max_key(df: DataFrame, key: str) -> int:
    """Largest key of a loaded table, 0 when it is empty (a single scalar)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value or 0)


def unseen_rows(
    existing: DataFrame, candidates: DataFrame, key: str, natural: Sequence[str], arrived: str | None = None
) -> DataFrame:
    """One new row per natural key that ``existing`` lacks, keyed after its largest key.

    ``candidates`` holds natural-key tuples in ``existing``'s column names.
    A tuple is unseen when no existing row equals it on ``natural``, NULL
    equal to NULL.  Keys follow the natural columns, NULLs first.  ``arrived``
    names a candidate column to order by before them: each new row keeps its
    earliest value, so batches merged together get the keys that they would
    have got one after the other.
    """
    seen = existing.select(*[F.col(c).alias(f"__seen_{c}") for c in natural])
    if arrived:
        distinct = candidates.groupBy(*natural).agg(F.min(arrived).alias(arrived))
    else:
        distinct = candidates.select(*natural).distinct()
    fresh = distinct.join(seen, _null_safe(distinct, seen, natural, "__seen_"), "left_anti")
    # New keys are few next to the data: pin them and count them, then number in one window.
    fresh = cut_lineage(fresh)
    order = [*([arrived] if arrived else []), *natural]
    keyed = number_rows(fresh, key, order, start=max_key(existing, key) + 1, known_rows=fresh.count()).df
    columns = [
        F.col(c) if c == key or c in natural else F.lit(None).cast(existing.schema[c].dataType).alias(c)
        for c in existing.columns
    ]
    return keyed.select(*columns, *([arrived] if arrived else []))


def merge_dimension(
    existing: DataFrame, candidates: DataFrame, key: str, natural: Sequence[str]
) -> DataFrame:
    """Loaded rows unchanged plus one new row per unseen natural key (:func:`unseen_rows`)."""
    return existing.unionByName(unseen_rows(existing, candidates, key, natural))


def smallest_key(dim: DataFrame, key: str, natural: Sequence[str]) -> DataFrame:
    """One row per natural key with its smallest surrogate key (for tables with repeated keys)."""
    return dim.groupBy(*natural).agg(F.min(key).alias(key))
