"""Sorting, top-k and ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc(c: str) -> Column:
    """Ascending with NULLs last, the order every report uses for ties."""
    return F.col(c).asc_nulls_last()


def desc(c: str) -> Column:
    """Descending with NULLs last."""
    return F.col(c).desc_nulls_last()


def sort_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Global sort; names sort ascending with NULLs last."""
    return df.orderBy(*[asc(c) if isinstance(c, str) else c for c in order_by])


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int = 10) -> DataFrame:
    """First ``k`` rows of an ordering; ties beyond ``k`` are cut.

    ``orderBy`` directly followed by ``limit`` plans as a per-task top-k and a
    merge of ``k`` rows per task, never a full sort.
    """
    return sort_rows(df, order_by).limit(k)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


def top_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    n: int = 1,
) -> DataFrame:
    """Rows ranked within ``n`` places of the leader of their group, ties included.

    Spark pushes a rank filter below the window as a per-task group limit, so
    each task keeps only the leaders before the shuffle.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("__rank", F.rank().over(w)).where(F.col("__rank") <= n).drop("__rank")


def top_k_enriched(
    aggregated: DataFrame,
    order_by: Sequence[Column | str],
    k: int,
    enrich,
    final_order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Keep the top ``k`` aggregated groups, and only then join their labels.

    ``enrich`` maps the ``k``-row frame to its labelled form; joining after the
    limit means the dimension joins touch ``k`` rows instead of every group.
    """
    kept = top_k(aggregated, order_by, k)
    labelled = enrich(kept)
    return sort_rows(labelled, final_order or order_by)
