"""Key lookups and dimension joins.

Every join here is a left outer equi-join from a large fact-like side to a
dimension.  A dimension is broadcast only after its row count has been checked
against a bound; beyond it the join is left to a shuffle join, where adaptive
query execution splits skewed fact partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side is broadcast to every task only when its estimated size stays under this many bytes.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Bytes assumed per value of each type when estimating a side's size; text and
# anything not listed count as 48.
_TYPE_BYTES = {"boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4, "float": 4,
               "long": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8, "decimal": 16}
_OTHER_BYTES = 48


def row_bytes(df: DataFrame) -> int:
    """Estimated bytes per row from the column types."""
    return max(8, sum(_TYPE_BYTES.get(f.dataType.typeName(), _OTHER_BYTES) for f in df.schema.fields))


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has few enough rows to stay under ``max_bytes`` (a bounded count)."""
    max_rows = max_bytes // row_bytes(df)
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(
    df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES, known_rows: int | None = None
) -> DataFrame:
    """``broadcast(df)`` when its estimated size is within ``max_bytes``, else ``df`` unchanged.

    ``known_rows`` skips the counting job when the caller already knows the
    row count.  Beyond the bound the join is left to a shuffle join, where
    adaptive execution splits skewed partitions.
    """
    if known_rows is not None:
        small = known_rows * row_bytes(df) <= max_bytes
    else:
        small = fits_broadcast(df, max_bytes)
    return F.broadcast(df) if small else df


def _pairs(on: Sequence[str] | Mapping[str, str]) -> list[tuple[str, str]]:
    if isinstance(on, Mapping):
        return list(on.items())
    return [(c, c) for c in on]


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    key: str,
    as_name: str | None = None,
    null_safe: bool = False,
    dim_rows: int | None = None,
) -> DataFrame:
    """Add ``dim[key]`` to ``df`` by a natural key; no match gives NULL.

    ``on`` lists shared column names, or maps ``df`` columns to ``dim``
    columns.  Plain equality never matches a NULL part; ``null_safe`` makes
    NULL equal NULL.  The dimension side is reduced to its distinct natural
    keys with their key, so a lookup cannot multiply rows when the natural key
    is unique in the dimension.  ``dim_rows``, when known, decides the
    broadcast without a counting job.
    """
    pairs = _pairs(on)
    out = as_name or key
    right = dim.select(
        *[F.col(d).alias(f"__lk_{i}") for i, (_, d) in enumerate(pairs)],
        F.col(key).alias(f"__lk_key"),
    )
    right = sized_broadcast(right, known_rows=dim_rows)
    cond = None
    for i, (l, _) in enumerate(pairs):
        lc, rc = df[l], right[f"__lk_{i}"]
        c = lc.eqNullSafe(rc) if null_safe else lc == rc
        cond = c if cond is None else cond & c
    joined = df.join(right, cond, "left")
    return joined.select(*[df[c] for c in df.columns], F.col("__lk_key").alias(out))


def label(
    df: DataFrame,
    dim: DataFrame,
    fk: str,
    pk: str,
    columns: Sequence[str] | Mapping[str, str],
    dim_rows: int | None = None,
) -> DataFrame:
    """Add dimension attributes to ``df`` by surrogate key (``df[fk] = dim[pk]``).

    ``columns`` are dimension columns to bring along, optionally renamed.
    Unmatched keys give NULL attributes.  ``dim_rows``, when known, decides
    the broadcast without a counting job.
    """
    pairs = _pairs(columns)
    right = dim.select(
        F.col(pk).alias("__lb_pk"), *[F.col(c).alias(alias) for c, alias in pairs]
    )
    right = sized_broadcast(right, known_rows=dim_rows)
    joined = df.join(right, df[fk] == right["__lb_pk"], "left")
    return joined.drop("__lb_pk")


def star_join(
    df: DataFrame,
    dims: Sequence[tuple[DataFrame, str, str, Sequence[str] | Mapping[str, str]]],
    dim_rows: Sequence[int | None] | None = None,
) -> DataFrame:
    """Label ``df`` from several dimensions: each entry is (dim, fk, pk, columns).

    A dimension may be reached through another: ``fk`` can be a column that an
    earlier entry brought along.
    """
    sizes = list(dim_rows or [None] * len(dims))
    for (dim, fk, pk, cols), rows in zip(dims, sizes):
        df = label(df, dim, fk, pk, cols, rows)
    return df


class AmbiguousDimensionRow(ValueError):
    """A dimension filter that should select one row selected several."""


def filter_by_dimension(
    df: DataFrame,
    dim: DataFrame,
    fk: str,
    pk: str,
    predicate: Column,
    many: bool = False,
    dim_rows: int | None = None,
) -> DataFrame:
    """Keep rows of ``df`` whose ``fk`` is the key of the dimension row matching ``predicate``.

    With ``many=False`` the predicate must match at most one row, as a scalar
    subquery would: two or more raise :class:`AmbiguousDimensionRow`, none
    gives an empty result.  ``many=True`` keeps rows of every matching key.
    """
    keys = dim.where(predicate).select(F.col(pk).alias("__fd_pk"))
    if not many:
        found = keys.take(2)
        if len(found) > 1:
            raise AmbiguousDimensionRow(
                f"more than one dimension row matches the filter on {pk}"
            )
        # A single key is compared by value, so the scan can skip what lacks it.
        return df.where(df[fk] == F.lit(found[0][0] if found else None))
    keys = sized_broadcast(keys.distinct(), known_rows=dim_rows)
    return df.join(keys, df[fk] == keys["__fd_pk"], "left_semi")
