"""Dense surrogate keys computed in parallel.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the key order and sorted within
partitions, the result is checkpointed so that partition contents are fixed,
and each row's key is its partition's offset plus its position in the
partition.  Offsets come from a per-partition row count: a table with one row
per partition, so nothing proportional to the data reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import sized_broadcast
from starmart.session import cut_lineage


# Up to this many partition offsets are inlined into the key expression.
_INLINE_OFFSETS = 512

# Target rows per partition when the row count is known in advance.
ROWS_PER_PARTITION = 2_000_000

# Smallest part worth its own task when numbering in buckets.
MIN_ROWS_PER_PART = 10_000


@dataclass
class Keyed:
    """A keyed table and its exact row count (known from the numbering pass)."""

    df: DataFrame
    rows: int


def _order(cols: Sequence[Column | str]) -> list[Column]:
    """Ascending, NULLs first, for names; explicit sort orders are kept."""
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def number_rows(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    key_type: str = "int",
    start: int = 1,
    num_partitions: int | None = None,
    known_rows: int | None = None,
) -> Keyed:
    """Prepend a gap-free key ``start .. start+N-1`` in the order ``order_by``.

    Rows equal on every ``order_by`` column get consecutive keys in an
    arbitrary but fixed order.  ``start`` lets new rows be numbered after the
    keys of an existing table.  When the caller knows the row count,
    ``known_rows`` sizes the partitions (about ``ROWS_PER_PARTITION`` each); a
    table that fits one partition is numbered by a single window, without
    sampling, counting or checkpoint jobs.
    """
    spark = df.sparkSession
    order = _order(order_by)
    if known_rows is not None and known_rows <= ROWS_PER_PARTITION and num_partitions is None:
        # Small enough for one task: a plain window, no sampling, counting or checkpoint.
        rn = F.row_number().over(Window.orderBy(*order))
        key = (F.lit(int(start) - 1).cast("long") + rn).cast(key_type)
        return Keyed(df.select(key.alias(name), *df.columns), known_rows)
    if num_partitions is None:
        if known_rows is not None:
            num_partitions = -(-known_rows // ROWS_PER_PARTITION)
        else:
            num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = max(1, num_partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    pinned = cut_lineage(ranged)

    pid = F.spark_partition_id()
    if n == 1 and known_rows is not None:
        counts = [(0, known_rows)] if known_rows else []
    else:
        # One row per non-empty partition.
        counts = sorted(
            (r[0], r[1]) for r in pinned.groupBy(pid.alias("p")).agg(F.count(F.lit(1))).collect()
        )
    offsets: dict[int, int] = {}
    running = 0
    for p, c in counts:
        offsets[p] = running
        running += c
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    base = F.lit(int(start)).cast("long") + position
    if len(offsets) <= _INLINE_OFFSETS:
        pairs = [x for p, off in offsets.items() for x in (F.lit(p), F.lit(off))]
        offset = F.element_at(F.create_map(*pairs), pid) if pairs else F.lit(0)
        keyed = pinned.select((base + offset.cast("long")).cast(key_type).alias(name), *df.columns)
    else:
        # Many partitions: join the offsets as a small broadcast table instead.
        table = spark.createDataFrame(list(offsets.items()), "__sm_p int, __sm_off long")
        positioned = pinned.select(pid.alias("__sm_pid"), base.alias("__sm_base"), *df.columns)
        keyed = positioned.join(
            F.broadcast(table), F.col("__sm_pid") == F.col("__sm_p")
        ).select((F.col("__sm_base") + F.col("__sm_off")).cast(key_type).alias(name), *df.columns)
    return Keyed(keyed, running)


def surrogate_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    key_type: str = "int",
    start: int = 1,
    num_partitions: int | None = None,
    known_rows: int | None = None,
) -> DataFrame:
    """:func:`number_rows` returning only the keyed DataFrame."""
    return number_rows(df, name, order_by, key_type, start, num_partitions, known_rows).df


def split_buckets(
    df: DataFrame, counts: DataFrame, levels: Sequence[Column], limit: int
) -> tuple[DataFrame, int]:
    """Buckets of at most ``limit`` rows where the ``levels`` allow it, each with its exact row count ``__n``.

    ``counts`` has the rows per value of the first level.  A bucket with too many
    is replaced by one for each value of the next level, counted over its rows
    alone, and so on.  Buckets have the values they stand for in ``__k0``, ``__k1``
    and so on, and in ``__depth`` how many of these after the first; the deepest
    such number is returned too.
    """
    done: list[DataFrame] = []
    for depth in range(len(levels)):
        keys = [f"__k{i}" for i in range(depth + 1)]
        large = counts.where(F.col("__n") > limit).select(*keys)
        if depth == len(levels) - 1 or large.isEmpty():
            done.append(counts.withColumn("__depth", F.lit(depth)))
            break
        done.append(counts.where(F.col("__n") <= limit).withColumn("__depth", F.lit(depth)))
        valued = df.select(*(level.alias(f"__v{i}") for i, level in enumerate(levels[: depth + 2])))
        same = reduce(lambda a, b: a & b, (F.col(f"__v{i}").eqNullSafe(F.col(k)) for i, k in enumerate(keys)))
        inside = valued.join(sized_broadcast(large), same, "left_semi")
        counts = cut_lineage(
            inside.groupBy(*(F.col(f"__v{i}").alias(f"__k{i}") for i in range(depth + 2))).agg(F.count(F.lit(1)).alias("__n"))
        )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), done), len(done) - 1


def number_in_buckets(
    df: DataFrame,
    name: str,
    bucket: str,
    bucket_counts: DataFrame,
    bucket_rows: int,
    order_by: Sequence[Column | str],
    key_type: str = "long",
    start: int = 1,
    rows_per_task: int | None = None,
    levels: Sequence[Column | str] = (),
) -> Keyed | None:
    """Number rows whose order starts with ``bucket``, using known rows per bucket value.

    ``bucket_counts`` has one row per value of ``bucket`` (NULL included)
    with its exact row count in ``__n``, and ``bucket_rows`` rows; it is as
    small as the dimension the bucket comes from.  Consecutive bucket values
    are packed into parts of about ``rows_per_task`` rows (by default enough
    parts for every shuffle partition, at most ``ROWS_PER_PARTITION`` rows
    each), each part's first
    key follows from the counts, and rows are numbered within their part by
    a window: one shuffle and no sampling pass.

    A bucket with more rows than that is split by ``levels``: what the order goes
    on with after ``bucket``, as columns or expressions that never fall along it.
    Returns ``None`` when rows equal on all of them exceed twice
    ``rows_per_task``; :func:`number_rows` then handles that skew by sampling.
    """
    order = _order(order_by)
    limit = rows_per_task
    if limit is None:
        # Enough parts to use every task slot, none larger than ROWS_PER_PARTITION.
        total_rows = int(bucket_counts.agg(F.sum("__n")).first()[0] or 0)
        slots = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        limit = min(ROWS_PER_PARTITION, max(MIN_ROWS_PER_PART, -(-total_rows // max(1, slots))))
    values = [F.col(c) if isinstance(c, str) else c for c in (bucket, *levels)]
    buckets, depth = split_buckets(df, bucket_counts.select(F.col(bucket).alias("__k0"), "__n"), values, limit)
    keys = [f"__k{i}" for i in range(depth + 1)]
    before = F.sum("__n").over(
        Window.orderBy(*(F.col(k).asc_nulls_first() for k in keys)).rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = buckets.select(*keys, "__depth", "__n", F.coalesce(before, F.lit(0)).alias("__before")).withColumn(
        "__part", F.floor(F.col("__before") / F.lit(limit)).cast("long")
    )
    parts = placed.groupBy("__part").agg(
        F.min("__before").alias("__part_start"), F.sum("__n").alias("__part_rows")
    )
    pinned = cut_lineage(placed.join(parts, "__part"))
    stats = pinned.agg(F.max("__part_rows"), F.sum("__n")).first()
    largest, total = int(stats[0] or 0), int(stats[1] or 0)
    if largest > 2 * limit:
        return None
    tagged = df
    for d in range(depth + 1):
        lookup = pinned.where(F.col("__depth") == d).select(
            *(F.col(k).alias(f"__b{d}_{k}") for k in keys[: d + 1]), F.struct("__part", "__part_start").alias(f"__at{d}")
        )
        same = reduce(lambda a, b: a & b, (v.eqNullSafe(F.col(f"__b{d}_{k}")) for v, k in zip(values, keys[: d + 1])))
        tagged = tagged.join(sized_broadcast(lookup, known_rows=None if d else bucket_rows), same, "left")
    place = F.coalesce(*(F.col(f"__at{d}") for d in range(depth + 1)))
    tagged = tagged.select(*df.columns, place["__part"].alias("__part"), place["__part_start"].alias("__part_start"))
    rn = F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    key = (F.lit(int(start) - 1).cast("long") + F.col("__part_start") + rn).cast(key_type)
    return Keyed(tagged.select(key.alias(name), *df.columns), total)
