"""Approximate aggregates with bounded memory per task.

Distinct counts use HyperLogLog sketches and quantiles Spark's
Greenwald-Khanna summaries; both merge partial results across tasks.
Frequent items use mergeable Misra-Gries summaries: each task keeps at most
``capacity`` counters over its rows, and the per-task summaries, whose total
size is bounded by tasks times capacity, are added up by key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(column: str, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-NULL values (HLL sketch, 2^lg_k buckets).

    With ``lg_k = 14`` the relative standard error is under 1%, and small sets
    are counted exactly by the sketch's coupon list.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)).cast("double")


def approx_quantiles(
    column: str, quantiles: Sequence[float], accuracy: int = 10_000
) -> Column:
    """Approximate quantiles; each is a value of the column whose rank is within n/accuracy."""
    return F.percentile_approx(F.col(column), list(quantiles), accuracy)


def _misra_gries(key: str, capacity: int):
    """A per-partition Misra-Gries summary over Arrow batches: at most ``capacity`` counters."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, int] = {}
        rows = 0
        for batch in batches:
            values = batch.column(0)
            rows += batch.num_rows
            for item in pc.value_counts(pc.drop_null(values)).to_pylist():
                v = item["values"]
                counters[v] = counters.get(v, 0) + int(item["counts"])
            if len(counters) > capacity:
                # Subtract the (capacity+1)-th largest count from all, dropping non-positive ones.
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: c - cut for k, c in counters.items() if c > cut}
        # A NULL key carries the partition's row count, NULL keys included.
        yield pa.RecordBatch.from_pydict(
            {key: [None, *counters.keys()], "__count": [rows, *counters.values()]},
            schema=pa.schema([(key, pa.string()), ("__count", pa.int64())]),
        )

    return summarise


def frequent_items(
    df: DataFrame, key: str, capacity: int = 2_000
) -> DataFrame:
    """Candidate frequent values of ``key`` with under-estimated counts, in one pass.

    Each estimate is at most the true count and at least the true count minus
    N / (capacity + 1), N being the number of rows, so every value whose
    share exceeds 1 / (capacity + 1) is present.  The row with a NULL key
    holds N.  The result has at most tasks times capacity rows.
    """
    summaries = df.select(F.col(key).cast("string").alias(key)).mapInArrow(
        _misra_gries(key, capacity), f"{key} string, __count long"
    )
    return summaries.groupBy(key).agg(F.sum("__count").alias("estimated_count"))
