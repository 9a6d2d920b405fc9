"""Documents dealt into shards of nearly equal bytes, copies of a text together.

Texts fall by hash into a fixed number of ordered groups, so equal texts always
share one.  The shards are contiguous runs of groups.  The smallest shard
capacity for which they suffice is found by binary search: a capacity is
feasible if filling shards greedily, each up to the capacity, places every
group.  The groups are then cut so that no shard exceeds that capacity and the
shards are as even as it allows.

Only the fixed list of group sizes reaches the driver.  Everything else is
built-in expressions over narrow columns; texts are read once and not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import store

# Ordered groups that texts are hashed into; a group is never split between shards.
GROUPS = 1 << 16

# Parts of each shard that are numbered independently.
LANES = 1024


def greedy_starts(before: np.ndarray, capacity: int, shards: int) -> list[int]:
    """First group of each shard, and the first unplaced group, when shards are filled in turn.

    ``before[i]`` is the total size of the groups ahead of group ``i``.
    """
    starts = [0]
    for _ in range(shards):
        starts.append(int(np.searchsorted(before, before[starts[-1]] + capacity, "right")) - 1)
    return starts


def minimax_cuts(sizes: Sequence[int], shards: int) -> list[int]:
    """The first group of every shard but the first, for the smallest possible largest shard."""
    before = np.concatenate([[0], np.cumsum(np.asarray(sizes, np.int64))])
    total, groups = int(before[-1]), len(sizes)
    low, high = max([-(-total // shards), *map(int, sizes)]), total
    while low < high:
        middle = (low + high) // 2
        if greedy_starts(before, middle, shards)[-1] == groups:
            high = middle
        else:
            low = middle + 1
    latest = greedy_starts(before, low, shards)
    # The same from the far end: the earliest start that leaves room for all later groups.
    behind = total - before[::-1]
    earliest = [groups - s for s in greedy_starts(behind, low, shards)][::-1]
    cuts, start = [], 0
    for shard in range(1, shards):
        even = before[start] + (total - before[start]) / (shards - shard + 1)
        cut = int(np.argmin(np.abs(before - even)))
        fits = int(np.searchsorted(before, before[start] + low, "right")) - 1
        start = max(min(cut, latest[shard], fits), earliest[shard], start)
        cuts.append(start)
    return cuts


def shard_by_bytes(docs: DataFrame, shards: int, groups: int = GROUPS, lanes: int = LANES) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and a gapless ``slot`` within the shard.

    ``size`` is the text's UTF-8 length plus one.  A NULL text counts as an
    empty one.  Repeated rows share a shard but have slots of their own; other
    columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    rows = store(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("group"),
            F.pmod(F.xxhash64("doc_id"), F.lit(lanes)).cast("int").alias("lane"),
        ),
        "shard-sizes",
    )
    sizes = [0] * groups
    for group, size in rows.groupBy("group").agg(F.sum("size")).collect():
        sizes[group] = size
    shard = sum(((F.col("group") >= cut).cast("int") for cut in minimax_cuts(sizes, shards)), F.lit(0))
    placed = rows.withColumn("shard", shard)
    ahead = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "lane")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "lane", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "lane").orderBy("doc_id", "text_crc32"))
    numbered = placed.withColumn("within", within).join(F.broadcast(starts), ["shard", "lane"])
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` below ``root`` in eight shards of nearly equal bytes.

    ``law`` names what the shards even out.  ``grown_shard`` is NULL: with
    another number of shards all cuts move.
    """
    placed = shard_by_bytes(spark.read.parquet(f"{root}/documents.parquet"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
