"""Exact search for the largest inner products, from the longest vectors to the shortest.

Vectors are rounded to integers first, so that scores are exact and the same on
every machine.  Rows are sorted into bands of descending length.  By Cauchy-Schwarz,
no score exceeds the product of both lengths: once a query's ``k``-th best score so
far is above that for the longest row of a band, neither this band nor any later one
can add to its result.  Queries go through the bands in rounds, few at first, since
the scores found there spare them the later ones.

Within a band, both sides are rotated so that the first coordinates hold most of
their lengths.  The inner product over these, plus the product of what is left of
both lengths, bounds the whole score.  Only pairs whose bound reaches the query's
``k``-th best score are multiplied in full.  The rotation comes from a singular value
decomposition of a bounded sample; it decides how soon pairs drop out, not which.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import store

# Components are multiplied by this and rounded down.
STEPS = 64

# Rows that the rotation is fitted on, and the share of their squared length that its first coordinates keep.
SAMPLE_ROWS = 5000
KEPT_LENGTH = 0.8

# Rows of a band, and queries that look through it in one task.
BAND_ROWS = 50_000
QUERY_ROWS = 20_000

# Bands in the first round; every further round takes so many times as many.
FIRST_BANDS = 1
GROWTH = 4

# Rows and queries that are multiplied at once.
CHUNK_ROWS = 4096
CHUNK_QUERIES = 256

# Whole numbers up to this are exact in double precision.
EXACT = 2.0**53
# Vectors shorter than this have scores that fit a long.
LONGEST = 2.0**31
# Room for rounding in the bounds, relative to the product of both lengths.
SLACK = 1e-9

NONE = np.iinfo(np.int64).min


def matrix(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)


def best_scores(rows: pd.DataFrame, queries: pd.DataFrame, k: int, rotation: np.ndarray, kept: int) -> pd.DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of the rows that may be among the ``k`` best of a query.

    Both frames have ``vec_id``, ``vector`` and its ``length``.  A query's scores
    must reach its ``floor``.  ``kept`` coordinates of the rotated vectors decide
    which pairs are worth multiplying.
    """
    rows = rows.sort_values("length", ascending=False, ignore_index=True)
    vectors, ids, lengths = matrix(rows["vector"]), rows["vec_id"].to_numpy(), rows["length"].to_numpy()
    turned = vectors @ rotation
    rest = np.sqrt((turned[:, kept:] ** 2).sum(axis=1))
    found = []
    for start in range(0, len(queries), CHUNK_QUERIES):
        some = queries.iloc[start : start + CHUNK_QUERIES]
        asked, own, reach = matrix(some["vector"]), some["vec_id"].to_numpy(), some["length"].to_numpy()
        there = asked @ rotation
        left = np.sqrt((there[:, kept:] ** 2).sum(axis=1))
        kind = np.float64 if reach.max() * lengths[0] < EXACT else np.int64
        floor = some["floor"].to_numpy(np.int64).copy()
        best = np.full((len(some), k), NONE)
        chosen = []
        for at in range(0, len(rows), CHUNK_ROWS):
            alive = np.flatnonzero(reach * lengths[at] * (1 + SLACK) >= floor)
            if not len(alive):
                break
            # By ascending id, so that the first of equal scores are the ones to keep.
            here = at + np.argsort(ids[at : at + CHUNK_ROWS])
            bound = there[alive, :kept] @ turned[here, :kept].T + np.outer(left[alive], rest[here])
            likely = bound + SLACK * np.outer(reach[alive], lengths[here]) >= floor[alive, None]
            likely &= own[alive, None] != ids[here]
            wanted = np.flatnonzero(likely.any(axis=0))
            here, likely = here[wanted], likely[:, wanted]
            scores = (asked[alive].astype(kind) @ vectors[here].astype(kind).T).astype(np.int64)
            scores[~likely] = NONE
            best[alive] = np.partition(np.hstack([best[alive], scores]), -k, axis=1)[:, -k:]
            floor[alive] = np.maximum(floor[alive], best[alive].min(axis=1))
            least = floor[alive, None]
            tied = scores == least
            query, row = np.nonzero(likely & ((scores > least) | tied & (tied.cumsum(axis=1) <= k)))
            chosen.append((alive[query], ids[here[row]], scores[query, row]))
        if chosen:
            query, vec_ids, scores = map(np.concatenate, zip(*chosen))
            last = scores >= floor[query]
            found.append(pd.DataFrame({"query_id": own[query[last]], "vec_id": vec_ids[last], "score": scores[last]}))
    return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "vec_id", "score"])


def whole_vectors(vectors: DataFrame, queries: Column) -> DataFrame:
    """``vec_id``, ``asked``, the rounded ``vector`` packed as doubles and its ``length``, one row for each id."""
    most = LONGEST / STEPS
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < most)) & F.col("vec_id").isNotNull()
    rows = vectors.where(usable & (F.size("embedding") > 0))
    common = rows.groupBy(F.size("embedding").alias("dimension")).count().orderBy(F.desc("count"), "dimension").first()
    rows = rows.where(F.size("embedding") == (common.dimension if common else 0))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                whole = np.floor(STEPS * np.stack(frame["embedding"].to_numpy()))
                packed = {"vector": [v.tobytes() for v in whole], "length": np.sqrt((whole**2).sum(axis=1))}
                yield frame.drop(columns="embedding").assign(**packed)

    packed = rows.select(F.col("vec_id").cast("long"), queries.alias("asked"), F.col("embedding").cast("array<double>").alias("embedding")).mapInPandas(
        pack, "vec_id long, asked boolean, vector binary, length double"
    )
    one = F.min(F.struct("vector", "length", "asked")).alias("one")
    return packed.where(F.col("length") < LONGEST).groupBy("vec_id").agg(one).select("vec_id", "one.*")


def into_bands(packed: DataFrame) -> DataFrame:
    """``packed`` with a ``band`` for each row, from the longest vectors to the shortest."""
    packed = store(packed, "whole-vectors")
    bands = -(-packed.count() // BAND_ROWS)
    ordered = packed.repartitionByRange(max(1, bands), F.desc("length"), "vec_id")
    return store(ordered.withColumn("band", F.spark_partition_id()), "vector-bands")


def fit_rotation(packed: DataFrame, total: int) -> tuple[np.ndarray, int]:
    """A rotation fitted on a sample, and how many of its first coordinates keep most of the lengths."""
    every = -(-total // SAMPLE_ROWS)
    chosen = packed.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).select("vector").limit(2 * SAMPLE_ROWS).toPandas()
    if not len(chosen):
        chosen = packed.select("vector").limit(1).toPandas()
    _, sizes, directions = np.linalg.svd(matrix(chosen["vector"]))
    share = np.cumsum(sizes**2) / max((sizes**2).sum(), 1)
    return directions.T, int(np.searchsorted(share, KEPT_LENGTH)) + 1


def top_scores(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` highest inner products of every query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is true for rows to
    search for, each against all others.  Components are multiplied by ``STEPS``
    and rounded down before anything else.  Ties go to the smaller ``vec_id``.
    Vectors take no part if they are NULL or empty, hold a component that is NULL
    or not finite, are of another dimension than most, or so long that a score
    could exceed a long; nor do rows without ``vec_id``.  Zero vectors do.  Of rows
    with the same ``vec_id``, the one whose packed vector sorts first counts.
    """
    banded = into_bands(whole_vectors(vectors, queries))
    bands = banded.groupBy("band").agg(F.max("length").alias("longest"), F.count(F.lit(1)).alias("n")).orderBy("band").collect()
    best = banded.sparkSession.createDataFrame([], "query_id long, vec_id long, score long, rank int")
    if not bands:
        return best.select("query_id", "rank", "vec_id", "score")
    rotation, kept = fit_rotation(banded, sum(b.n for b in bands))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))

    def search(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        both = len(mine) and len(theirs)
        return best_scores(theirs, mine, k, rotation, kept) if both else pd.DataFrame(columns=["query_id", "vec_id", "score"])

    start, size = 0, FIRST_BANDS
    while start < len(bands):
        now = bands[start : start + size]
        # A query goes on to the bands whose longest row could still reach its k-th best score.
        floors = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
        asked = banded.where("asked").select("vec_id", "vector", "length").join(floors, "vec_id", "left").fillna(NONE, ["floor"])
        reached = F.filter(F.lit([b.longest for b in now]), lambda longest: F.col("length") * longest * (1 + SLACK) >= F.col("floor"))
        asked = store(asked.withColumn("bands", F.size(reached)).where("bands > 0"), "open-queries")
        blocks = -(-asked.count() // QUERY_ROWS)
        if not blocks:
            break
        visited = F.explode(F.slice(F.lit([b.band for b in now]), F.lit(1), F.col("bands")))
        visits = asked.select("vec_id", "vector", "length", "floor", visited.alias("band"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
        rows = banded.where(F.col("band").between(now[0].band, now[-1].band)).select(
            "vec_id", "vector", "length", "band", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
        )
        key = ["band", "block"]
        found = visits.groupBy(key).cogroup(rows.groupBy(key)).applyInPandas(search, "query_id long, vec_id long, score long")
        best = store(found.union(best.drop("rank")).withColumn("rank", rank).where(F.col("rank") <= k), "best-scores")
        start, size = start + size, size * GROWTH
    return best.select("query_id", "rank", "vec_id", "score")


def embedding_scores(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest scores among the ``embeddings`` below ``root`` for every vector whose id is divisible by 20."""
    return top_scores(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
