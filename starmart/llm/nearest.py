"""Approximate nearest neighbours by inner product, through a few stable projections.

One more coordinate gives all vectors the same length, so the largest inner
product is the smallest distance.  Vectors are projected onto a few Gaussian
directions; a squared projected distance then is the true one times a chi-square
variable.  A kd-tree over the projections, fitted on a bounded sample, deals the
rows into leaves.

A query first looks through the leaf it falls into.  The distance of its
neighbours there bounds how far from it, in the projection, a better one can lie:
beyond that radius the chi-square test says that further candidates would be
closer with probability below ``1 - CONFIDENCE``.  Only leaves within the radius
are visited, and only rows within it verified on the original vectors.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import store

DIRECTIONS = 8
CONFIDENCE = 0.97

# Rows the tree is fitted on, and rows that one leaf, or one part of a crowded leaf, should hold.
SAMPLE_ROWS = 20_000
LEAF_ROWS = 4000

# Queries that look through one part of a leaf in the same task, about.
QUERY_ROWS = 50_000


def chi_square_quantile(p: float, degrees: int) -> float:
    """The Wilson-Hilferty approximation."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(p) * spread**0.5) ** 3


def leaf_boxes(points: np.ndarray, leaves: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper corners of the leaves of a kd-tree that halves the widest side at its median."""
    low, high = np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf)
    boxes = [(points, low, high)]
    while len(boxes) < leaves:
        halves = []
        for inside, low, high in boxes:
            side = int(np.argmax(np.ptp(inside, axis=0))) if len(inside) else 0
            at = np.median(inside[:, side]) if len(inside) else 0.0
            upper, lower = high.copy(), low.copy()
            upper[side], lower[side] = min(at, high[side]), max(at, low[side])
            halves += [(inside[inside[:, side] < at], low, upper), (inside[inside[:, side] >= at], lower, high)]
        boxes = halves
    return np.array([b[1] for b in boxes]), np.array([b[2] for b in boxes])


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each point to each box."""
    total = np.zeros((len(points), len(low)))
    for side in range(points.shape[1]):
        p = points[:, side, None]
        total += np.maximum(0, np.maximum(low[:, side] - p, p - high[:, side])) ** 2
    return total


def usable(vector: str) -> Column:
    """True for vectors that are not NULL, not all zero, and have finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def best_rows(
    rows: pd.DataFrame, queries: pd.DataFrame, k: int, within: np.ndarray | None
) -> list[tuple[int, int, float]]:
    """``(query_id, vec_id, score)`` of the ``k`` best rows per query, by exact inner products.

    Queries have a ``floor`` that scores must reach, and ``within`` squared
    projected distances up to which rows are verified.
    """
    matrix = lambda column: np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)
    ids, vectors, asked = rows["vec_id"].to_numpy(), matrix(rows["vector"]), matrix(queries["vector"])
    scores = asked @ vectors.T
    if within is not None:
        a, b = matrix(queries["place"]), matrix(rows["place"])
        apart = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
        scores[apart > within[:, None]] = -np.inf
    out = []
    for q, query, floor, row in zip(queries["vec_id"], asked, queries["floor"], scores):
        row[ids == q] = -np.inf
        least = max(floor, np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -np.inf)
        # Matrix products round differently from row to row; ties need the same sum for equal vectors.
        near = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) if np.isfinite(least) else row > -np.inf)
        exact = (vectors[near] * query).sum(axis=1)
        out += [(q, int(ids[near[i]]), float(exact[i])) for i in np.lexsort((ids[near], -exact))[:k]]
    return out


def grouped(visits: DataFrame, rows: DataFrame, blocks: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with a ``block``: queries are dealt over the blocks, and every block has all rows."""
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    return visits.withColumn("block", block), rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))


def nearest_by_inner_product(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest rows found per query.

    ``vectors`` has unique ``vec_id`` and ``embedding``; ``queries`` is true
    for rows to search for, each against all rows but itself.  Ties go to the
    smaller ``vec_id``.  Vectors that are NULL, zero, not finite, or of
    another dimension than most take no part, nor do rows without ``vec_id``.
    """
    spark = vectors.sparkSession
    clean = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("asked")
    )
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    common = clean.groupBy(F.size("embedding").alias("d")).agg(F.count(F.lit(1)).alias("n"), F.max(square).alias("m"))
    top = common.orderBy(F.desc("n"), "d").first()
    if top is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimension, total, longest = top
    clean = clean.where(F.size("embedding") == dimension)
    directions = np.random.default_rng(11).standard_normal((dimension + 1, DIRECTIONS))

    def project(matrix: np.ndarray) -> np.ndarray:
        filler = np.sqrt(np.maximum(0, longest - (matrix**2).sum(axis=1)))
        return matrix @ directions[:-1] + filler[:, None] * directions[-1]

    # One row in so many, by hash: no task then sends more than its share to the driver.
    every = -(-total // SAMPLE_ROWS)
    chosen = clean.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0)
    sample = chosen.select("embedding").limit(2 * SAMPLE_ROWS).toPandas()
    leaves = 1 << max(0, int(np.ceil(np.log2(total / LEAF_ROWS))))
    # The tree halves every leaf, so their number stays a power of two.
    leaves = min(leaves, 1 << max(0, (SAMPLE_ROWS // 16).bit_length() - 1))
    points = np.stack(sample["embedding"].to_numpy()) if len(sample) else np.zeros((1, dimension))
    low, high = leaf_boxes(project(points), leaves)

    def place(frames):
        for frame in frames:
            if len(frame):
                matrix = np.stack(frame["embedding"].to_numpy())
                there = project(matrix)
                asked = matrix @ directions[:-1]  # a query's added coordinate is zero
                yield pd.DataFrame(
                    {
                        "vec_id": frame["vec_id"], "asked": frame["asked"],
                        "leaf": box_distances(there, low, high).argmin(axis=1),
                        "vector": [v.tobytes() for v in matrix], "place": [v.tobytes() for v in there],
                        "from": [v.tobytes() for v in asked],
                    }
                )

    placed = store(
        clean.mapInPandas(
            place, "vec_id long, asked boolean, leaf int, vector binary, place binary, from binary"
        ),
        "projected-vectors",
    )
    held = placed.groupBy("leaf").agg(F.count(F.lit(1)), F.count_if("asked")).collect()
    crowded = {r[0]: -(-r[1] // LEAF_ROWS) for r in held}
    blocks = max(1, -(-sum(r[2] for r in held) // QUERY_ROWS))
    parts = np.array([crowded.get(leaf, 0) for leaf in range(leaves)])
    counts = F.array(*(F.lit(int(n)) for n in parts))
    part = F.pmod(F.xxhash64("vec_id"), F.element_at(counts, F.col("leaf") + 1)).cast("int")
    rows = placed.select("leaf", part.alias("part"), "vec_id", "vector", "place")
    asked = placed.where("asked").select("vec_id", "vector", F.col("from").alias("place"))
    far = chi_square_quantile(CONFIDENCE, DIRECTIONS)
    found = "query_id long, vec_id long, score double"

    def visit(frames, first: bool):
        """The leaf and part that queries look through: the nearest one, or all within the radius."""
        for frame in frames:
            if not len(frame):
                continue
            points = np.frombuffer(b"".join(frame["place"]), np.float64).reshape(len(frame), -1)
            apart = box_distances(points, low, high)
            apart[:, parts == 0] = np.inf
            if first:
                query, leaf = np.arange(len(frame)), apart.argmin(axis=1)
                part = np.zeros(len(frame), int)
            else:
                query, leaf = np.nonzero(apart <= np.minimum(frame["radius"].to_numpy(), 1e300)[:, None])
                times = parts[leaf]
                query, leaf = np.repeat(query, times), np.repeat(leaf, times)
                part = np.arange(len(query)) - np.repeat(np.cumsum(times) - times, times)
            yield frame.iloc[query].assign(leaf=leaf, part=part)

    def look(queries: DataFrame, first: bool) -> DataFrame:
        def search(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(mine) and len(theirs):
                for start in range(0, len(mine), 500):
                    some = mine.iloc[start : start + 500]
                    out += best_rows(theirs, some, k, None if first else some["radius"].to_numpy())
            return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

        kind = "vec_id long, vector binary, place binary, floor double, radius double, leaf int, part int"
        visits = queries.mapInPandas(lambda frames: visit(frames, first), kind)
        mine, theirs = grouped(visits, rows.where("part = 0") if first else rows, blocks)
        key = ["leaf", "part", "block"]
        return mine.groupBy(key).cogroup(theirs.groupBy(key)).applyInPandas(search, found)

    unknown = float("-inf")
    home = look(asked.withColumns({"floor": F.lit(unknown), "radius": F.lit(float("inf"))}), first=True)
    floors = home.groupBy("query_id").agg(F.min("score").alias("floor"), F.count(F.lit(1)).alias("n"))
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    lengths = clean.where("asked").select("vec_id", length.alias("length"))
    bounded = (
        asked.join(lengths, "vec_id")
        .join(floors.where(F.col("n") == k).withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
        .select(
            "vec_id", "vector", "place", F.coalesce("floor", F.lit(unknown)).alias("floor"),
            F.coalesce((F.col("length") + longest - 2 * F.col("floor")) * far, F.lit(float("inf"))).alias("radius"),
        )
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = look(bounded, first=False).union(home).distinct().withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest ``embeddings`` below ``root`` of every vector whose id is divisible by 20."""
    return nearest_by_inner_product(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
