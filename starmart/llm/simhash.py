"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority vote of the hashes of all word
shingles.  Documents whose fingerprints differ in at most ``max_bits`` bits are
linked, and chains of links form components.  Equal fingerprints are one
vertex, so thousands of exact copies cost no comparisons.

To find links without comparing everything with everything, the fingerprint is
cut into ``max_bits + 2`` blocks.  Two linked fingerprints agree on at least two
blocks, so they meet in the bucket of that pair of blocks.  Within a bucket,
Hamming distances to a table of reference fingerprints (pivots) are computed
once for each member.  By the triangle inequality the distances of linked
fingerprints to any pivot differ by at most ``max_bits``, which discards most
pairs; the survivors are verified bit by bit.  Buckets too large for one task
are split into tiles, so that every pair still meets in one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.graph import component_stars
from starmart.operators.joins import sized_broadcast
from starmart.operators.keys import number_rows
from starmart.session import store

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

# Reference fingerprints that every member of a bucket is measured against.
PIVOTS = np.random.default_rng(20).integers(0, 1 << 64, 12, np.uint64)

# Members of a bucket that one tile takes from each of its two parts.
TILE = 4000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text
    shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.zeros(-(-n // 255) * 255, "<u8")
    hashes[:n] = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64, n)
    # Up to 255 bits add up within a byte.
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 255, 64)
    votes = bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) for every row of ``docs``."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def block_keys(value: Column, max_bits: int) -> Column:
    """An array with one key for each pair of the ``max_bits + 2`` blocks of a fingerprint."""
    n = max_bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return F.array(
        *(
            F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(signed(a | b)).cast("long")))
            for i, (a, b) in enumerate(combinations(blocks, 2))
        )
    )


def links_in_buckets(bucket: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked pairs that connect all linked members of each bucket.

    Members are compared with those one, two, three and more places further on
    in the order of their distance to the first pivot, all buckets at once,
    until that distance is too large or the bucket is connected already.
    """
    table = np.bitwise_count(value[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.lexsort((table[:, 0], bucket))
    bucket, value, table = bucket[order], value[order], table[order]
    root = np.arange(len(value))
    left, right = [], []
    active, step = np.arange(len(value)), 0
    while len(active):
        step += 1
        active = active[active + step < len(value)]
        other = active + step
        near = (bucket[active] == bucket[other]) & (table[other, 0] - table[active, 0] <= max_bits)
        active = active[near]
        a = active[root[active] != root[active + step]]
        b = a + step
        a = a[np.abs(table[a] - table[b]).max(axis=1, initial=0) <= max_bits]
        b = a + step
        a = a[np.bitwise_count(value[a] ^ value[b]) <= max_bits]
        b = a + step
        if len(a):
            left.append(a)
            right.append(b)
            while (apart := root[a] != root[b]).any():
                low = np.minimum(root[a], root[b])[apart]
                np.minimum.at(root, np.maximum(root[a], root[b])[apart], low)
                while (jumped := root[root]).tolist() != root.tolist():
                    root = jumped
        if step & (step - 1) == 0:
            # A bucket that is one component needs no further comparisons.
            first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            split = np.maximum.reduceat(root, first) != np.minimum.reduceat(root, first)
            active = active[split[np.searchsorted(first, active, "right") - 1]]
    if not left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return order[np.concatenate(left)], order[np.concatenate(right)]


def whole_buckets(frames: Iterator[pd.DataFrame], rows: int = 50_000) -> Iterator[pd.DataFrame]:
    """Frames sorted by ``bucket``, regrouped so that no bucket is split between two."""
    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += len(frame)
        if size >= rows:
            together = pd.concat(held, ignore_index=True)
            last = int(together["bucket"].searchsorted(together["bucket"].iloc[-1]))
            if last:
                yield together.iloc[:last]
            held = [together.iloc[last:]]
            size = len(held[0])
    if size:
        yield pd.concat(held, ignore_index=True)


def near_links(vertices: DataFrame, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """``src`` and ``dst``: links that connect the ``id`` of all fingerprints ``max_bits`` apart or less.

    ``vertices`` has ``id`` and distinct values of ``fingerprint``.  The links
    suffice to connect what is linked; pairs connected through others may be
    left out.
    """
    keyed = vertices.select("id", "fingerprint", F.explode(block_keys(F.col("fingerprint"), max_bits)).alias("key"))
    crowded = keyed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.expr("sequence(0, parts - 1)")))
    dealt = (
        keyed.join(crowded, "key", "left")
        .select("id", "fingerprint", "key", F.coalesce(part, F.lit(0)).alias("part"), other.alias("other"))
        .select("id", "fingerprint", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("bucket"))
    )

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_buckets(frames):
            ids = frame["id"].to_numpy()
            value = frame["fingerprint"].to_numpy().view(np.uint64)
            a, b = links_in_buckets(frame["bucket"].to_numpy(), value, max_bits)
            yield pd.DataFrame({"src": ids[a], "dst": ids[b]})

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(run, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's
    own included.  NULL and empty texts have fingerprint 0 and are linked like
    any other.  Repeated rows share their component; other columns are left
    out.  Rows without ``doc_id`` join components but never name them.
    """
    prints = store(fingerprints(docs, shingle_words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    named = classes.where("id is not null")
    stars = component_stars(near_links(named, max_bits).distinct())
    components = classes.join(stars.withColumnRenamed("src", "id"), "id", "left").select(
        "fingerprint", F.coalesce("dst", "id").alias("component_id")
    )
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """:func:`near_duplicates` of the ``documents`` below ``root``, fingerprints as hexadecimal digits."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component, the one with the smallest ``doc_id``.

    Where ids repeat or are missing, rows are numbered in their order first, so that
    exactly one of a component's rows stays even then.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        others = near_duplicates(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id")
        # The ids are few beside the texts, which then needn't move.
        return docs.join(sized_broadcast(store(others, "near-copies")), "doc_id", "left_anti").select(docs.columns)
    named = docs.withColumnRenamed("doc_id", "__doc_id")
    numbered = store(number_rows(named, "doc_id", [F.col("__doc_id").asc_nulls_last()], "long").df, "numbered-rows")
    return keep_one_of_each(numbered).drop("doc_id").withColumnRenamed("__doc_id", "doc_id").select(docs.columns)
