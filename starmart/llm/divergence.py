"""How the vocabulary of each source departs from that of its language.

Every language keeps the terms that enough of its documents use.  A group (one
source in one language) gives each kept term a smoothed share, an integer in
billionths, and so does the language as a whole.  The divergence of two shares is
their squared difference over their sum.  It compares a group with every other
source of its language, over all kept terms, and names the terms that the group
uses most beyond the language.

Those terms are found without ranking the vocabulary.  The divergence grows with a
term's count in the group and falls with its count in the language, and ties go to
the term that is earlier in UTF-8.  So a term that ``k`` others beat or equal in
both counts, while coming earlier, can't be among the first ``k``.  Each partition
keeps its skyband, the terms that fewer than ``k`` others dominate so.  The skybands
are merged into one for each group, and only what is left there is ranked.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.joins import sized_broadcast
from starmart.session import store

MIN_DOCUMENTS = 10
TOP_TERMS = 10

# Shares are counted in billionths, after adding SMOOTHING to every count.
SCALE = 1_000_000_000
SMOOTHING = 2

# Runs of ASCII letters and of characters beyond ASCII, in lower-cased UTF-8, and what lies between.
TERM = re.compile(rb"[a-z\x80-\xff]+")
GAP = re.compile(rb"[^a-z\x80-\xff]")

# Bytes of a text split at once, and distinct terms that a task adds up before it hands them on.
PIECE_BYTES = 1 << 20
HELD_TERMS = 300_000

# Cells of the table of terms and sources that one task compares at once.
TABLE_CELLS = 4_000_000

# Terms compared with the skyband at once.
CHUNK = 512


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, with A-Z lower-cased, some at a time."""
    text, start = text.lower(), 0
    while start < len(text):
        gap = GAP.search(text, start + PIECE_BYTES)
        stop = gap.start() if gap else len(text)
        yield TERM.findall(text, start, stop)
        start = stop


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``term``, ``source``, occurrences ``n`` and documents ``docs``, with all rows of a term in one partition."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[str, str], tuple[Counter[bytes], Counter[bytes]]] = {}

        def hand_on() -> Iterator[pd.DataFrame]:
            for (lang, source), (n, docs) in held.items():
                yield pd.DataFrame({"lang": lang, "term": list(n), "source": source, "n": list(n.values()), "docs": [docs[t] for t in n]})
            held.clear()

        for frame in frames:
            size = sum(len(n) for n, _ in held.values())
            for lang, source, text in zip(frame["lang"], frame["source"], frame["text"]):
                n, docs = held.setdefault((lang, source), (Counter(), Counter()))
                size -= len(n)
                distinct: set[bytes] = set()
                for terms in terms_of(text):
                    n.update(terms)
                    distinct.update(terms)
                docs.update(distinct)
                size += len(n)
                if size > HELD_TERMS:
                    yield from hand_on()
                    size = 0
        yield from hand_on()

    found = docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInPandas(
        count, "lang string, term binary, source string, n long, docs long"
    )
    # Dealt by language and term, which serves this sum and those over all sources of a term.
    return found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a count in a total over so many terms, exact for counts of any size."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (wide(count) + SMOOTHING), wide(total) + 2 * wide(terms))


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def pair_sums(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``, the divergence summed over all kept terms.

    ``shares`` has the share ``p`` of every term that a source uses, ``groups`` the
    share ``unused`` of all its other terms, and the number of kept ``terms``.
    """
    sources = Window.partitionBy("lang")
    slices = F.ceil(F.col("terms") * F.count(F.lit(1)).over(sources) / TABLE_CELLS).cast("int")
    members = groups.withColumn("slices", F.greatest(slices, F.lit(1)))
    used = shares.join(members.select("lang", "source", "slices"), ["lang", "source"]).select(
        "lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.col("slices")).cast("int").alias("slice")
    )
    members = members.select("lang", "source", "unused", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))

    def compare(used: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        names = members["source"].sort_values().to_numpy()
        unused = members.set_index("source")["unused"][names].to_numpy(np.int64)
        rows, terms = pd.factorize(used["term"])
        table = np.tile(unused, (len(terms), 1))
        table[rows, pd.Index(names).get_indexer(used["source"])] = used["p"]
        out = []
        for i in range(len(names) - 1):
            sums = divergence(table[:, i : i + 1], table[:, i + 1 :]).sum(axis=0)
            for a, b in ((names[i], names[i + 1 :]), (names[i + 1 :], names[i])):
                out.append(pd.DataFrame({"lang": members["lang"].iloc[0], "source": a, "item": b, "value": sums}))
        return pd.concat(out) if out else pd.DataFrame(columns=["lang", "source", "item", "value"])

    key = ["lang", "slice"]
    sums = used.groupBy(key).cogroup(members.groupBy(key)).applyInPandas(compare, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def skyband(rows: DataFrame, k: int) -> DataFrame:
    """The rows that fewer than ``k`` others of their group dominate within their partition.

    ``rows`` has ``lang``, ``source``, ``term``, its count ``n`` in that source
    and ``overall`` in the language.  One term dominates another that has no
    higher ``n``, no lower ``overall`` and comes later in UTF-8.
    """

    def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Dominating terms come first.  Those that k others dominate can be forgotten: the k dominate all that they do.
        kept: pd.DataFrame | None = None
        for frame in frames:
            for group, new in frame.groupby(["lang", "source"], sort=False):
                if kept is not None and (kept["lang"].iloc[0], kept["source"].iloc[0]) != group:
                    yield kept
                    kept = None
                known = 0 if kept is None else len(kept)
                both = new if kept is None else pd.concat([kept, new], ignore_index=True)
                overall, place = both["overall"].to_numpy(), both["term"].rank(method="first").to_numpy()
                held = np.arange(known)
                above = lambda some, others: (overall[others] <= overall[some, None]) & (place[others] < place[some, None])
                for start in range(known, len(both), CHUNK):
                    some = np.arange(start, min(start + CHUNK, len(both)))
                    some = some[above(some, held).sum(axis=1) < k]
                    for one in some:
                        if above(np.array([one]), held).sum() < k:
                            held = np.append(held, one)
                kept = both.iloc[held]
        if kept is not None:
            yield kept

    ordered = rows.sortWithinPartitions("lang", "source", F.desc("n"), "overall", "term")
    return ordered.mapInPandas(best, ordered.schema)


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, k: int = TOP_TERMS) -> DataFrame:
    """How each source departs from the others of its language, and by which terms.

    ``docs`` has ``text``, ``lang`` and ``source``, where NULL counts as empty;
    other columns are ignored and repeated rows all count.  Terms are runs of
    letters and of characters beyond ASCII, kept where at least ``min_documents``
    documents of the language have them.

    Rows with ``part`` 'pair' compare a source with every other ``item`` of its
    language.  Those with ``part`` 'term' have the ``k`` terms that a source uses
    most beyond its language, or fewer.  ``value`` is the divergence and ``rank``
    counts from 1, ties by ``item`` in UTF-8.  Sources without terms are compared
    as well; a language without kept terms gives pairs of value 0.
    """
    empty = F.lit("")
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), empty).alias(c) for c in ("lang", "source", "text")))
    term = Window.partitionBy("term", "lang")  # Sorting by the term first is much faster.
    counted = count_terms(rows).withColumns(
        {
            "documents": F.sum("docs").over(term),
            "overall": F.sum("n").over(term),
            "new": F.row_number().over(term.orderBy("source")) == 1,
        }
    )
    kept = store(counted.where(F.col("documents") >= min_documents).select("lang", "source", "term", "n", "overall", "new"), "kept-terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    languages = kept.groupBy("lang").agg(F.sum("n").alias("language_total"), F.count_if("new").alias("terms"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = store(groups.fillna(0), "sources")
    described = sized_broadcast(groups)

    unused = share(F.lit(0), F.col("total"), F.col("terms"))
    shares = kept.join(described, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("p")
    )
    pairs = pair_sums(shares, groups.select("lang", "source", "terms", F.when(F.col("terms") > 0, unused).otherwise(1).alias("unused")))

    bands = skyband(kept.select("lang", "source", "term", "n", "overall"), k)
    merged = skyband(bands.repartition("lang", "source"), k).join(described, ["lang", "source"])
    p, q = F.col("p"), F.col("q")
    terms = merged.select(
        "lang", "source", F.col("term").cast("string").alias("item"),
        share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("overall"), F.col("language_total"), F.col("terms")).alias("q"),
    ).where(p > q).select("lang", "source", "item", F.call_function("div", (p - q) * (p - q), p + q).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    result = lambda part, found: found.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
    return result("pair", pairs).union(result("term", terms).where(F.col("rank") <= k))


def audit_sources(spark: SparkSession, root: str) -> DataFrame:
    """:func:`source_divergence` of the ``documents`` below ``root``."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
