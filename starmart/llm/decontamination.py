"""Benchmark passages that leaked into training documents, found by winnowing.

Texts are compared by lower-case words.  A window is ``WINDOW`` consecutive
words of a benchmark item, or a whole item that is shorter.  From the hashes
of all ``GRAM``-word runs, both sides keep the smallest in every ``SPAN``
neighbouring ones.  Two texts that share a window share a kept fingerprint,
since ``GRAM + SPAN - 1`` is the window's length.  Matching fingerprints are
extended word by word, in both directions, to the whole shared span, so a
hash never decides alone.

The benchmark is the small side.  It is broadcast in blocks of a bounded size,
however large it is, and the documents are mapped over: their texts are never
shuffled.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import cut_lineage

WINDOW = 13
GRAM = 8
SPAN = WINDOW - GRAM + 1

# Bytes of benchmark text that one broadcast block may hold.
BLOCK_BYTES = 32 << 20

# Contaminated: at least this share of a document's words lies in benchmark windows.
MIN_SHARE = 0.05

# Letters, digits and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

FOUND = "n_words long, spans array<struct<start:int,end:int>>, items array<long>"


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; only A-Z are lower-cased."""
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


def gram_hashes(hashed: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words, from the hashes of the words."""
    n = len(hashed) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashed[i : i + n] + np.uint64(1)
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def winnow(hashes: np.ndarray, span: int) -> np.ndarray:
    """Positions of the last smallest hash in every ``span`` neighbouring ones."""
    if len(hashes) < span:
        return np.zeros(0, np.int64)
    n = len(hashes) - span + 1
    best, at = hashes[:n].copy(), np.arange(n)
    for i in range(1, span):
        lower = hashes[i : i + n] <= best
        best[lower] = hashes[i : i + n][lower]
        at[lower] = np.flatnonzero(lower) + i
    return np.unique(at)


@dataclass
class BenchmarkIndex:
    """Distinct item texts, and where their fingerprints lie: ``places[length][hash]``."""

    texts: list[list[bytes]] = field(default_factory=list)
    ids: list[list[int]] = field(default_factory=list)
    places: dict[int, dict[int, list[tuple[int, int]]]] = field(default_factory=dict)


def hash_words(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, found), np.uint64, len(found))


def fingerprints(hashed: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes kept of runs of ``length`` words; all of them for short items."""
    hashes = gram_hashes(hashed, length if length < WINDOW else GRAM)
    at = winnow(hashes, SPAN) if length >= WINDOW else np.arange(len(hashes))
    return at, hashes[at]


def index_items(items: list[tuple[int | None, str | None]]) -> BenchmarkIndex:
    """An index of ``(item_id, text)`` rows; equal word sequences are held once."""
    by_text = defaultdict(set)
    for item, text in items:
        if found := words(text):
            by_text[tuple(found)].add(item)
    index = BenchmarkIndex()
    for number, (found, ids) in enumerate(by_text.items()):
        index.texts.append(list(found))
        index.ids.append(sorted(i for i in ids if i is not None))
        length = min(len(found), WINDOW)
        table = index.places.setdefault(length, defaultdict(list))
        for at, value in zip(*fingerprints(hash_words(index.texts[-1]), length)):
            table[int(value)].append((number, int(at)))
    index.places = {length: dict(table) for length, table in index.places.items()}
    return index


def extend(doc: list[bytes], p: int, item: list[bytes], q: int) -> tuple[int, int]:
    """The longest shared run of words around ``doc[p]`` and ``item[q]``, as a range of ``doc``."""
    start, end = p, p
    while start and q - (p - start) and doc[start - 1] == item[q - (p - start) - 1]:
        start -= 1
    while end < len(doc) and q + end - p < len(item) and doc[end] == item[q + end - p]:
        end += 1
    return start, end


def match_texts(texts: list[str | None], index: BenchmarkIndex) -> list[tuple[int, list, set]]:
    """Per text its word count, the ranges of words in windows, and the ids of items found."""
    split = [words(t) for t in texts]
    ends = np.cumsum([len(w) for w in split])
    hashed = hash_words([w for found in split for w in found])
    spans, items = [[] for _ in texts], [set() for _ in texts]
    for length, table in index.places.items():
        known = np.sort(np.fromiter(table, np.uint64, len(table)))
        at, value = fingerprints(hashed, length)
        hit = known[np.minimum(np.searchsorted(known, value), len(known) - 1)] == value
        seen: dict[tuple[int, int, int], int] = {}
        for position, h in zip(at[hit].tolist(), value[hit].tolist()):
            d = int(np.searchsorted(ends, position, "right"))
            p = position - int(ends[d]) + len(split[d])
            for number, q in table[h]:
                line = (d, number, p - q)
                if seen.get(line, -1) > p:
                    continue
                start, end = extend(split[d], p, index.texts[number], q)
                seen[line] = end
                if end - start >= length:
                    spans[d].append((start, end))
                    items[d].update(index.ids[number])
    return [(len(w), s, i) for w, s, i in zip(split, spans, items)]


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges without overlaps that cover the same positions."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def index_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[BenchmarkIndex]:
    """Indexes over ``benchmark``, each of about ``block_bytes`` of text; at least one."""
    rows = benchmark.select("item_id", "text").where("text is not null").distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // block_bytes) or 1
    for block in range(n):
        mine = rows.where(F.pmod(F.xxhash64("text"), F.lit(n)) == block)
        yield index_items([(r[0], r[1]) for r in mine.collect()])


def with_matches(
    docs: DataFrame, benchmark: DataFrame, text: Column, name: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` with a struct ``name``: ``n_words``, ``spans`` of words in windows, ``items`` found.

    NULL and empty texts have no words.  An item that occurs twice in
    ``benchmark`` is listed once; one without an id marks words but is not
    listed.
    """
    context = docs.sparkSession.sparkContext
    out = docs
    for i, index in enumerate(index_blocks(benchmark, block_bytes)):
        shared = context.broadcast(index)

        def run(texts: pd.Series, before: pd.DataFrame | None = None, shared=shared) -> pd.DataFrame:
            rows = []
            for start in range(0, len(texts), 200):
                rows += match_texts(texts.iloc[start : start + 200].tolist(), shared.value)
            if before is not None:
                old = zip(before["spans"], before["items"])
                rows = [
                    (n, s + [(r["start"], r["end"]) for r in spans], i | set(map(int, items)))
                    for (n, s, i), (spans, items) in zip(rows, old)
                ]
            return pd.DataFrame(
                [(n, [{"start": a, "end": b} for a, b in merge_ranges(s)], sorted(i)) for n, s, i in rows],
                columns=["n_words", "spans", "items"],
            )

        if i == 0:

            @F.pandas_udf(FOUND)
            def first(texts: pd.Series) -> pd.DataFrame:
                return run(texts)

            out = out.withColumn(name, first(text))
        else:

            @F.pandas_udf(FOUND)
            def further(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
                return run(texts, before)

            out = cut_lineage(out).withColumn(name, further(text, F.col(name)))
    return out


def is_contaminated(found: str) -> Column:
    """True if the matches in struct ``found`` cover ``MIN_SHARE`` of the document's words."""
    hit = words_hit(found)
    return (hit > 0) & (hit >= F.col(f"{found}.n_words") * F.lit(MIN_SHARE).cast("decimal(3,2)"))


def words_hit(found: str) -> Column:
    return F.aggregate(
        f"{found}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document how many words lie in benchmark windows, which items leaked, and the verdict."""
    rows = with_matches(docs.select("doc_id", "text"), benchmark, F.col("text"), "found")
    items = F.array_sort(F.col("found.items").cast("array<string>"))
    return rows.select(
        "doc_id",
        "found.n_words",
        words_hit("found").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        is_contaminated("found").alias("contaminated"),
        "found.spans",
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """:func:`contamination` of the ``documents`` below ``root`` by its ``benchmark``."""
    return contamination(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    found = "__benchmark_matches"
    return with_matches(docs, benchmark, F.col("text"), found).where(~is_contaminated(found)).drop(found)
