"""Documents scored by cross-entropy difference between two language models.

The target model is counted on documents known to be good, the background model
on the whole corpus.  Both are bigram models interpolated with unigrams, with
the same smoothing and one vocabulary, that of the corpus.  A document's score is
the mean over its tokens of target loss less background loss, in bits; the lower,
the more it reads like the target.  A document is always scored by what the other
documents say: its own words are taken out of both models first.

All words and word pairs are counted exactly, however many there are.  Texts are
packed into packets of a few megabytes.  A packet asks for the counts of its distinct
words and pairs, as sorted 64-bit hashes in one packed value per bucket of hashes.
Each bucket adds up what all packets have, and answers every packet in the order in
which it asked, so that answers need no hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import sized_broadcast
from starmart.session import store

# Weight of the bigram estimate, and what every word is counted beforehand.
PAIR_WEIGHT = 0.6
PRIOR_COUNT = 0.1

# Bytes of text in a packet, beyond which a new one begins; a longer text has a packet of its own.
PACKET_BYTES = 8 << 20

# Tokens in the corpus for each bucket of hashes.
BUCKET_TOKENS = 1 << 20

MIX = np.uint64(0x9E3779B97F4A7C15)

# Words have odd keys and pairs even ones.  This one stands for the start of a text.
START = np.uint64(1)
ODD = np.uint64(1)


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, those of equal weight side by side."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    """The numbers in ``data``, as :func:`pack` wrote them."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def pack_texts(docs: DataFrame) -> DataFrame:
    """One row per packet of texts, with the ``doc_id`` and ``target`` of ``docs``.

    Tokens are separated by white space, with A-Z lower-cased.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, good, lines, size = [], [], [], 0

        def packet() -> pa.RecordBatch:
            tokens = np.array([line.count(b" ") + 1 if line else 0 for line in lines])
            sums = [int(tokens.sum()), int(tokens[np.array(good, bool)].sum())]
            texts = zstandard.compress(b"\n".join(lines), 3)
            columns = [pa.array([ids], pa.list_(id_kind)), pa.array([good]), pa.array([texts]), *(pa.array([s]) for s in sums)]
            return pa.RecordBatch.from_arrays(columns, ["doc_ids", "good", "texts", "tokens", "target_tokens"])

        for batch in batches:
            id_kind = batch.column(0).type
            for doc_id, target, text in zip(*(batch.column(i) for i in range(3))):
                line = b" ".join((text.as_py() or "").encode("utf-8", "replace").lower().split())
                if lines and size + len(line) > PACKET_BYTES:
                    yield packet()
                    ids, good, lines, size = [], [], [], 0
                ids.append(doc_id.as_py())
                good.append(target.as_py())
                lines.append(line)
                size += len(line)
        if lines:
            yield packet()

    kind = f"doc_ids array<{id_type}>, good array<boolean>, texts binary, tokens long, target_tokens long"
    return docs.select("doc_id", "target", "text").mapInArrow(run, kind).withColumn("packet", F.monotonically_increasing_id())


@dataclass(frozen=True)
class Tokens:
    """The tokens of a packet: text numbers, and places of their keys among the packet's sorted distinct ``keys``."""

    keys: np.ndarray
    text: np.ndarray
    pair: np.ndarray
    word: np.ndarray
    before: np.ndarray
    sizes: np.ndarray
    start: int


def read_tokens(texts: bytes) -> Tokens:
    """Tokens of the texts in a packet; what stands before the first token of a text is ``START``."""
    split = [line.split() for line in zstandard.decompress(texts).split(b"\n")]
    sizes = np.array([len(s) for s in split], np.int64)
    total = int(sizes.sum())
    words = np.fromiter((xxhash.xxh64_intdigest(w) for s in split for w in s), np.uint64, total) | ODD
    del split
    opens = (np.cumsum(sizes) - sizes)[sizes > 0]
    before = np.append(START, words[:-1])[:total]
    before[opens] = START
    keys, place = np.unique(np.concatenate([(before * MIX ^ words) & ~ODD, words, [START]]), return_inverse=True)
    before = np.append(place[-1], place[total:-2])[:total]
    before[opens] = place[-1]
    return Tokens(keys, np.repeat(np.arange(len(sizes)), sizes), place[:total], place[total:-1], before, sizes, int(place[-1]))


def key_counts(packets: DataFrame, buckets: int) -> DataFrame:
    """Per ``packet`` and ``bucket`` the distinct ``keys`` and how often target and background have them."""
    shift = np.uint64(64 - (buckets.bit_length() - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packet, good, texts in zip(*(batch.column(i) for i in range(3))):
                found = read_tokens(texts.as_py())
                good = np.array(good.as_py(), bool)
                seen = np.concatenate([found.pair, found.word])
                background = np.bincount(seen, minlength=len(found.keys))
                target = np.bincount(seen[np.tile(good[found.text], 2)], minlength=len(found.keys))
                background[found.start] = (found.sizes > 0).sum()
                target[found.start] = (found.sizes[good] > 0).sum()
                bucket = found.keys >> shift if buckets > 1 else np.zeros(len(found.keys), np.uint64)
                first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
                parts = list(zip(first, np.append(first[1:], len(bucket))))
                columns = [
                    pa.array([packet.as_py()] * len(parts), pa.int64()), pa.array(bucket[first].astype(np.int64)),
                    pa.array([pack(np.diff(found.keys[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary()),
                    *(pa.array([pack(n[a:b]) for a, b in parts], pa.binary()) for n in (target, background)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["packet", "bucket", "keys", "target", "background"])

    kind = "packet long, bucket long, keys binary, target binary, background binary"
    return packets.select("packet", "good", "texts").mapInArrow(run, kind)


def add_up(table: pa.Table) -> pa.Table:
    """One bucket's counts over all packets, for each packet in the order of its keys.

    ``words`` is the number of distinct words in the bucket, on its first row only.
    """
    asked = [np.cumsum(unpack(k.as_py()), dtype=np.uint64) for k in table["keys"]]
    ends = np.cumsum([len(a) for a in asked])[:-1]
    keys, place = np.unique(np.concatenate(asked), return_inverse=True)
    answers = []
    for model in ("target", "background"):
        counts = np.concatenate([unpack(c.as_py()) for c in table[model]])
        sums = np.bincount(place, counts).astype(np.int64)
        answers.append(pa.array([pack(part) for part in np.split(sums[place], ends)], pa.binary()))
    words = np.zeros(len(asked), np.int64)
    words[0] = ((keys & ODD == ODD) & (keys != START)).sum()
    columns = [table["packet"], table["bucket"], *answers, pa.array(words)]
    return pa.table(columns, ["packet", "bucket", "target", "background", "words"])


def own_counts(place: np.ndarray, found: Tokens) -> np.ndarray:
    """For every token, how often its text has the key at ``place``."""
    _, same, counts = np.unique(found.text * len(found.keys) + place, return_inverse=True, return_counts=True)
    return counts[same]


def mean_losses(found: Tokens, good: np.ndarray, counts: dict[str, np.ndarray], totals: dict[str, int], vocabulary: int) -> dict[str, np.ndarray]:
    """Mean bits per token that each model needs for every text of a packet, the text itself taken out."""
    own_pair, own_word = own_counts(found.pair, found), own_counts(found.word, found)
    own_first = np.append(1, own_word[:-1])[: len(own_word)]
    own_first[found.before == found.start] = 1
    losses = {}
    for model, count in counts.items():
        counted = np.ones(len(good), np.int64) if model == "background" else good.astype(np.int64)
        own = counted[found.text]
        total = (totals[model] - counted * found.sizes)[found.text]
        first = count[found.before] - own * own_first
        alone = (count[found.word] - own * own_word + PRIOR_COUNT) / (total + PRIOR_COUNT * max(vocabulary, 1))
        weight = np.where(first > 0, PAIR_WEIGHT, 0.0)
        bits = -np.log2(weight * (count[found.pair] - own * own_pair) / np.maximum(first, 1) + (1 - weight) * alone)
        losses[model] = np.bincount(found.text, bits, minlength=len(good)) / np.maximum(found.sizes, 1)
    return losses


def cross_entropy_difference(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` for every row of ``docs``.

    ``target_ids`` has the ``doc_id`` of documents that make up the target;
    without any, the target model knows no word better than another.  A text
    without tokens has NULL losses and score.  Repeated rows are all counted,
    and each is scored by all others; other columns are left out.
    """
    good = target_ids.select("doc_id", F.lit(True).alias("target")).distinct()
    marked = docs.select("doc_id", "text").join(sized_broadcast(good), "doc_id", "left")
    packets = store(pack_texts(marked.withColumn("target", F.coalesce("target", F.lit(False)))), "packed-texts")
    sums = packets.agg(F.sum("tokens"), F.sum("target_tokens")).first()
    totals = {"background": sums[0] or 0, "target": sums[1] or 0}
    buckets = 1 << (totals["background"] // BUCKET_TOKENS).bit_length()
    answer = "packet long, bucket long, target binary, background binary, words long"
    answers = store(key_counts(packets, buckets).groupBy("bucket").applyInArrow(add_up, answer), "word-counts")
    vocabulary = answers.agg(F.sum("words")).first()[0] or 0

    def score(packet: pa.Table, answered: pa.Table) -> pa.Table:
        answered = answered.sort_by("bucket")
        found = read_tokens(packet["texts"][0].as_py())
        good = np.array(packet["good"][0].as_py(), bool)
        counts = {m: np.concatenate([unpack(c.as_py()) for c in answered[m]]).astype(np.int64) for m in totals}
        losses = mean_losses(found, good, counts, totals, vocabulary)
        empty = found.sizes == 0
        columns = [packet["doc_ids"].combine_chunks().flatten(), pa.array(found.sizes)]
        columns += [pa.array(losses[m], mask=empty) for m in ("target", "background")]
        return pa.table(columns, ["doc_id", "n_tokens", "target_loss", "background_loss"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = (
        packets.select("packet", "doc_ids", "good", "texts").groupBy("packet")
        .cogroup(answers.drop("words").groupBy("packet"))
        .applyInArrow(score, f"doc_id {id_type}, n_tokens long, target_loss double, background_loss double")
    )
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the ``documents`` below ``root``; those that ``labels`` gives quality 1 are the target."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return cross_entropy_difference(spark.read.parquet(f"{root}/documents.parquet"), labels.where("quality = 1"))
