"""Removal of passages that repeat what an earlier document says.

Every byte string of ``length`` bytes that also starts in a document with a
smaller id is removed, overlaps included.  To find them, suffixes of all
documents are sorted as far as ``length`` bytes, block by block.

Suffixes that repeat nothing are left out beforehand.  The key of a suffix is the
smallest hash among the strings of about half the ``length`` in its beginning, so
equal beginnings have equal keys, and a suffix whose key no other document has is
unique.  Neighbours in a text mostly share a key, so keys take far less space
than the suffixes.

A suffix belongs to the bucket of the smallest hashed ``SEED``-byte string in its first
``length`` bytes, so equal beginnings share a bucket, and so do most neighbours
in a text: they travel together as one segment of it.  Common strings come last
in that choice, so none of them fills a bucket.  One bucket is sorted at
a time, in blocks: by the first and last 8 bytes, then, where these tie, by ranks computed
before for a difference cover of the bucket's positions.  Any two suffixes have
a common small shift into the cover, so one comparison of ranks settles a tie of
any length.  The smallest document id among equal beginnings decides.

Segments that a task has seen in an earlier document are settled on the spot.
A passage that a third of all documents share thus reaches its bucket once per
batch of documents, not once per document.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTH = 50

# Bytes hashed to choose a suffix's bucket: one 64-bit word.
SEED = 8

# An 8-byte string that occurs more often than this is common: it chooses a bucket only where
# no rarer one can.  Occurrences are counted in one document of so many.
COMMON = 1 << 18
COUNTED = 64

# Bytes of text handled at once by a task, and per bucket.
BATCH_BYTES = 3 << 20
BUCKET_BYTES = 8 << 20

# Bytes of a batch that are cut into segments at once: each takes dozens of bytes meanwhile.
STRETCH_BYTES = 1 << 18

# Bytes of text whose keys are compared at once.
KEYED_BYTES = 32 << 20

# Blocks that a bucket is sorted in, one at a time, to bound memory.
BLOCKS = 8

# A difference cover of period 8: any two positions have a common shift below 8
# that takes both of them into it.
PERIOD = 8
COVER = (0, 1, 2, 4)

NO_ID = np.iinfo(np.int64).max
MIX = np.uint64(0x9E3779B97F4A7C15)


def byte_words(data: bytes, kind: str) -> np.ndarray:
    """The 8 bytes from every position of ``data`` on, as numbers of the byte order in ``kind``.

    The numbers overlap in ``data`` itself, so they take no memory.
    """
    return np.ndarray(len(data) - 7, kind, data, strides=(1,))


def seed_hashes(data: bytes, size: int = SEED) -> np.ndarray:
    """A hash of the ``size`` bytes, a multiple of 8, from every position of ``data`` on."""
    words, n = byte_words(data, "<u8"), len(data) - size + 1
    mixed = words[:n] * MIX
    for at in range(8, size, 8):
        mixed ^= mixed >> np.uint64(29)
        mixed ^= words[at : at + n]
        mixed *= MIX
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def demoted(hashes: np.ndarray, common: np.ndarray | None) -> np.ndarray:
    """``hashes`` without their top bit, which is set for those marked in the table ``common`` alone."""
    if common is None:
        return hashes >> np.uint64(1)
    return (hashes >> np.uint64(1)) | (common[hashes & np.uint64(len(common) - 1)].astype(np.uint64) << np.uint64(63))


def spread(least: np.ndarray, words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Bucket hashes of the suffixes at ``at``: ``least``, or their first and last 8 bytes if all seeds are common."""
    crowded = np.flatnonzero(least >> np.uint64(63))
    if len(crowded):
        ends = (words[at[crowded]] * MIX) ^ words[at[crowded] + length - 8]
        least[crowded] = (ends * MIX) >> np.uint64(1)
    return least


def sliding_min(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every ``span`` neighbouring values."""
    n, width = len(values) - span + 1, 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:n], values[span - width : span - width + n])


def segments(
    texts: list[bytes], length: int, common: np.ndarray | None = None, seed: int = SEED
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined texts, and text number, start, end and bucket hash of each segment.

    A segment holds the first ``length`` bytes of one or more neighbouring
    suffixes of one text.  ``seed`` is the length of the strings that choose the bucket.
    """
    joined = b"".join(texts)
    stops = np.cumsum([len(t) for t in texts])
    found = []
    for start in range(0, len(joined) - length + 1, STRETCH_BYTES):
        part = joined[start : start + STRETCH_BYTES + length - 1]
        least = sliding_min(demoted(seed_hashes(part, seed), common), length - seed + 1)
        at = np.arange(start, start + len(least))
        owner = np.searchsorted(stops, at, "right")
        whole = np.flatnonzero(at + length <= stops[owner])
        bucket = spread(least[whole], byte_words(part, "<u8"), whole, length)
        at, owner = at[whole], owner[whole]
        first = np.flatnonzero(np.append(True, (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1]))[: len(at)])
        found.append((owner[first], at[first], bucket[first]))
    owner, at, bucket = map(np.concatenate, zip(*found))
    # A segment may go on from one stretch to the next.
    first = np.flatnonzero(np.append(True, (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1])))
    owner, at, bucket = owner[first], at[first], bucket[first]
    goes_on = np.append(owner[1:] == owner[:-1], False)
    end = np.where(goes_on, np.append(at[1:], 0) + length - 1, stops[owner])
    return joined, owner, at, end, bucket


def keyed_segments(
    texts: list[bytes], length: int, bits: int
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined texts, and text number, start, end and key (of so many ``bits``) of each segment with one key."""
    joined, owner, start, end, key = segments(texts, length, seed=length // 16 * 8)
    return joined, owner, start, end, (key & np.uint64((1 << bits) - 1)).view(np.int64)


def run_edges(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of set ``flags`` with one owner open and where they close."""
    joins = flags[1:] & flags[:-1] & (owner[1:] == owner[:-1])
    return flags & ~np.append(False, joins), flags & ~np.append(joins, False)


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the distinct ones."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.uint32)
    ranks[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
    return ranks


def paired(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Two ranks below 2^32 as one key that sorts like the pair."""
    return (first.astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64)


def cover_ranks(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the ``length`` bytes from the positions ``at`` on, which lie in the cover.

    ``words`` has the rank of the 8 bytes from every position on.  Shifts by
    multiples of the period stay in the cover, so the ranks of short strings
    combine to those of longer ones.  Other positions hold no meaningful rank.
    """
    ranks, width = words.copy(), 8
    while width < length:
        step = min(width, (length - width) // PERIOD * PERIOD)
        rest = ranks[at + step] if step else words[at + length - 8]
        ranks[at] = dense_ranks(paired(ranks[at], rest))
        width = width + step if step else length
    return ranks


def shared_keys(keys: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """The places, ascending, of keys that occur in more than one document."""
    order = np.argsort(keys)
    keys, documents = keys[order], documents[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    shared = np.minimum.reduceat(documents, first) != np.maximum.reduceat(documents, first)
    return np.sort(order[np.repeat(shared, np.diff(np.append(first, len(keys))))])


def common_shift(a: int, b: int) -> int:
    """The least shift that takes positions of the classes ``a`` and ``b`` (modulo the period) into the cover."""
    return next(s for s in range(PERIOD) if (a + s) % PERIOD in COVER and (b + s) % PERIOD in COVER)


def earliest_documents(ends: np.ndarray, ranks: np.ndarray, at: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """The smallest document id among equal suffixes, for each of the suffixes at ``at``.

    ``ends`` ranks their first and last 8 bytes, ``ranks`` are those of the cover.
    Suffixes are sorted within each class of positions; two classes are then
    merged by the cover ranks at their common shift.
    """
    members, heads, groups, least = [], [], [], []
    for c in range(PERIOD):
        mine = np.flatnonzero(at % PERIOD == c)
        keys = paired(ends[mine], ranks[at[mine] + common_shift(c, c)])
        order = np.argsort(keys)
        mine, keys = mine[order], keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        first = np.flatnonzero(new)
        members.append(mine)
        heads.append(mine[first])
        groups.append(np.cumsum(new) - 1)
        least.append(np.minimum.reduceat(documents[mine], first) if len(first) else documents[mine])
    for a in range(PERIOD):
        for b in range(a + 1, PERIOD):
            if not len(heads[a]) or not len(heads[b]):
                continue
            shift = common_shift(a, b)
            left = paired(ends[heads[a]], ranks[at[heads[a]] + shift])
            right = paired(ends[heads[b]], ranks[at[heads[b]] + shift])
            place = np.minimum(np.searchsorted(right, left), len(right) - 1)
            equal = np.flatnonzero(right[place] == left)
            place = place[equal]
            least[a][equal] = least[b][place] = np.minimum(least[a][equal], least[b][place])
    earliest = np.empty(len(at), documents.dtype)
    for mine, group, low in zip(members, groups, least):
        earliest[mine] = low[group]
    return earliest


def repeated_ranges(
    data: bytes, sizes: np.ndarray, documents: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment number, start and end (within the segment) of what earlier documents hold too.

    ``data`` has the segments one after another, ``sizes`` their lengths.
    A suffix whose first and last 8 bytes no other document has together is
    unique and leaves early; the others are sorted.
    """
    counts = sizes - length + 1
    segment = np.repeat(np.arange(len(sizes), dtype=np.int32), counts)
    starts = np.cumsum(sizes) - sizes
    at = np.arange(len(segment), dtype=np.int32)
    at += (starts - np.cumsum(counts) + counts).astype(np.int32)[segment]
    documents = np.unique(documents, return_inverse=True)[1].astype(np.int32)
    words = byte_words(data + bytes(length), ">u8")
    keys = words[at].astype(np.uint64)
    keys *= MIX
    keys ^= words[length - 8 :][at]
    tied = shared_keys(keys, documents[segment])
    del keys
    removed = np.zeros(len(at), bool)
    if len(tied):
        documents, suffixes = documents[segment[tied]], at[tied]
        used = np.zeros(len(data) + 1, np.int8)
        used[suffixes] = 1
        used[suffixes + length] -= 1
        used = np.flatnonzero(np.cumsum(used, dtype=np.int32))
        ranks = np.zeros(len(words), np.uint32)
        ranks[used] = dense_ranks(words[used])
        ends = dense_ranks(paired(ranks[suffixes], ranks[suffixes + length - 8]))
        ranks = cover_ranks(ranks, used[np.isin(used % PERIOD, COVER)], length - PERIOD + 1)
        removed[tied] = documents > earliest_documents(ends, ranks, suffixes, documents)
    edge = removed & ~np.append(False, removed[:-1] & (segment[1:] == segment[:-1]))
    stop = removed & ~np.append(removed[1:] & (segment[1:] == segment[:-1]), False)
    return segment[edge], at[edge] - starts[segment[edge]], at[stop] - starts[segment[stop]] + length


def first_documents(parts: list[bytes], documents: np.ndarray) -> np.ndarray:
    """For each segment, the first document with an equal one; ``documents`` ascend."""
    seen: dict[bytes, int] = {}
    return np.array([seen.setdefault(p, d) for p, d in zip(parts, documents.tolist())], np.int64)


def pack(texts: list[bytes], documents: np.ndarray, twins: np.ndarray, starts: np.ndarray, blocks: np.ndarray) -> bytes:
    """Segments with their document ids, twins, positions and blocks, compressed; small differences compress best."""
    columns = [np.diff(documents, prepend=0), twins, starts, np.array([len(t) for t in texts]), blocks]
    planes = b"".join(c.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns)
    return zstandard.ZstdCompressor(level=3).compress(struct.pack("<q", len(texts)) + planes + b"".join(texts))


def unpack(payload: bytes) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segment bytes, document ids, twins, positions, lengths and blocks from :func:`pack`."""
    raw = zstandard.ZstdDecompressor().decompress(payload)
    n = struct.unpack_from("<q", raw)[0]
    planes = np.frombuffer(raw, np.uint8, 40 * n, 8).reshape(5, 8, n)
    documents, twins, starts, sizes, blocks = (np.ascontiguousarray(p.T).view("<i8").ravel() for p in planes)
    return raw[8 + 40 * n :], np.cumsum(documents), twins, starts, sizes, blocks


def pack_keys(keys: np.ndarray, documents: np.ndarray, twins: np.ndarray) -> bytes:
    """Ascending keys with their document ids and twins, compressed."""
    columns = [np.diff(keys, prepend=0), documents, twins]
    planes = b"".join(c.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns)
    return zstandard.ZstdCompressor(level=3).compress(planes)


def unpack_keys(payload: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, document ids and twins from :func:`pack_keys`."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(payload), np.uint8)
    keys, documents, twins = (np.ascontiguousarray(p.T).view("<i8").ravel() for p in planes.reshape(3, 8, -1))
    return np.cumsum(keys), documents, twins


KEYS = "id long, twin long, key long"
RANGES = "bucket int, payload binary, id long, twin long, start long, end long"


def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of about ``BATCH_BYTES`` of text at a time, in order of their ids."""
    for frame in frames:
        sizes = frame["text"].map(len).cumsum().to_numpy() // BATCH_BYTES
        for _, part in frame.groupby(sizes, sort=False):
            yield part.sort_values("id", kind="stable")


def common_seeds(rows: DataFrame) -> np.ndarray | None:
    """A table that marks, by their lowest bits, the hashes of common 8-byte strings in ``text``; None without any.

    Rarer strings with the same lowest bits are marked too, which does no harm.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches(frames):
            joined = b"".join(t.encode("utf-8", "replace") for t in batch["text"])
            if len(joined) >= SEED:
                seeds, n = np.unique(seed_hashes(joined), return_counts=True)
                yield pd.DataFrame({"seed": seeds.view(np.int64), "n": n})

    some = rows.where(F.pmod(F.xxhash64("id", "twin"), F.lit(COUNTED)) == 0)
    counts = some.mapInPandas(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") * COUNTED > COMMON).select("seed").toPandas()["seed"].to_numpy(np.int64)
    if not len(found):
        return None
    table = np.zeros(1 << (64 * len(found)).bit_length(), bool)
    table[found.view(np.uint64) & np.uint64(len(table) - 1)] = True
    return table


def long_texts(batch: pd.DataFrame, length: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The texts of at least ``length`` bytes, with their document ids and twins."""
    texts = [t.encode("utf-8", "replace") for t in batch["text"]]
    keep = [i for i, t in enumerate(texts) if len(t) >= length]
    return [texts[i] for i in keep], batch["id"].to_numpy()[keep], batch["twin"].to_numpy()[keep]


def text_starts(texts: list[bytes]) -> np.ndarray:
    """Where each text starts in the joined ones."""
    sizes = np.array([len(t) for t in texts])
    return np.cumsum(sizes) - sizes


def deal_keys(frames: Iterator[pd.DataFrame], buckets: int, length: int, bits: int) -> Iterator[pd.DataFrame]:
    """Packed keys for every bucket, and those of each text already known to be in several documents."""
    for batch in batches(frames):
        texts, ids, twins = long_texts(batch, length)
        if not texts:
            continue
        _, owner, _, _, keys = keyed_segments(texts, length, bits)
        order = np.argsort(keys, kind="stable")
        keys, owner = keys[order], owner[order]
        once = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))
        keys, documents, twins = keys[once], ids[owner[once]], twins[owner[once]]
        shared = np.zeros(len(keys), bool)
        shared[shared_keys(keys, documents)] = True
        known = pd.DataFrame({"id": documents[shared], "twin": twins[shared], "key": keys[shared]})
        yield known.assign(bucket=-1 - known["id"] % buckets, payload=None)
        # Of a key in several documents, the first one tells the other batches.
        sent = ~shared | np.append(True, keys[1:] != keys[:-1])
        keys, documents, twins = keys[sent], documents[sent], twins[sent]
        target = keys // (1 + (1 << bits) // buckets)
        cuts = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
        stops = np.append(cuts, len(keys))[1:]
        packed = [pack_keys(keys[a:b], documents[a:b], twins[a:b]) for a, b in zip(cuts, stops)]
        yield pd.DataFrame({"bucket": target[cuts], "payload": packed, "id": 0, "twin": 0, "key": 0})


def match_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The keys of each text that other documents have too, from rows sorted by bucket; one bucket in memory at a time."""
    held: list[bytes] = []
    current = None

    def settle() -> pd.DataFrame:
        keys, documents, twins = map(np.concatenate, zip(*map(unpack_keys, held)))
        held.clear()
        shared = shared_keys(keys, documents)
        return pd.DataFrame({"id": documents[shared], "twin": twins[shared], "key": keys[shared]})

    for frame in frames:
        yield frame.loc[frame["bucket"] < 0, ["id", "twin", "key"]]
        for bucket, payload in zip(frame["bucket"], frame["payload"]):
            if bucket < 0:
                continue
            if bucket != current and held:
                yield settle()
            current = bucket
            held.append(payload)
    if held:
        yield settle()


def deal_segments(
    frames: Iterator[pd.DataFrame], buckets: int, length: int, common: np.ndarray | None, bits: int
) -> Iterator[pd.DataFrame]:
    """Packed segments for every bucket, and ranges already known to repeat an earlier document.

    Only stretches with the keys in ``keys``, which other documents have too, are cut into segments.
    """
    for batch in batches(frames):
        texts, ids, twins = long_texts(batch, length)
        shared = np.unique(np.concatenate(batch["keys"].to_list()))
        joined, owner, start, end, keys = keyed_segments(texts, length, bits)
        opens, closes = run_edges(np.isin(keys, shared), owner)
        owner, start, end = owner[opens], start[opens], end[closes]
        skipped = start - text_starts(texts)[owner]
        texts, ids, twins = [joined[a:b] for a, b in zip(start.tolist(), end.tolist())], ids[owner], twins[owner]
        joined, owner, start, end, bucket = segments(texts, length, common)
        offset = (text_starts(texts) - skipped)[owner]
        documents, twins = ids[owner], twins[owner]
        parts = [joined[a:b] for a, b in zip(start.tolist(), end.tolist())]
        known = first_documents(parts, documents) < documents
        # Neighbouring segments overlap, so those known in a row are one range.
        opens, closes = run_edges(known, owner)
        yield pd.DataFrame(
            {
                "bucket": -1 - (documents[opens] % buckets), "payload": None, "id": documents[opens],
                "twin": twins[opens], "start": (start - offset)[opens], "end": (end - offset)[closes],
            }
        )
        left = np.flatnonzero(~known)
        target = (bucket[left] % np.uint64(buckets)).astype(np.int64)
        left = left[np.argsort(target, kind="stable")]
        target = np.sort(target)
        # What chose the bucket also chooses the block, so equal beginnings share both.
        block = ((bucket * MIX) >> np.uint64(32)) % np.uint64(BLOCKS)
        cuts = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
        rows = [
            (int(target[a]), pack([parts[i] for i in some], documents[some], twins[some], (start - offset)[some], block[some]))
            for a, some in zip(cuts, np.split(left, cuts[1:]))
        ]
        out = pd.DataFrame(rows, columns=["bucket", "payload"])
        yield out.assign(id=0, twin=0, start=0, end=0)


def sort_buckets(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Ranges that repeat an earlier document, from rows sorted by bucket; one bucket in memory at a time."""
    held: list[bytes] = []
    current = None

    def settle() -> Iterator[pd.DataFrame]:
        texts, *columns = zip(*map(unpack, held))
        held.clear()
        documents, twins, starts, sizes, block = map(np.concatenate, columns)
        text, ends, order = b"".join(texts), np.cumsum(sizes), np.argsort(documents, kind="stable")
        del texts
        block = block[order]
        begins, ends = (ends - sizes)[order], ends[order]
        documents, twins, starts = documents[order], twins[order], starts[order]
        for number in range(BLOCKS):
            mine = np.flatnonzero(block == number)
            parts = [text[a:b] for a, b in zip(begins[mine].tolist(), ends[mine].tolist())]
            known = first_documents(parts, documents[mine]) < documents[mine]
            whole, mine = mine[known], mine[~known]
            yield pd.DataFrame(
                {
                    "id": documents[whole], "twin": twins[whole],
                    "start": starts[whole], "end": (starts + ends - begins)[whole],
                }
            )
            if len(mine):
                joined = b"".join(p for p, k in zip(parts, known.tolist()) if not k)
                segment, a, b = repeated_ranges(joined, (ends - begins)[mine], documents[mine], length)
                segment = mine[segment]
                yield pd.DataFrame(
                    {
                        "id": documents[segment], "twin": twins[segment],
                        "start": starts[segment] + a, "end": starts[segment] + b,
                    }
                )

    for frame in frames:
        yield frame.loc[frame["bucket"] < 0, ["id", "twin", "start", "end"]]
        for bucket, payload in zip(frame["bucket"], frame["payload"]):
            if bucket < 0:
                continue
            if bucket != current and held:
                yield from settle()
            current = bucket
            held.append(payload)
    if held:
        yield from settle()


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__id``, which orders documents, and ``__twin``, which tells texts with one id apart.

    A twin is the hash of the text where ids are missing or have several
    texts, otherwise 0, which takes no space in segments.
    """
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("a"), F.max(text).alias("b"))
    twin = F.lit(0).cast("long") if ids.where("a != b").isEmpty() else text
    return docs.withColumns(
        {
            "__id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
            "__twin": F.when(F.col("doc_id").isNull(), text).otherwise(twin),
        }
    )


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id``, ``twin`` and ``ranges`` (byte positions) of what each text repeats from earlier documents.

    ``docs`` comes from :func:`with_keys`.  Texts that repeat nothing have no
    row.  A NULL id counts as the largest, and rows that share an id take
    nothing from each other.  ``length`` is at least 16.
    """
    if length < 2 * PERIOD:
        raise ValueError(f"length must be at least {2 * PERIOD}, not {length}")
    rows = docs.select(
        F.col("__id").alias("id"), F.col("__twin").alias("twin"), F.coalesce("text", F.lit("")).alias("text")
    )
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    # Fewer bytes than this hold no common string.
    common = common_seeds(rows) if total > COMMON else None
    # With 64 values for every byte of text, few keys are equal by chance.
    bits = min(63, int(total).bit_length() + 6)
    groups = 1 + total // KEYED_BYTES
    keys = (
        rows.mapInPandas(lambda frames: deal_keys(frames, groups, length, bits), f"bucket int, payload binary, {KEYS}")
        .repartition(int(groups), "bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(match_keys, KEYS)
        .groupBy(F.col("id").alias("__id"), F.col("twin").alias("__twin"))
        .agg(F.collect_list("key").alias("__keys"))
    )
    names = {"__id": "id", "__twin": "twin", "text": "text", "__keys": "keys"}

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        some = (frame[list(names)].rename(columns=names) for frame in frames)
        return deal_segments(some, buckets, length, common, bits)

    # All columns stay, so that Spark shuffles the texts once for this join and for that in without_repeats.
    dealt = docs.join(keys, ["__id", "__twin"]).mapInPandas(deal, RANGES)
    found = (
        dealt.repartition(int(buckets), "bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(lambda frames: sort_buckets(frames, length), "id long, twin long, start long, end long")
    )
    return found.groupBy("id", "twin").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def cut(data: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``data`` without ``ranges``, and how many separate runs were removed."""
    kept, at, runs = [], 0, 0
    last = -1
    for start, end in sorted(ranges):
        if end <= last:
            continue
        if start > last:
            runs += 1
            kept.append(data[at:start])
        at = last = end
    kept.append(data[at:])
    return b"".join(kept), runs


def without_repeats(docs: DataFrame, length: int = LENGTH, kind: str = "binary") -> DataFrame:
    """``docs`` with a struct ``__cut``: ``kept`` is the text left, ``size`` its bytes, and ``runs`` how many were removed.

    ``kept`` is of the type ``kind``; as a string it lacks characters that were cut in half.
    """
    keyed = with_keys(docs)
    ranges = find_repeats(keyed, length).select(
        F.col("id").alias("__id"), F.col("twin").alias("__twin"), F.col("ranges").alias("__ranges")
    )
    joined = keyed.join(ranges, ["__id", "__twin"], "left")

    @F.pandas_udf(f"kept {kind}, size long, runs long")
    def cut_texts(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, removed):
            kept, runs = cut(text.encode("utf-8", "replace"), [] if found is None else [(x["start"], x["end"]) for x in found])
            rows.append((kept.decode("utf-8", "ignore") if kind == "string" else kept, len(kept), runs))
        return pd.DataFrame(rows, columns=["kept", "size", "runs"])

    # Spark would copy a deterministic function into every filter and column that uses its result, and each
    # copy has a Python worker of its own in every task.
    cut_column = cut_texts.asNondeterministic()(F.coalesce("text", F.lit("")), F.col("__ranges"))
    return joined.select(*docs.columns, cut_column.alias("__cut"))


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document its bytes, how many were removed in how many runs, and a digest of the rest.

    NULL and empty texts have no bytes.  Other columns are left out.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return without_repeats(docs.select("doc_id", "text"), length).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.col("__cut.size")).alias("n_removed"),
        F.col("__cut.runs").alias("n_spans"),
        F.sha2("__cut.kept", 256).alias("kept_sha256"),
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """:func:`repeated_passages` of the ``documents`` below ``root``."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; characters cut in half go with them.

    Documents of which nothing is left are dropped, those that were empty before stay.
    """
    left = without_repeats(docs, length, "string")
    text = F.when(F.col("__cut.runs") > 0, F.col("__cut.kept")).otherwise(F.col("text"))
    return left.where((F.col("__cut.size") > 0) | (F.col("__cut.runs") == 0)).select(
        *(text.alias(c) if c == "text" else F.col(c) for c in docs.columns)
    )
