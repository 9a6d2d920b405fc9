"""Byte-pair encoding of whole documents into token ids, and decoding back to text.

The merge table of a byte-level tokenizer file is read once and broadcast: it
is a fixed vocabulary, whatever the size of the corpus.  Texts are split into
pieces (a word with its leading space, a number, punctuation, white space).
A piece is held as a contiguous array of parts, one per byte at first, beside
an array with the merge rank of every adjacent pair.  The smallest rank is
merged, the boundary between its two parts deleted, and the two neighbouring
ranks refreshed, until no pair has a rank.  Most pieces are short, so scanning the
array beats keeping a heap; only very long ones have one.  Frequent pieces come from
a bounded cache.

Encoding is a map over documents: no shuffle, and no text leaves its task.
"""

from __future__ import annotations

import gc
import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How byte-level vocabularies split text before merging.
PIECE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# A merge is one number, its rank above the id of the token it makes, so the smallest has the lowest rank.
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1
NO_MERGE = 1 << 62

# Scanning takes time that grows with the square of a piece's length.  From so many letters on, a heap finds
# the next merge.
LONG_PIECE = 500

# Pieces in the younger half of a Python worker's cache.  When it is full it becomes the older half,
# and whatever is not used again goes.
CACHED_PIECES = 150_000


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, ids of single bytes, merges by pair of ids, and special tokens."""

    token_bytes: list[bytes]
    byte_ids: list[int]
    merges: dict[int, int]
    special: dict[str, int]


def printable_bytes() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte value.

    Printable characters stand for themselves; the other bytes take the
    characters from code point 256 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a byte-level BPE ``tokenizer.json`` file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, to_byte = spec["model"], printable_bytes()
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ids = model["vocab"]
    token_bytes = [b""] * (1 + max([*ids.values(), *special.values()]))
    for token, i in ids.items():
        if token not in special:
            token_bytes[i] = bytes(to_byte[c] for c in token)
    for token, i in special.items():
        token_bytes[i] = token.encode()
    by_byte = [0] * 256
    for char, b in to_byte.items():
        by_byte[b] = ids[char]
    merges = {}
    for rank, pair in enumerate(model["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges[ids[left] << ID_BITS | ids[right]] = rank << ID_BITS | ids[left + right]
    return Vocabulary(token_bytes, by_byte, merges, special)


class Encoder:
    """Encodes texts with a vocabulary; one per Python worker and task."""

    def __init__(self, vocabulary: Vocabulary, cached_pieces: int = CACHED_PIECES):
        self.vocabulary = vocabulary
        self.cached_pieces = cached_pieces
        self.cache: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.split = regex.compile(PIECE).findall
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        merge_of = self.vocabulary.merges.get
        parts = [self.vocabulary.byte_ids[b] for b in piece]
        found = [merge_of(a << ID_BITS | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while found and (best := min(found)) != NO_MERGE:
            i = found.index(best)
            parts[i] = best & ID_MASK
            del parts[i + 1], found[i]
            if i:
                found[i - 1] = merge_of(parts[i - 1] << ID_BITS | parts[i], NO_MERGE)
            if i < len(found):
                found[i] = merge_of(parts[i] << ID_BITS | parts[i + 1], NO_MERGE)
        return parts

    def merge_long(self, piece: bytes) -> list[int]:
        """The ids that :meth:`merge` gives, with the possible merges in a heap."""
        merge_of = self.vocabulary.merges.get
        parts: list[int | None] = [self.vocabulary.byte_ids[b] for b in piece]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        found = [merge_of(a << ID_BITS | b, NO_MERGE) for a, b in zip(parts, parts[1:])] + [NO_MERGE]
        heap = [(merge, i) for i, merge in enumerate(found) if merge != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            merge, i = heapq.heappop(heap)
            if found[i] != merge:
                continue  # One of the two parts has changed since.
            gone = after[i]
            parts[i], parts[gone], found[gone] = merge & ID_MASK, None, NO_MERGE
            after[i] = after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0:
                    right = after[left]
                    found[left] = merge_of(parts[left] << ID_BITS | parts[right], NO_MERGE) if right < len(parts) else NO_MERGE
                    if found[left] != NO_MERGE:
                        heapq.heappush(heap, (found[left], left))
        return [part for part in parts if part is not None]

    def unseen(self, piece: str) -> tuple[int, ...]:
        """Token ids of a piece that the younger cache lacks."""
        merge = self.merge if len(piece) < LONG_PIECE else self.merge_long
        ids = self.older.get(piece) or tuple(merge(piece.encode()))
        if len(self.cache) >= self.cached_pieces:
            self.older, self.cache = self.cache, {}
        if len(piece) < 64:
            self.cache[piece] = ids
        return ids

    def ordinary(self, text: str, out: list[int]) -> None:
        pieces = self.split(text)
        ids = list(map(self.cache.get, pieces))
        if None in ids:
            ids = [self.unseen(piece) if known is None else known for piece, known in zip(pieces, ids)]
        out.extend(chain.from_iterable(ids))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the strings of special tokens become their ids."""
        out: list[int] = []
        if self.special is None:
            self.ordinary(text, out)
            return out
        for i, part in enumerate(self.special.split(text)):
            if i % 2:
                out.append(self.vocabulary.special[part])
            else:
                self.ordinary(part, out)
        return out


def decode(token_ids: list[int], vocabulary: Vocabulary) -> str:
    """The text of token ids; bytes that form no character become replacement characters."""
    return b"".join(map(vocabulary.token_bytes.__getitem__, token_ids)).decode("utf-8", "replace")


def encode_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col`` and ``token_ids`` (array of int) for every row of ``docs``.

    A NULL or empty text has no tokens.  Repeated rows are encoded each on
    their own, a NULL id is kept, and other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.collect()  # What earlier tasks left in this worker.
        gc.disable()  # The cache holds very many tuples and no cycles.
        try:
            encoder = Encoder(shared.value)
            for batch in batches:
                for start in range(0, batch.num_rows, 500):
                    part = batch.slice(start, 500)
                    ids = [
                        np.array(encoder.encode(text or ""), np.int32) for text in part.column(1).to_pylist()
                    ]
                    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                    yield pa.RecordBatch.from_arrays([part.column(0), tokens], names=[id_col, "token_ids"])
        finally:
            gc.enable()

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, token_ids array<int>")


def decode_documents(
    encoded: DataFrame, tokenizer_file: str, ids_col: str = "token_ids", text_col: str = "text"
) -> DataFrame:
    """``encoded`` with one more column ``text_col``, the text of the token ids in ``ids_col``.

    NULL or no ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        vocabulary, ends = shared.value, ids.offsets.to_pylist()
        flat = ids.values.to_numpy(zero_copy_only=False)
        return pa.array([decode(flat[a:b].tolist(), vocabulary) for a, b in zip(ends, ends[1:])], pa.string())

    return encoded.withColumn(text_col, text_of(F.col(ids_col)))


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them.

    A lossless vocabulary gives ``decoded_sha256`` equal to the digest of the
    original text, so the table proves the round trip without storing texts.
    """
    encoded = encode_documents(docs, tokenizer_file)
    both = decode_documents(encoded, tokenizer_file, text_col="decoded")
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def round_trip(spark: SparkSession, root: str) -> DataFrame:
    """:func:`encode_and_decode` over the ``documents`` table below ``root``.

    The tokenizer file is ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    return encode_and_decode(
        spark.read.parquet(f"{root}/documents.parquet"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
    )
