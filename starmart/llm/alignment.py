"""Which tokens of one tokenizer correspond to which of another, over a whole corpus.

Both tokenizers split the same bytes, so their tokens can be grouped wherever both
end at one byte.  Most of those places come before a word: the next token of either
begins with a space.  They are found over many texts at once, and checked to be
shared, and cut the texts into windows of a few token ids on either side.  Nearly
all windows occur again and again, so each is aligned once per task and looked up
from then on.

Tokens of one group are linked.  How many documents link two ids tells whether they
belong together or met by chance; these counts come from all documents and are
brought back to every link.
"""

from __future__ import annotations

import gc
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starmart.llm.bpe import PIECE, read_vocabulary
from starmart.session import store

# Characters of text that are encoded at once.  Longer texts are cut before a word, where no token of either
# tokenizer goes on; a text without such a place is encoded whole.
STRETCH_CHARS = 500_000
CUT = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")

# Windows that a task remembers, id pairs it counts at once, and id pairs whose counts all tasks get at once.
HELD_WINDOWS = 200_000
HELD_PAIRS = 4_000_000
SENT_PAIRS = 2_000_000


def piece_bytes(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    return [
        bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in ((i, pieces.id_to_piece(i)) for i in range(pieces.get_piece_size()))
    ]


def stretches(text: str) -> Iterator[str]:
    """A text with a leading space, cut into parts that all start with one."""
    text, start = " " + text, 0
    while start < len(text):
        cut = CUT.search(text, start + STRETCH_CHARS)
        stop = cut.start() if cut else len(text)
        yield text[start:stop]
        start = stop


class Known(dict):
    """A dictionary that works out a missing value once and keeps it."""

    def __init__(self, learn: Callable):
        self.learn = learn

    def __missing__(self, key):
        self[key] = value = self.learn(key)
        return value


class Aligner:
    """Encodes texts with both tokenizers and groups their tokens; one per task."""

    def __init__(self, tokenizer_file: str, piece_file: str):
        vocabulary = read_vocabulary(tokenizer_file)
        special = set(vocabulary.special.values())
        ranks = {token: i for i, token in enumerate(vocabulary.token_bytes) if i not in special}
        self.first = tiktoken.Encoding("first", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_file=piece_file)
        self.bytes = vocabulary.token_bytes, piece_bytes(self.second)
        self.lengths = tuple(np.array([len(b) for b in side]) for side in self.bytes)
        # Within a window, ids of the second side come after all those of the first.
        self.both_sizes = np.concatenate(self.lengths).tolist()
        self.spaced = tuple(np.array([b[:1] == b" " for b in side]) for side in self.bytes)
        self.key_type = np.min_scalar_type(len(self.bytes[0]) * len(self.bytes[1]) - 1)
        # An id as it is written within a group, at the end of its first side, and at its end.
        self.ids = max(map(len, self.bytes))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.ids)]
        self.known = Known(self.learn)

    def learn(self, window: bytes) -> bytes:
        """How many tokens each group of a window has on either side: a group ends where both sides have a token's end."""
        ids = array("I", window)
        n = sum(map(len(self.bytes[0]).__gt__, ids))
        if n == 1 or len(ids) == n + 1:
            return array("I", (n, len(ids) - n)).tobytes()  # One token fills the window.
        sizes = [self.both_sizes[i] for i in ids]
        groups = []
        a = ahead = 0  # The second side is so many bytes ahead of the first.
        b = stop_b = n
        for stop_a, size in enumerate(sizes[:n], 1):
            ahead -= size
            while ahead < 0:
                ahead += sizes[stop_b]
                stop_b += 1
            if not ahead:
                groups += stop_a - a, stop_b - b
                a, b = stop_a, stop_b
        return array("I", groups).tobytes()

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Both tokenizers' ids of a text after a space; None where either's bytes are not the text."""
        parts = list(stretches(text))
        both = (
            list(chain.from_iterable(map(self.first.encode_ordinary, parts))),
            list(chain.from_iterable(self.second.encode([part[1:] for part in parts], num_threads=1))),
        )
        want = b" " + text.encode()
        return both if all(b"".join(map(known.__getitem__, ids)) == want for known, ids in zip(self.bytes, both)) else None

    def groups(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens each group has on either side, for the ids of texts one after the other."""
        if len(self.known) > HELD_WINDOWS:
            self.known.clear()
        starts, marked = [], []
        for ids, lengths, spaced in zip((first, second), self.lengths, self.spaced):
            starts.append(np.cumsum(lengths[ids]) - lengths[ids])
            marked.append(np.flatnonzero(spaced[ids]))
        # Every text starts with a space, so its start is among the anchors.
        _, a, b = np.intersect1d(*(s[m] for s, m in zip(starts, marked)), assume_unique=True, return_indices=True)
        a, b = np.append(marked[0][a], len(first)), np.append(marked[1][b], len(second))
        # A window is a string of bytes, the ids of both sides one after the other, which is quick to look up.
        ids = np.empty(len(first) + len(second), np.uint32)
        ids[np.arange(len(first)) + np.repeat(b[:-1], np.diff(a))] = first
        ids[np.arange(len(second)) + np.repeat(a[1:], np.diff(b))] = second + len(self.bytes[0])
        packed, edges = ids.tobytes(), ((a + b) * ids.itemsize).tolist()
        windows = map(packed.__getitem__, map(slice, edges, edges[1:]))
        sizes = np.frombuffer(b"".join(map(self.known.__getitem__, windows)), np.uint32).astype(np.int64)
        return sizes[::2], sizes[1::2]

    def align(self, texts: list[str | None]) -> list[tuple[int, int, int, int, str, bytes, bytes]]:
        """Per text the tokens of both sides, groups, links, the groups written out, and the linked pairs with their number."""
        encoded = [(self.encode(text) if text else None) or ([], []) for text in texts]
        first, second = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in zip(*encoded))
        size_a, size_b = self.groups(first, second)
        end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
        group_a, group_b = (np.repeat(np.arange(len(size)), size) for size in (size_a, size_b))

        # The ids in the order in which they are written: both sides of one group after the other.
        written = np.empty(len(first) + len(second), np.int64)
        last_a, last_b = (np.isin(np.arange(len(ids)), end - 1) for ids, end in ((first, end_a), (second, end_b)))
        written[np.arange(len(first)) + (end_b - size_b)[group_a]] = first + last_a * self.ids
        written[np.arange(len(second)) + end_a[group_b]] = second + 2 * last_b * self.ids

        # Every token of a group's first side with every one of its second side.
        partners = size_b[group_a]
        links = np.cumsum(partners)
        partner = np.arange(partners.sum()) + np.repeat((end_b - size_b)[group_a] - links + partners, partners)
        pairs = np.repeat(first, partners) * len(self.bytes[1]) + second[partner]

        out = []
        a = b = group = link = 0
        for ids_a, ids_b in encoded:
            if not ids_a:
                out.append((0, 0, 0, 0, "", b"", b""))
                continue
            next_a, next_b = a + len(ids_a), b + len(ids_b)
            next_group, next_link = int(group_a[next_a - 1]) + 1, int(links[next_a - 1])
            note = "".join(map(self.written.__getitem__, written[a + b : next_a + next_b].tolist()))[:-1]
            some, times = np.unique(pairs[link:next_link], return_counts=True)
            out.append((len(ids_a), len(ids_b), next_group - group, next_link - link, note, some.astype(self.key_type).tobytes(), times.astype(np.uint32).tobytes()))
            a, b, group, link = next_a, next_b, next_group, next_link
        return out


def align_documents(docs: DataFrame, tokenizer_file: str, piece_file: str) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``pairs`` and ``times`` for every row of ``docs``.

    The first tokenizer is a byte-level ``tokenizer.json`` whose ids are in the
    order of its merges, and encodes each text after a space; the second is a SentencePiece model that adds one itself.
    ``groups`` reads like ``a1,a2|b1;a3|b2,b3``: ids of both sides, group by
    group.  ``pairs`` packs the distinct linked ids as unsigned numbers, the first
    id times the size of the second vocabulary plus the second id, and ``times``
    how often each is linked.  A text that is NULL or empty, or that either
    tokenizer doesn't keep byte for byte, has no tokens.  Repeated rows are all
    kept, and so are rows without an id; other columns are left out.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gc.collect()  # What earlier tasks left in this worker.
        gc.disable()  # The aligner remembers very many tuples and no cycles.
        try:
            aligner = Aligner(tokenizer_file, piece_file)
            names = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
            for frame in frames:
                sizes = frame["text"].str.len().fillna(0).cumsum() // STRETCH_CHARS
                for _, part in frame.groupby(sizes, sort=False):
                    found = pd.DataFrame(aligner.align(part["text"].tolist()), columns=names)
                    found.insert(0, "doc_id", part["doc_id"].array)
                    yield found
        finally:
            gc.enable()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"
    )


def pair_documents(aligned: DataFrame, sizes: tuple[int, int]) -> DataFrame:
    """``pair``, the number of documents ``docs`` that link it, and whether none of its first id's pairs has more (``best``)."""
    key_type = np.min_scalar_type(sizes[0] * sizes[1] - 1)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        size = 0
        for frame in frames:
            for packed in frame["pairs"]:
                held.append(np.frombuffer(packed, key_type))
                size += len(held[-1])
                if size > HELD_PAIRS:
                    yield pd.DataFrame(dict(zip(("pair", "docs"), np.unique(np.concatenate(held), return_counts=True))))
                    held, size = [], 0
        if held:
            yield pd.DataFrame(dict(zip(("pair", "docs"), np.unique(np.concatenate(held), return_counts=True))))

    counted = aligned.select("pairs").mapInPandas(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    most = F.max("docs").over(Window.partitionBy(F.call_function("div", F.col("pair"), F.lit(sizes[1]))))
    return counted.withColumn("best", F.col("docs") == most)


def add_counts(aligned: DataFrame, counted: pd.DataFrame, sizes: tuple[int, int]) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` raised by the links whose pair is in ``counted``."""
    key_type = np.min_scalar_type(sizes[0] * sizes[1] - 1)
    counted = counted.sort_values("pair")
    shared = aligned.sparkSession.sparkContext.broadcast(
        (counted["pair"].to_numpy(key_type), counted["docs"].to_numpy(np.int64), counted["best"].to_numpy(bool))
    )

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, docs, best = shared.value
        for frame in frames:
            best_links, count_sums = [], []
            for packed, times in zip(frame["pairs"], frame["times"]):
                pairs, times = np.frombuffer(packed, key_type), np.frombuffer(times, np.uint32).astype(np.int64)
                at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
                times = times * (known[at] == pairs)
                best_links.append(int(times[best[at]].sum()))
                count_sums.append(int((times * docs[at]).sum()))
            yield frame.assign(n_best=frame["n_best"] + best_links, count_sum=frame["count_sum"] + count_sums)

    return aligned.mapInPandas(look_up, aligned.schema)


def count_links(aligned: DataFrame, sizes: tuple[int, int]) -> DataFrame:
    """``aligned`` with two columns more: how well its links agree with those of all documents.

    A link's count is the number of documents that link the same two ids.
    ``count_sum`` adds these up over a document's links; ``n_best`` is the number of
    links that no other partner of their first id outdoes.  ``sizes`` are those of
    the two vocabularies.  Counts reach the documents in blocks of about
    ``SENT_PAIRS`` pairs: one, unless a corpus has uncommonly many.
    """
    counts = store(pair_documents(aligned, sizes), "linked-pairs")
    blocks = -(-counts.count() // SENT_PAIRS)
    aligned = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for block in range(blocks):
        some = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).toPandas()
        if len(some):
            aligned = add_counts(aligned, some, sizes)
        if block < blocks - 1:
            aligned = store(aligned, "counted-links")
    return aligned


def align_corpus(docs: DataFrame, tokenizer_file: str, piece_file: str) -> DataFrame:
    """Token and link counts per document, with a digest of its groups (empty without tokens)."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = store(align_documents(docs, tokenizer_file, piece_file).select("doc_id", *counts, digest, "pairs", "times"), "aligned-documents")
    sizes = len(read_vocabulary(tokenizer_file).token_bytes), SentencePieceProcessor(model_file=piece_file).get_piece_size()
    return count_links(aligned, sizes).select("doc_id", *counts, "n_best", "count_sum", "groups_sha256")


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """:func:`align_corpus` over the ``documents`` below ``root``, with two tokenizers from ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_corpus(
        spark.read.parquet(f"{root}/documents.parquet"),
        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"),
    )
