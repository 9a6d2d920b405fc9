import hashlib
import os
from collections import Counter

import pytest

from starmart.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

# Made-up texts, with characters and spacing that the two tokenizers treat differently.
TEXTS = [
    None, "", " ", "   ", "Hello, world!", "hello  world\n\tand   tabs ", "Ünïcödé für die Straße", "日本語のテキスト and 12345 numbers",
    "a literal ▁ mark", "<s> text </s> <|endoftext|> <0x0A> <unk>", "don't can't won't", "x" * 700, "\x00 zero", "👩‍👩‍👧 family", "antidisestablishmentarianism 3.14159",
]


def plain(texts):
    """Tokens grouped by the byte offsets where both end, one document at a time."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    tokens = alignment.read_vocabulary(FILES[0]).token_bytes
    pieces = alignment.piece_bytes(second)
    aligned = []
    for text in texts:
        want = b" " + (text or "").encode()
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        if not text or b"".join(tokens[i] for i in a) != want or b"".join(pieces[i] for i in b) != want:
            aligned.append([])
            continue
        ends = lambda ids, known: [sum(len(known[i]) for i in ids[: n + 1]) for n in range(len(ids))]
        ends_a, ends_b = ends(a, tokens), ends(b, pieces)
        groups, before = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append(([i for i, e in zip(a, ends_a) if before < e <= end], [i for i, e in zip(b, ends_b) if before < e <= end]))
            before = end
        aligned.append(groups)
    links = [[(i, j) for a, b in groups for i in a for j in b] for groups in aligned]
    docs = Counter(pair for some in links for pair in set(some))
    best = Counter()
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    out = []
    for groups, some in zip(aligned, links):
        note = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        out.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(some),
                    sum(docs[p] == best[p[0]] for p in some), sum(docs[p] for p in some), hashlib.sha256(note.encode()).hexdigest() if note else ""))
    return out


@pytest.mark.parametrize("stretch, pairs, windows", [(500_000, 2_000_000, 200_000), (10, 60, 5)])
def test_equals_grouping_by_offsets(spark, monkeypatch, stretch, pairs, windows):
    monkeypatch.setattr(alignment, "STRETCH_CHARS", stretch)
    monkeypatch.setattr(alignment, "SENT_PAIRS", pairs)
    monkeypatch.setattr(alignment, "HELD_WINDOWS", windows)
    texts = TEXTS + [" ".join(t for t in TEXTS[4:8]) + f" again {i} and again and again" for i in range(20)] + TEXTS[4:6]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs int, n_a string").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in alignment.align_corpus(docs, *FILES).collect()}
    assert got == dict(enumerate(plain(texts)))


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(7, "some text"), (7, "some text"), (None, "some text")], "doc_id long, text string")
    got = alignment.align_corpus(docs, *FILES).collect()
    assert sorted(str(r.doc_id) for r in got) == ["7", "7", "None"] and {(r.n_best, r.count_sum) for r in got} == {(2, 6)}
    assert alignment.align_corpus(docs.limit(0), *FILES).collect() == []


def test_long_texts_are_cut_where_no_token_goes_on(monkeypatch):
    text = "Somewhat longer words, 12 of them: and (so on) it goes on for quite some time " * 40
    whole = alignment.Aligner(*FILES).align([text])
    monkeypatch.setattr(alignment, "STRETCH_CHARS", 50)
    assert len(list(alignment.stretches(text))) > 30 and alignment.Aligner(*FILES).align([text]) == whole


def test_a_window_is_remembered_by_its_packed_ids():
    aligner = alignment.Aligner(*FILES)
    text = "Hello antidisestablishmentarianism, 3.14159 times"
    (_, _, n_groups, *_), = aligner.align([text])
    assert all(type(key) is bytes for key in aligner.known)
    assert sum(len(groups) // 8 for groups in aligner.known.values()) == n_groups
    held = dict(aligner.known)
    aligner.align([text, text])
    assert aligner.known == held
