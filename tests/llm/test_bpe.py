import hashlib
import os
import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import bpe

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="needs TOKENIZER_DIR")

# Texts made up for the test.
TEXTS = [
    "", " ", "Hello world", "it's  we'll\n\n don't", "naïve café – 東京 🙂", "a" * 300,
    "x<|endoftext|>y", "\x1c\x1f\x85᠎​  z", "123 4567,89", "tab\t\tend  ",
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(bpe.read_vocabulary(FILE), cached_pieces=50)


def test_same_ids_and_text_as_the_public_tokenizer(encoder, library):
    @settings(max_examples=400, deadline=None)
    @given(st.text(st.characters(exclude_categories=["Cs", "Cn", "Co"]), max_size=40))
    def same(text):
        ids = encoder.encode(text)
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert bpe.decode(ids, encoder.vocabulary) == library.decode(ids, skip_special_tokens=False)

    for text in TEXTS:
        same.hypothesis.inner_test(text)
    same()


def test_long_words_have_the_same_ids(encoder, library):
    rnd = random.Random(5)
    words = ["a" * 5001, "".join(rnd.choices("aehinorst", k=20_000)), "é東" * 700, "".join(rnd.choices("!?.-=", k=3000))]
    for word in words:
        assert encoder.encode(word) == library.encode(word, add_special_tokens=False).ids
        assert encoder.merge_long(word[:400].encode()) == encoder.merge(word[:400].encode())


def test_a_million_letters_take_seconds(encoder):
    word = "".join(random.Random(6).choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    started = time.monotonic()
    ids = encoder.encode(word)
    assert time.monotonic() - started < 60 and bpe.decode(ids, encoder.vocabulary) == word


def test_half_a_character_decodes_to_replacement(encoder, library):
    ids = encoder.encode("🙂")[:1]
    assert bpe.decode(ids, encoder.vocabulary) == library.decode(ids, skip_special_tokens=False)


def test_documents_with_nulls_repeats_and_clashing_columns(spark, library):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)] + [(99, None, 7), (None, "a b", 7), (1, " ", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    got = sorted(map(tuple, bpe.encode_and_decode(docs, FILE).collect()), key=str)
    want = []
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digest = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text or "")]
        want.append((i, len(ids), *digest))
    assert got == sorted(want, key=str)
    assert bpe.encode_and_decode(docs.limit(0), FILE).collect() == []
