import math
from collections import Counter

import numpy as np
import pytest

from starmart.llm import lm_scoring as lm


def plain_losses(text, corpus, vocabulary):
    """The same model with dictionaries of words and word pairs, counted on all texts but one equal to ``text``."""
    corpus = list(corpus)
    if text in corpus:
        corpus.remove(text)
    tokens = [["<s>", *t.lower().split()] for t in corpus if t and t.split()]
    words = Counter(w for t in tokens for w in t[1:])
    pairs = Counter(p for t in tokens for p in zip(t, t[1:]))
    out = []
    doc = ["<s>", *text.lower().split()]
    for a, b in zip(doc, doc[1:]):
        first = len(tokens) if a == "<s>" else words[a]
        alone = (words[b] + lm.PRIOR_COUNT) / (sum(words.values()) + lm.PRIOR_COUNT * vocabulary)
        weight = lm.PAIR_WEIGHT if first else 0
        out.append(-math.log2(weight * pairs[a, b] / max(first, 1) + (1 - weight) * alone))
    return sum(out) / len(out)


def test_equals_plain_models_and_prefers_the_target(spark):
    rng = np.random.default_rng(9)
    good, other = [f"good{i}" for i in range(30)], [f"Other{i}" for i in range(30)]
    texts = [" ".join(rng.choice(good if i % 3 == 0 else other, 40)) for i in range(90)] + [None, "", "  ", "new word"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "good1", 0)], "doc_id long, text string, score int")
    target = spark.createDataFrame([(i,) for i in range(0, 60, 3)] * 2 + [(None,), (91,)], "doc_id long")
    got = {r.doc_id: r for r in lm.cross_entropy_difference(docs.repartition(3), target).collect()}
    everything = [*texts, "good1"]
    chosen = [texts[i] for i in range(0, 60, 3)]
    vocabulary = len({w for t in everything for w in (t or "").lower().split()})
    for i in [0, 1, 60, 61, 93]:
        assert got[i].target_loss == pytest.approx(plain_losses(texts[i], chosen, vocabulary))
        assert got[i].background_loss == pytest.approx(plain_losses(texts[i], everything, vocabulary))
    assert max(got[i].score for i in range(60, 90, 3)) < min(got[i].score for i in range(61, 90, 3))
    assert [got[i].n_tokens for i in (90, 91, 92)] == [0, 0, 0] and got[91].score is None


def test_empty_table_and_no_target(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = docs.select("doc_id").limit(0)
    alone = lm.cross_entropy_difference(docs, none).first()  # No other text, so both words are equally likely.
    assert (alone.target_loss, alone.background_loss, alone.score) == (1, 1, 0)
    more = docs.union(docs)
    assert min(r.score for r in lm.cross_entropy_difference(more, none).collect()) > 0
    assert lm.cross_entropy_difference(docs.limit(0), none).collect() == []


@pytest.mark.parametrize("bucket_tokens", [1 << 20, 1 << 12])
def test_many_distinct_words_share_no_counts(spark, monkeypatch, bucket_tokens):
    """Every word and pair of the corpus occurs once, so all documents cost the same."""
    monkeypatch.setattr(lm, "BUCKET_TOKENS", bucket_tokens)
    texts = [" ".join(f"w{i}x{j}" for j in range(1000)) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.background_loss for r in lm.cross_entropy_difference(docs, docs.select("doc_id").limit(0)).collect()]
    assert len(got) == 600 and max(got) - min(got) < 1e-9


def test_repeated_rows_and_one_id_with_two_texts(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "d\te\n"), (None, "a b"), (None, "e d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = lm.cross_entropy_difference(docs, docs.select("doc_id").limit(0)).collect()
    texts = [t for _, t in rows]
    want = sorted((str(i), len(t.split()), round(plain_losses(t, texts, 5), 9)) for i, t in rows)
    assert sorted((str(r.doc_id), r.n_tokens, round(r.background_loss, 9)) for r in got) == want


def test_many_packets_and_buckets_give_the_same_losses(spark, monkeypatch):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{i}" for i in rng.zipf(1.5, rng.integers(0, 80)) % 500) for _ in range(200)]
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "doc_id string, text string").coalesce(2)
    target = docs.where("doc_id like '%3'").select("doc_id")
    want = {r.doc_id: r for r in lm.cross_entropy_difference(docs, target).collect()}
    packets = lm.pack_texts(docs.selectExpr("doc_id", "text", "false as target"))
    monkeypatch.setattr(lm, "BUCKET_TOKENS", 100)
    bucketed = {r.doc_id: r for r in lm.cross_entropy_difference(docs, target).collect()}
    assert packets.count() == 2 and len(want) == 200 and bucketed == want
    vocabulary = len({w for t in texts for w in t.split()})
    for i in (3, 4, 13):
        chosen = [t for j, t in enumerate(texts) if str(j).endswith("3")]
        others = chosen if i % 10 == 3 else [t for t in chosen if t != texts[i]]
        assert want[str(i)].target_loss == pytest.approx(plain_losses(texts[i], others, vocabulary))
        assert want[str(i)].background_loss == pytest.approx(plain_losses(texts[i], texts, vocabulary))
