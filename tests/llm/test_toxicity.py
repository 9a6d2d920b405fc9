import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.llm import toxicity

# Sentences made up for the test; "vexol" and "grumbat" play the insults.
CLEAN = ["The boat leaves at noon.", "Rain fell on the hills.", "We ate bread and soup.", "Cats sleep a lot."]
RUDE = ["You are a vexol.", "What a grumbat he is!"]


def corpus(spark, n=240):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(n):
        parts = list(rng.choice(CLEAN, 5))
        if i % 4 == 0:
            parts[rng.integers(5)] = str(rng.choice(RUDE))
        rows.append((i, " ".join(parts), int(i % 4 == 0), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")


def test_learns_and_locates_offending_sentences(spark):
    docs = corpus(spark)
    labels = docs.select("doc_id", "toxic")
    model = toxicity.train_on_labels(docs, labels)
    got = toxicity.score_documents(docs, model).join(labels, "doc_id").where(toxicity.held_out()).collect()
    assert len(got) > 50
    for row in got:
        assert (row.score >= toxicity.THRESHOLD) == (row.toxic == 1)
        assert set(row.offending) <= set(RUDE) and bool(row.offending) == (row.toxic == 1)
    kept = toxicity.clean_documents(docs, labels)
    assert kept.columns == docs.columns and kept.where("toxic = 1").count() == 0 and kept.count() == 180


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "a " * 50_000)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.train_on_labels(docs, none) is None
    assert [r.score for r in toxicity.score_documents(docs, None).collect()] == [0.0] * 4
    model = toxicity.SentenceModel(-6.0, {"a": 1.0})
    scores = toxicity.score_documents(docs, model).collect()
    assert [r.score for r in scores[:3]] == [0.0] * 3 and 0 < scores[3].score < 0.1
    assert toxicity.score_documents(docs.limit(0), model).collect() == []


def test_length_alone_makes_no_text_toxic():
    model = toxicity.SentenceModel(-6.0, {"vexol": 9.0, "boat": 0.5, "rain": -2.0})
    long = " ".join(CLEAN * 5000)
    assert toxicity.judge(long, model) == (toxicity.judge(CLEAN[0], model)[0], [])
    assert toxicity.judge("Cats sleep. " * 20_000, model)[0] < 0.01
    score, offending = toxicity.judge(f"{long} {RUDE[0]}", model)
    assert score > 0.9 and offending == [RUDE[0]]


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_held_out_accuracy(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    scored = toxicity.toxicity_scores(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    hit = F.sum((F.col("predicted") == F.col("toxic")).cast("int")) / F.count(F.lit(1))
    assert scored.where("held_out").agg(hit).first()[0] >= 0.95


def test_lists_features_of_few_texts_at_once():
    texts = pd.DataFrame({"text": [f"word{i} and more" for i in range(1000)], "toxic": [i % 2 for i in range(1000)]})
    parts = list(toxicity.feature_rows(iter([texts])))
    assert max(map(len, parts)) <= 5 * toxicity.COUNTED_TEXTS
    whole = pd.concat(parts)
    assert len(whole) == 5000 and whole.loc[whole["feature"] == "more", "toxic"].tolist() == texts["toxic"].tolist()
