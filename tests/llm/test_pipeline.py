import os

import pytest

import corpus_pipeline
from starmart.llm import bpe

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.exists(FILE), reason="needs TOKENIZER_DIR")
def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    # Documents made up for the test; "vexol" plays the insult.
    own = lambda i: " ".join(f"w{i}x{j * j % 97}" for j in range(60)) + "."
    passage = " ".join(f"shared{j}" for j in range(20))
    question = " ".join(f"question{j}" for j in range(30))
    texts = {i: own(i) for i in range(60)}
    texts |= {i: f"{own(i)} You vexol!" for i in range(60, 90)}
    texts |= {100: own(1), 101: f"{own(101)} {passage}", 102: f"{own(102)} {passage}", 103: f"{own(103)} {question}", 104: None}
    root = str(tmp_path)
    docs = spark.createDataFrame(
        [(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(60 <= i < 90)) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    vocabulary = bpe.read_vocabulary(FILE)
    left = {r.doc_id: bpe.decode(r.token_ids, vocabulary) for r in corpus_pipeline.run(spark, root).collect()}
    assert set(left) == {*range(60), 101, 102, 104}
    assert all(left[i] == texts[i] for i in [*range(60), 101]) and left[104] == ""
    # Both documents have "x86." ahead of the passage, so it is part of the repeat.
    assert left[102] == own(102).removesuffix("x86.")
