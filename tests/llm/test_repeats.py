import hashlib

import numpy as np
import pandas as pd
import pytest

from starmart.llm import repeats


def brute(docs, length=50):
    """Every string of every document against a dictionary of first owners."""
    data = [(i, (t or "").encode()) for i, t in docs]
    owner = {}
    for i, b in data:
        for p in range(len(b) - length + 1):
            s = b[p : p + length]
            owner[s] = min(owner.get(s, i), i)
    out = {}
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - length + 1):
            if owner[b[p : p + length]] < i:
                gone[p : p + length] = True
        runs = int((gone & ~np.append(False, gone[:-1])).sum()) if len(b) else 0
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out[i] = (len(b), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return out


def corpus():
    rng = np.random.default_rng(7)
    text = lambda n: "".join(rng.choice(list("abcdé "), n))
    passages = [text(n) for n in (49, 50, 51, 120, 400)]
    rows = [(900, None), (901, ""), (902, "a" * 3000), (3, "a" * 200), (904, "ab" * 500), (905, "é" * 30)]
    for i in range(150):
        a, b = rng.integers(0, 5, 2)
        rows.append((int(i * 7 % 150) + 10, text(rng.integers(0, 80)) + passages[a] + text(rng.integers(0, 80)) + passages[b][:-3] * 2))
    return rows + [(300, rows[20][1]), (301, rows[20][1]), (302, passages[4])]


@pytest.mark.parametrize("small, common", [(False, 1 << 18), (True, 1 << 18), (True, 60)])
def test_equals_brute_force(spark, monkeypatch, small, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    monkeypatch.setattr(repeats, "COUNTED", 1)
    if small:
        monkeypatch.setattr(repeats, "BUCKET_BYTES", 5000)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in repeats.repeated_passages(docs).collect()}
    assert got == brute(rows)
    left = repeats.remove_repeats(docs)
    assert left.columns == docs.columns
    texts = {r.doc_id: r.text for r in left.collect()}
    assert 301 not in texts and texts[901] == "" and texts[900] is None and texts[3] == "a" * 200


def test_repeated_rows_null_ids_and_empty_table(spark):
    long = "some words that two documents have in common " * 3
    docs = spark.createDataFrame([(4, long), (4, long), (None, long), (5, None)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed) for r in repeats.repeated_passages(docs).collect())
    assert got == [("4", 0), ("4", 0), ("5", 0), ("None", len(long))]
    assert repeats.repeated_passages(docs.limit(0)).collect() == []


@pytest.mark.parametrize("ids", [(None, None), (7, 7)])
def test_texts_with_one_id_or_none_are_cut_each_on_their_own(spark, ids):
    long = "some words that two documents have in common " * 3
    other = "".join(np.random.default_rng(3).choice(list("abcdefgh"), 400))
    docs = spark.createDataFrame([(4, long), (ids[0], long), (ids[1], other)], "doc_id long, text string")
    got = sorted((r.n_bytes, r.n_removed) for r in repeats.repeated_passages(docs).collect())
    assert got == [(len(long), 0), (len(long), len(long)), (400, 0)]


@pytest.mark.parametrize("length", [16, 23, 50, 100])
def test_cover_ranks_settle_long_ties(length):
    """Two letters only, so that nearly all suffixes tie for long."""
    rng = np.random.default_rng(length)
    base = "".join(rng.choice(list("ab"), 300)) * 2
    docs, parts = [], []
    for _ in range(60):
        start = rng.integers(0, 300)
        parts.append((base[start : start + rng.integers(length, 250)] + "ab" * int(rng.integers(0, 40))).encode())
        docs.append(int(rng.integers(0, 20)))
    owner = {}
    for d, p in zip(docs, parts):
        for i in range(len(p) - length + 1):
            owner[p[i : i + length]] = min(d, owner.get(p[i : i + length], d))
    expected = {
        (n, j) for n, (d, p) in enumerate(zip(docs, parts)) for i in range(len(p) - length + 1)
        if owner[p[i : i + length]] < d for j in range(i, i + length)
    }
    sizes = np.array([len(p) for p in parts])
    found = repeats.repeated_ranges(b"".join(parts), sizes, np.array(docs), length)
    assert {(n, j) for n, a, b in zip(*(x.tolist() for x in found)) for j in range(a, b)} == expected


def test_any_two_classes_of_positions_have_a_common_shift():
    for a in range(repeats.PERIOD):
        for b in range(repeats.PERIOD):
            shift = repeats.common_shift(a, b)
            assert (a + shift) % repeats.PERIOD in repeats.COVER and (b + shift) % repeats.PERIOD in repeats.COVER


def test_a_common_string_fills_no_bucket(spark):
    """Every text has the string with the smallest hash, amid letters of its own."""
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefgh"), 8)) for _ in range(3000)]
    least = min(words, key=lambda w: repeats.seed_hashes(w.encode())[0])
    texts = ["".join(rng.choice(list("ijklmnop"), 45)) + least + "".join(rng.choice(list("ijklmnop"), 45)) for _ in range(500)]
    seeds, n = np.unique(repeats.seed_hashes("".join(texts).encode()), return_counts=True)
    common = np.zeros(1 << 16, bool)
    common[seeds[n > 20] & np.uint64(len(common) - 1)] = True

    def largest(table):
        _, _, start, end, bucket = repeats.segments([t.encode() for t in texts], 50, table)
        return np.bincount(np.unique(bucket, return_inverse=True)[1], end - start - 49).max()

    assert largest(None) > 10_000 and largest(common) <= 20 * 43


def test_texts_are_cut_in_one_pass(spark):
    """Each pass over the texts has a Python worker of its own in every task."""
    docs = spark.createDataFrame([(1, "a" * 80), (2, "a" * 80 + "b")], "doc_id long, text string")
    for left in (repeats.remove_repeats(docs), repeats.repeated_passages(docs)):
        plan = left._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("cut_texts(") == 1 and plan.count("ArrowEvalPython") == 1


def test_segments_are_the_same_however_few_bytes_are_cut_at_once(monkeypatch):
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list("abc"), n)).encode() for n in (50, 700, 51, 0, 49, 300)]
    whole = repeats.segments(texts, 50)
    monkeypatch.setattr(repeats, "STRETCH_BYTES", 64)
    assert all(np.array_equal(a, b) for a, b in zip(whole[1:], repeats.segments(texts, 50)[1:]))
    joined, owner, start, end, _ = whole
    seen = {(n, p) for n, a, b in zip(owner.tolist(), start.tolist(), end.tolist()) for p in range(a, b - 49)}
    stops = np.cumsum([len(t) for t in texts])
    assert joined == b"".join(texts)
    assert seen == {(n, p) for n, t in enumerate(texts) for p in range(stops[n] - len(t), stops[n] - 49)}


def test_only_what_other_documents_have_too_is_sorted():
    """Of texts that share a passage, little more than that is sent on."""
    rng = np.random.default_rng(6)
    shared = "".join(rng.choice(list("abcdefgh"), 200))
    texts = ["".join(rng.choice(list("abcdefgh"), 3000)) for _ in range(20)]
    texts = [t + shared * (i % 5 == 0) for i, t in enumerate(texts)]
    frames = pd.DataFrame({"id": range(20), "twin": 0, "text": texts})
    sent = []
    found = pd.concat(repeats.match_keys([pd.concat(repeats.deal_keys([frames], 3, 50, 40)).sort_values("bucket")]))
    assert set(found["id"]) == {0, 5, 10, 15}
    frames = frames.merge(found.groupby(["id", "twin"])["key"].agg(list).rename("keys").reset_index())
    for out in repeats.deal_segments([frames], 1, 50, None, 40):
        for payload in out["payload"].dropna():
            _, documents, _, starts, sizes, _ = repeats.unpack(payload)
            sent += zip(documents.tolist(), starts.tolist(), (starts + sizes).tolist())
    assert sent and all(start > 2900 for _, start, _ in sent)


def test_texts_are_shuffled_once(spark):
    docs = spark.range(2000).selectExpr("id doc_id", "repeat(concat(id % 900, ' some words '), 20) text")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        left = repeats.repeated_passages(docs)
        left.collect()
        assert "ReusedExchange" in left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
