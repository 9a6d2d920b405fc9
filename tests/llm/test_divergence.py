import re
from collections import Counter

import numpy as np
import pandas as pd

from starmart.llm import divergence


def plain(rows, min_documents, k):
    """Every term of every source ranked with Python integers."""
    rows = [tuple(v or "" for v in r) for r in rows]
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = [(lang, source, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))) for text, lang, source in rows]
    out = set()
    for lang in {r[1] for r in rows}:
        documents = Counter(w for l, _, found in words if l == lang for w in set(found))
        terms = sorted((w for w, n in documents.items() if n >= min_documents), key=str.encode)
        sources = sorted({s for l, s, _ in words if l == lang})
        counts = {s: Counter(w for l, t, found in words if l == lang and t == s for w in found) for s in sources}

        def shares(count):
            total = sum(count[t] for t in terms)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(terms)) for t in terms}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for s in sources:
            pairs = [(sum(apart(p[s][t], p[o][t]) for t in terms), o) for o in sources if o != s]
            used = [(apart(p[s][t], q[t]), t) for t in terms if counts[s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", used, k)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found[:most])}
    return out


def some_documents():
    """Made-up texts in which sources prefer different words."""
    rng = np.random.default_rng(3)
    words = np.array([f"{a}{b}" for a in ("ab", "Zu", "é", "ß", "日本", "q") for b in ("", "a", "no", "Ö", "ten", "ty")])
    rows = []
    for i in range(400):
        weights = np.ones(len(words)) + 4 * (np.arange(len(words)) % 7 == i % 5)
        text = " ".join(rng.choice(words, rng.integers(0, 40), p=weights / weights.sum())) + " 12,x-y_z"
        rows.append((text, ["en", "de", None][i % 3], f"s{i % 5}" if i % 50 else None))
    rows += [(None, "en", "silent"), ("", "fr", "a"), ("rare words", "fr", "b"), ("alone", "it", "a")]
    return rows + rows[:20]


def test_equals_a_ranking_of_all_terms(spark, monkeypatch):
    monkeypatch.setattr(divergence, "CHUNK", 7)
    rows = some_documents()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, n int").repartition(5)
    for minimum, k in ((10, 10), (10, 2), (1, 3)):
        got = divergence.source_divergence(docs, minimum, k)
        assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
        found = [tuple(r) for r in got.collect()]
        assert len(found) == len(set(found)) and set(found) == plain(rows, minimum, k)


def test_slices_of_the_table_add_up(spark, monkeypatch):
    monkeypatch.setattr(divergence, "TABLE_CELLS", 40)
    rows = some_documents()
    got = divergence.source_divergence(spark.createDataFrame(rows, "text string, lang string, source string"))
    assert {tuple(r) for r in got.collect()} == plain(rows, 10, 10)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_terms_of_long_texts_stay_whole(monkeypatch):
    monkeypatch.setattr(divergence, "PIECE_BYTES", 5)
    text = "Aber überall, wo ABER steht; aber-aber x" * 3
    want = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.replace("A", "a").replace("BER", "ber")))
    assert Counter(t.decode() for some in divergence.terms_of(text.encode()) for t in some) == want


def test_shares_of_huge_counts_are_exact(spark):
    n, total = 9 * 10**17, 9 * 10**18
    row = spark.createDataFrame([(n, total, 5)], "n long, total long, terms long")
    from pyspark.sql import functions as F

    got = row.select(divergence.share(F.col("n"), F.col("total"), F.col("terms"))).first()[0]
    assert got == 1 + 10**9 * (n + 2) // (total + 10)


def test_skyband_holds_what_few_dominate(spark):
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"n": rng.integers(1, 9, 900), "overall": rng.integers(9, 20, 900)})
    rows["term"] = [f"t{i:03}".encode() for i in rng.permutation(900)]
    frame = spark.createDataFrame([("en", "s", t, int(n), int(o)) for n, o, t in rows.values], "lang string, source string, term binary, n long, overall long")
    got = {bytes(r.term) for r in divergence.skyband(frame.coalesce(1), 3).collect()}
    beats = lambda a, b: a[0] >= b[0] and a[1] <= b[1] and a[2] < b[2]
    assert got == {b[2] for b in rows.values if sum(beats(a, b) for a in rows.values) < 3}
