import hashlib

import numpy as np

from starmart.llm import decontamination as dc


def brute(text, items):
    """Hit words and items by comparing every window with every position."""
    doc, hit, found = dc.words(text), set(), set()
    for item, passage in items:
        item_words = dc.words(passage)
        size = min(len(item_words), dc.WINDOW)
        for q in range(len(item_words) - size + 1 if size else 0):
            for p in range(len(doc) - size + 1):
                if doc[p : p + size] == item_words[q : q + size]:
                    hit.update(range(p, p + size))
                    found |= {item} - {None}
    ids = ",".join(sorted(map(str, found)))
    return len(doc), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(doc)


def cases():
    rng = np.random.default_rng(3)
    vocabulary = ["Ab", "ça", "x1", "It", "or", "é"]
    text = lambda n: " ".join(rng.choice(vocabulary, n))
    items = [(i, text(n)) for i, n in enumerate([40, 30, 13, 14, 12, 60, 9])]
    items += [(7, None), (8, " .,! "), (None, text(20)), (2, items[2][1]), (10, items[0][1].upper()), (11, "zebra")]
    texts = [None, "", "...", "a", "word " * 3000, "the Zebra ran", text(2000)]
    for i in range(60):
        source = items[i % 7][1].split()
        a, b = sorted(rng.integers(0, len(source) + 1, 2))
        texts.append(f"{text(rng.integers(0, 300))}, {'--'.join(source[a:b])}; {text(rng.integers(0, 300))}")
    return items, texts


def test_equals_brute_force_whatever_the_block_size(spark):
    items, texts = cases()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    want = {i: brute(t, items) for i, t in enumerate(texts)}
    assert {r[0]: tuple(r)[1:6] for r in dc.contamination(docs, benchmark).collect()} == want
    small = dc.with_matches(docs, benchmark, docs.text, "found", block_bytes=400)
    got = {r[0]: (r[1], r[2]) for r in small.select("doc_id", "found.n_words", dc.words_hit("found")).collect()}
    assert got == {i: w[:2] for i, w in want.items()}
    kept = dc.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r[0] for r in kept.collect()} == {i for i, w in want.items() if not w[4]}


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    rows = dc.contamination(docs, none).collect()
    assert [(r.n_words, r.n_hit, r.contaminated) for r in rows] == [(2, 0, False), (2, 0, False), (1, 0, False)]
    assert dc.contamination(docs.limit(0), none).collect() == []
