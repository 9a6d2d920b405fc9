import numpy as np
import xxhash

from starmart.llm import simhash


def plain_fingerprint(text):
    """Bit by bit, from the definition."""
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits=4):
    """Smallest id reachable, by comparing all pairs."""
    label = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= max_bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_documents_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vocabulary = [f"Wörd{i}" for i in range(300)]
    texts = [None, "", "   ", "One", "one two  Three", "again " * 2000]
    for _ in range(12):
        words = list(rng.choice(vocabulary, 400))
        texts.append(" ".join(words))
        for _ in range(6):
            words[rng.integers(400)] = "changed"
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(i + 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [(i + 3, plain_fingerprint(t)) for i, t in enumerate(texts)]
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == dict(prints)
    want = components(prints)
    assert {i: r.component_id for i, r in got.items()} == want and len(set(want.values())) < 40
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())


def test_links_near_the_limit_and_crowded_buckets(spark):
    rng = np.random.default_rng(2)
    values = []
    for _ in range(25):
        value = int(rng.integers(0, 1 << 64, dtype=np.uint64))
        for _ in range(12):
            values.append(value)
            for bit in rng.choice(64, rng.integers(3, 7), replace=False):
                value ^= 1 << int(bit)
    prints = list(enumerate(dict.fromkeys(values)))
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in prints]
    vertices = spark.createDataFrame(rows, "id long, fingerprint long")
    for tile in (4000, 3):
        stars = simhash.component_stars(simhash.near_links(vertices, tile=tile))
        assert {i: i for i, _ in prints} | dict(map(tuple, stars.collect())) == components(prints)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(5, "a b"), (5, "a b"), (None, "a b"), (9, None)], "doc_id long, text string")
    assert sorted((r.component_id for r in simhash.near_duplicates(docs).collect())) == [5, 5, 5, 9]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_one_row_stays_even_of_repeated_and_unnamed_rows(spark):
    rows = [(5, "a b", 1), (5, "a b", 1), (None, "a b", 1), (9, None, 1), (None, None, 1), (5, "something else entirely", 1), (None, "no id at all", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[3], rows[5], rows[6]} and kept.count() == 4
    assert simhash.keep_one_of_each(docs.limit(0)).collect() == []
