import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import top_scores as ts


def plain(vectors, k):
    """All pairs, with Python integers."""
    whole = {i: np.array([int(x) for x in np.floor(64 * np.asarray(v, float))], object) for i, v in vectors.items()}
    out = set()
    for q in whole:
        if q % 20 == 0:
            scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:k]
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    return out


def found(table, k=20):
    rows = [tuple(r) for r in ts.top_scores(table, F.col("vec_id") % 20 == 0, k).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("band, queries, chunk, size", [(50_000, 20_000, 4096, 1.0), (60, 9, 16, 1.0), (200, 20_000, 64, 3e5)])
def test_equals_all_pairs(spark, monkeypatch, band, queries, chunk, size):
    for name, value in (("BAND_ROWS", band), ("QUERY_ROWS", queries), ("CHUNK_ROWS", chunk), ("CHUNK_QUERIES", 8)):
        monkeypatch.setattr(ts, name, value)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((900, 12)) * rng.lognormal(0, 1, (900, 1)) * rng.lognormal(0, 1, 12) * size
    vectors[100:400] = vectors[100]
    vectors[500:520] = 0
    odd = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 3, [1e300] * 12]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(20 * (100 + i), v, 1) for i, v in enumerate(odd)] + [(None, [1.0] * 12, 1)]
    table = spark.createDataFrame(rows + rows[:30], "vec_id long, embedding array<double>, score int").repartition(3)
    assert found(table) == plain(dict(enumerate(vectors)), 20)


def test_short_vectors_spare_queries_the_later_bands(spark, monkeypatch):
    monkeypatch.setattr(ts, "BAND_ROWS", 100)
    seen = []
    monkeypatch.setattr(ts, "store", lambda df, name, store=ts.store: seen.append((name, kept := store(df, name))) or kept)
    vectors = {i: [10.0 / (1 + i // 100) ** 2, 1.0] for i in range(1000)}
    assert found(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>"), 3) == plain(vectors, 3)
    still_open = [table.count() for name, table in seen if name == "open-queries"]
    assert still_open[0] == 50 and still_open[1] < 20 and still_open[2:] == [0]


def test_fewer_rows_than_asked_for_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [0.5, -1.0])], "vec_id long, embedding array<float>")
    assert found(table) == {(0, 1, 1, 2048), (0, 2, 2, 2048)}
    assert found(table.limit(0)) == found(table.where("vec_id = 1")) == set()
