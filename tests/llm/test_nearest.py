import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import nearest


@pytest.mark.parametrize("leaf_rows, sample_rows, query_rows", [(4000, 20_000, 50_000), (150, 20_000, 30), (50, 400, 50_000)])
def test_recall_against_brute_force(spark, monkeypatch, leaf_rows, sample_rows, query_rows):
    monkeypatch.setattr(nearest, "QUERY_ROWS", query_rows)
    monkeypatch.setattr(nearest, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(nearest, "SAMPLE_ROWS", sample_rows)
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[200:600] = vectors[200]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24, [None] + [1.0] * 23, [1.0] * 3]
    rows += [(20 * (100 + i), v, 1) for i, v in enumerate(odd)] + [(None, vectors[0].tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    got = {}
    for r in nearest.nearest_by_inner_product(table, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 20))
    hits = 0
    for q, found in got.items():
        assert [r for r, _, _ in sorted(found)] == list(range(1, 21))
        assert all(abs(s - vectors[q] @ vectors[i]) < 1e-9 for _, i, s in found)
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        want = np.lexsort((np.arange(1500), -scores))[:20]
        hits += len({i for _, i, _ in found} & set(want.tolist()))
    assert hits >= 0.9 * 20 * len(got)


def test_fewer_rows_than_neighbours(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [0.5, -1.0])], "vec_id long, embedding array<float>")
    got = nearest.nearest_by_inner_product(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert list(map(tuple, got)) == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]
    assert nearest.nearest_by_inner_product(table.limit(0), F.lit(True)).collect() == []


def test_queries_of_one_leaf_are_dealt_over_blocks(spark):
    visits, rows = (spark.range(n).select(F.col("id").alias("vec_id"), F.lit(0).alias("leaf")) for n in (1000, 30))
    mine, theirs = nearest.grouped(visits, rows, 5)
    sizes = [r[1] for r in mine.groupBy("block").count().collect()]
    assert sum(sizes) == 1000 and len(sizes) == 5 and max(sizes) < 300
    assert {tuple(r) for r in theirs.groupBy("block").agg(F.count_distinct("vec_id")).collect()} == {(b, 30) for b in range(5)}
