import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.keys import number_in_buckets, number_rows


def _rows(n, seed=3):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        a = rnd.choice([None, 1, 2, 3, 4])
        b = rnd.choice([None, "x", "y", "Z", "æ"])
        rows.append((a, b))
    return rows


def _expected(df, order):
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return sorted(tuple(r) for r in df.select(F.row_number().over(w).alias("k"), *order).collect())


@pytest.mark.parametrize("partitions,known", [(None, None), (5, None), (None, 400), (3, 400)])
def test_keys_equal_global_row_number(spark, partitions, known):
    df = spark.createDataFrame(_rows(400), "a int, b string").repartition(7)
    keyed = number_rows(df, "k", ["a", "b"], num_partitions=partitions, known_rows=known)
    got = sorted(tuple(r) for r in keyed.df.select("k", "a", "b").collect())
    assert keyed.rows == 400
    assert [g[0] for g in got] == list(range(1, 401))
    assert got == _expected(df, ["a", "b"])


def test_keys_start_after_existing(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "a int")
    keyed = number_rows(df, "k", ["a"], start=11, num_partitions=2)
    assert sorted(tuple(r) for r in keyed.df.collect()) == [(11, 1), (12, 2), (13, 3)]


def test_keys_of_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    keyed = number_rows(df, "k", ["a"], num_partitions=4)
    assert keyed.rows == 0 and keyed.df.count() == 0


def test_bucketed_numbering_equals_global_order(spark):
    rows = [(rnd_b, i % 7, f"t{i % 5}") for i, rnd_b in enumerate([None, 1, 1, 2, 3, 3, 3, 5] * 30)]
    df = spark.createDataFrame(rows, "b int, c int, d string")
    counts = df.groupBy("b").agg(F.count(F.lit(1)).alias("__n"))
    keyed = number_in_buckets(df, "k", "b", counts, 6, ["b", "c", "d"], rows_per_task=50)
    got = sorted(tuple(r) for r in keyed.df.select("k", "b", "c", "d").collect())
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert got == _expected(df, ["b", "c", "d"])


def test_bucketed_numbering_declines_a_hot_bucket(spark):
    df = spark.createDataFrame([(1, i) for i in range(100)], "b int, c int")
    counts = df.groupBy("b").agg(F.count(F.lit(1)).alias("__n"))
    assert number_in_buckets(df, "k", "b", counts, 1, ["b", "c"], rows_per_task=10) is None


@pytest.mark.parametrize("limit", [10, 40])
def test_an_oversized_bucket_is_split_by_exact_counts(spark, limit):
    rows = [(1 if i % 10 else i % 70, None if i % 3 else i % 4, "same" if i % 2 else f"t{i % 9}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "b int, c int, d string, place long").repartition(5)
    counts = df.groupBy("b").agg(F.count(F.lit(1)).alias("__n"))
    order = ["b", "c", "d", "place"]
    levels = ["c", "d", F.floor(F.col("place") / 20)]
    keyed = number_in_buckets(df, "k", "b", counts, 8, order, rows_per_task=limit, levels=levels)
    got = sorted(tuple(r) for r in keyed.df.select("k", *order).collect())
    assert keyed.rows == 600 and got == _expected(df, order)
    assert "rangepartitioning" not in keyed.df._jdf.queryExecution().toString()
