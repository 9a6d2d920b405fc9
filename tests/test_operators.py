import random
from collections import Counter

from pyspark.sql import functions as F

from starmart.operators.graph import connected_components, group_edges
from starmart.operators.quality import check_foreign_key, check_primary_keys, null_counts
from starmart.operators.sketches import frequent_items


def test_key_checks_report_each_violation_once(spark):
    parent = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id int")
    child = spark.createDataFrame([(1,), (3,), (3,), (None,)], "fk int")
    pk = [(r.key_value, r.row_count) for r in check_primary_keys({"p": (parent, "id")}).collect()]
    assert len(pk) == 2 and set(pk) == {(1, 2), (None, 1)}
    fk = check_foreign_key(child, "fk", parent, "id").first()
    assert (fk.orphan_count, fk.null_count) == (2, 1)


def test_null_counts_are_zero_on_empty_input(spark):
    df = spark.createDataFrame([], "a int, b string")
    assert {r.column_name: r.null_count for r in null_counts(df).collect()} == {"a": 0, "b": 0}


def test_frequent_items_bound_holds_with_small_capacity(spark):
    rnd = random.Random(5)
    values = [rnd.choice(["hot"] * 30 + [f"v{i}" for i in range(200)]) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "k string").repartition(4)
    capacity = 20
    got = {r.k: r.estimated_count for r in frequent_items(df, "k", capacity).collect()}
    n = got.pop(None)
    exact = Counter(values)
    assert n == len(values)
    for k, est in got.items():
        assert exact[k] - n / (capacity + 1) <= est <= exact[k]
    assert all(k in got for k, c in exact.items() if c > n / (capacity + 1))


def test_components_match_brute_force(spark):
    rnd = random.Random(11)
    groups = [(f"g{rnd.randint(0, 40)}", v) for v in range(1, 120) for _ in range(rnd.randint(0, 2))]
    members = spark.createDataFrame(groups, "g string, v int")
    vertices = spark.createDataFrame([(v,) for v in range(1, 120)], "v int")
    got = {r.v: r.component for r in connected_components(vertices, group_edges(members, "g", "v"), "v").collect()}
    parent = {v: v for v in range(1, 120)}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_group = {}
    for g, v in groups:
        by_group.setdefault(g, []).append(v)
    for vs in by_group.values():
        for v in vs[1:]:
            a, b = find(vs[0]), find(v)
            parent[max(a, b)] = min(a, b)
    expected = {v: min(u for u in parent if find(u) == find(v)) for v in parent}
    assert got == expected


def test_keys_of_any_type_are_checked(spark):
    wide = spark.createDataFrame([(3_000_000_000,), (3_000_000_000,), (None,), (4,)], "trans_id long")
    small = spark.createDataFrame([(7,), (7,)], "id int")
    text = spark.createDataFrame([("x",), ("x",), ("y",)], "name string")
    found = lambda **tables: {tuple(r) for r in check_primary_keys({n: (df, df.columns[0]) for n, df in tables.items()}).collect()}
    assert found(wide=wide, small=small) == {("wide", 3_000_000_000, 2), ("wide", None, 1), ("small", 7, 2)}
    assert found(wide=wide, text=text) == {("wide", "3000000000", 2), ("wide", None, 1), ("text", "x", 2)}
