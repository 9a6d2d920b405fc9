import random

from starmart.operators import graph


def labels(spark, pairs, n):
    edges = spark.createDataFrame(pairs, "src long, dst long")
    vertices = spark.range(1, n + 1)
    return dict(map(tuple, graph.connected_components(vertices, edges).collect()))


def test_long_chain_is_one_component(spark, monkeypatch):
    rounds = []
    real = graph.store
    monkeypatch.setattr(graph, "store", lambda df, name: rounds.append(1) or real(df, name))
    chain = [1, *range(300, 1, -1)]
    assert set(labels(spark, list(zip(chain, chain[1:])), 300).values()) == {1}
    assert len(rounds) <= 20


def test_random_graph_equals_union_find(spark):
    rng = random.Random(4)
    pairs = [(rng.randint(1, 200), rng.randint(1, 200)) for _ in range(110)] + [(5, 5), (None, 7)]
    root = list(range(201))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs[:-1]:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    assert labels(spark, pairs, 200) == {v: find(v) for v in range(1, 201)}
