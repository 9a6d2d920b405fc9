import zlib
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from starmart.llm import sharding


def smallest_capacity(sizes, shards):
    """By trying every contiguous partition."""
    best = {0: 0}
    for _ in range(shards):
        best = {
            end: min(max(best[s], sum(sizes[s:end])) for s in best if s <= end) for end in range(len(sizes) + 1)
        }
    return best[len(sizes)]


@given(st.lists(st.integers(0, 40), min_size=1, max_size=12), st.integers(1, 5))
def test_cuts_reach_the_smallest_largest_shard(sizes, shards):
    cuts = [0, *sharding.minimax_cuts(sizes, shards), len(sizes)]
    assert cuts == sorted(cuts) and len(cuts) == shards + 1
    assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == smallest_capacity(sizes, shards)


def test_every_row_gets_one_slot_and_copies_stay_together(spark):
    texts = [f"text number {i} " * (i % 7) for i in range(400)] + ["copy"] * 300 + [None, "", "ü" * 999]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = sharding.shard_by_bytes(docs, 8, lanes=16).collect()
    want = [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows]
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:3]) for r in got)
    slots, size, shards_of = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
        shards_of[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(8))
    assert all(len(s) == 1 for s in shards_of.values())
    assert max(size.values()) - min(size.values()) < 2500
    assert sharding.shard_by_bytes(docs.limit(0), 8).collect() == []
