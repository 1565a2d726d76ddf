from collections import Counter, defaultdict

from gridledger.llm import sharding


def test_shards_are_even_and_hold_the_mixture(spark):
    rows = spark.createDataFrame([(i, "big" if i % 3 else f"s{i % 10}") for i in range(3000)], "doc_id long, source string")
    out = sharding.interleave(rows, 7).collect()
    sizes = Counter(r.shard for r in out)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source, n in Counter(r.source for r in out).items():
        each = Counter(r.shard for r in out if r.source == source)
        assert all(abs(each[s] - n / 7) <= 4 for s in range(7)), source
    assert sorted(out) == sorted(sharding.interleave(rows.repartition(3), 7).collect())
