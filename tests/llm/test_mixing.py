import re
from collections import defaultdict

from gridledger.llm import mixing


def fill(sizes, weights, cap):
    """Water-filling by repeated redistribution."""
    total, capped = sum(sizes.values()), set()
    while True:
        rest = total - sum(cap * sizes[s] for s in capped)
        weight = sum(w for s, w in weights.items() if s not in capped)
        target = {s: cap * sizes[s] if s in capped else rest * weights[s] / weight for s in sizes}
        over = {s for s in sizes if s not in capped and target[s] > cap * sizes[s] + 1e-9}
        if not over:
            return target
        capped |= over


def test_targets_match_repeated_redistribution(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 5, "d": 400}, {"a": 1, "b": 1, None: 10_000}, {"a": 7}, {"a": 0, "b": 9}):
        rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, source_size long")
        got = {r.source: r.target for r in mixing.water_fill(mixing.repeating_weights(rows), 3).collect()}
        names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
        want = fill(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, 3)
        assert all(abs(got[s] - want[s]) < 1e-6 for s in sizes), (got, want)


def test_taken_words_follow_targets(spark):
    rows = spark.createDataFrame([(i, "abc"[i % 3] if i % 9 else None, 1 + i % 7) for i in range(6000)],
                                 "doc_id long, source string, size long")
    plan = mixing.plan_copies(rows).collect()
    taken = defaultdict(int)
    for r in plan:
        taken[r.source] += r.copies * r["size"]
        assert 0 <= r.copies <= 3
    targets = {r.source: r.target for r in plan}
    assert all(abs(taken[s] - t) <= 10 for s, t in targets.items())
    assert sorted(plan) == sorted(mixing.plan_copies(rows.repartition(5)).collect())


def test_large_documents_do_not_overshoot(spark):
    sizes = [(i, "a", 5000) for i in range(3)] + [(10 + i, "b", 40 + i) for i in range(50)] + [(70, "b", 5184)] + [
        (100 + i, "c", 9) for i in range(2000)]
    plan = mixing.plan_copies(spark.createDataFrame(sizes, "doc_id long, source string, size long")).collect()
    for source, room in (("a", 2500), ("b", 45), ("c", 9)):
        rows = [r for r in plan if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in rows) - rows[0].target) <= room
