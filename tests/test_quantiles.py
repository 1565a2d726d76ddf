"""Exact medians against a brute-force median on built rows, hot group included."""

import random
import statistics

from gridledger.operators.quantiles import exact_median


def test_exact_median_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    # a hot group with heavy repeats, small odd and even groups, a NULL key,
    # a group of one value and a group whose values are all NULL
    rows += [("hot", rnd.choice([1, 2, 2, 3, 5, 8, 13, 21]) * rnd.randint(1, 50)) for _ in range(20000)]
    rows += [("odd", v) for v in [5, 1, 9]]
    rows += [("even", v) for v in [4, 1, 9, 7]]
    rows += [(None, v) for v in [-3, -3, 10]]
    rows += [("one", 42)]
    rows += [("nulls", None), ("nulls", None)]
    rows += [("neg", v) for v in [-(2 ** 40), 0, 2 ** 40, 7, 7, 7]]
    df = spark.createDataFrame(rows, "k string, v bigint")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v", accuracy=100).collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert got == {k: float(statistics.median(vs)) for k, vs in groups.items()}
