import math

import numpy as np

from gridledger.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, deviation string"


def test_components_match_a_library_solver():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 17, 64):
        for values in (rng.exponential(1, size), 2.0 ** -np.arange(size), np.arange(size) // 3 + 1.0, np.ones(size)):
            basis, _ = np.linalg.qr(rng.normal(size=(size, size)))
            a = basis * values @ basis.T
            a = (a + a.T) / 2
            found, vectors = whitening.principal_components(a)
            assert np.abs(found - np.linalg.eigvalsh(a)[::-1]).max() < 1e-13 * size * np.abs(values).max()
            assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-13 * size
            assert np.abs(a @ vectors - vectors * found).max() < 1e-13 * size * np.abs(values).max()


def test_polar_factor_of_an_ill_conditioned_matrix():
    rng = np.random.default_rng(2)
    left, right = (np.linalg.qr(rng.normal(size=(30, 30)))[0] for _ in range(2))
    a = left * 10.0 ** -np.linspace(0, 12, 30) @ right
    u, _, v = np.linalg.svd(a)
    got = whitening.polar(a)
    assert np.abs(got.T @ got - np.eye(30)).max() < 1e-13
    assert np.abs(got - u @ v).max() < 1e-3


def test_matches_whitening_in_one_place(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 8)) @ np.diag(1.5 ** -np.arange(8)) @ rng.normal(size=(8, 8))).astype(np.float32)
    rows = [(i, v.tolist(), "old") for i, v in enumerate(vectors)]
    rows += [(500 + i, rows[0][1], "old") for i in range(100)] + [rows[1]]
    rows += [(900, None, ""), (901, [1.0] * 7 + [None], ""), (902, [math.nan] * 8, ""), (903, [math.inf] * 8, ""),
             (904, [], ""), (905, [3e38] * 8, ""), (None, rows[2][1], "")]
    got = whitening.whitened_components(spark.createDataFrame(rows, SCHEMA).repartition(5), 6).collect()
    kept = [r for r in rows if r[0] is None or r[0] < 900]
    assert len(got) == 6 * len(kept)
    x = {r[0]: np.floor(64 * np.array(r[1])).astype(np.int64) + 1_000_000 for r in kept}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    centre = fit - fit.mean(0)
    values, basis = np.linalg.eigh(centre.T @ centre / len(fit))
    white = {i: (v - fit.mean(0)) @ basis[:, ::-1] / np.sqrt(values[::-1]) for i, v in x.items()}
    signs = {r.component: np.sign(r.whitened * white[0][r.component - 1]) for r in got if r.vec_id == 0}
    for r in got:
        assert r.n == len(fit) and r.identity_error < 1e-9
        assert r.deviation == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], fit.sum(0), strict=True))
        assert abs(r.whitened * signs[r.component] - white[r.vec_id][r.component - 1]) < 1e-8
        assert abs(r.explained - values[::-1][r.component - 1] / values.sum()) < 1e-12


def test_tables_without_variance(spark):
    assert whitening.whitened_components(spark.createDataFrame([], SCHEMA)).count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0], "") for i in range(5)], SCHEMA)
    assert whitening.whitened_components(same).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], "") for i in range(5)], SCHEMA)
    assert {r.component for r in whitening.whitened_components(line).collect()} == {1}
