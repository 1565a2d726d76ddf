"""Approximate aggregates against exact answers computed in DuckDB."""

import math
import os

import duckdb

from gridledger.plans import jobs


def facts_view(folder):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW f AS SELECT * FROM '{os.path.join(folder, 'generation_facts.parquet')}'")
    return con


def test_distinct_series_within_five_percent(spark, data_root):
    for name in ["sf0.01", "sf0.1", "odd"]:
        folder = os.path.join(data_root, name)
        exact = dict(facts_view(folder).sql("""
            SELECT CAST(date_trunc('month', period) AS DATE),
                   count(DISTINCT (respondent_code, fuel_type_code, timezone))
            FROM f WHERE period IS NOT NULL AND respondent_code IS NOT NULL
              AND fuel_type_code IS NOT NULL AND timezone IS NOT NULL GROUP BY 1""").fetchall())
        got = {r.month: r.series_estimate
               for r in jobs.approx_distinct_series_per_month(spark, folder).collect()}
        assert set(got) == set(exact)
        assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantile_ranks_within_tolerance(spark, data_root):
    for name in ["sf0.01", "odd"]:
        folder = os.path.join(data_root, name)
        con = facts_view(folder)
        groups = {}
        for fuel, amount in con.sql("""SELECT fuel_type_code, amount_generated FROM f
                WHERE fuel_type_code IS NOT NULL AND amount_generated IS NOT NULL""").fetchall():
            groups.setdefault(fuel, []).append(amount)
        rows = {r.fuel_type_code: r for r in jobs.approx_daily_quantiles(spark, folder).collect()}
        assert set(rows) == set(groups)
        for fuel, values in groups.items():
            values.sort()
            n = len(values)
            assert rows[fuel].rows == n
            for q, got in [(0.5, rows[fuel].p50), (0.95, rows[fuel].p95)]:
                k = max(1, math.ceil(q * n))
                ranks = [i + 1 for i, v in enumerate(values) if v == got]
                assert ranks and min(abs(r - k) for r in ranks) <= 0.01 * n
