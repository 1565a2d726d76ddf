"""Clusters are checked by brute force, the forecast on held-out days."""

import math
import os

from pyspark.sql import functions as F

from gridledger.operators import models
from gridledger.plans import inputs
from gridledger.plans.jobs import next_day_generation_forecast


def test_clusters_assign_nearest_centre(spark, small_dir):
    rows = models.fuel_mix_clusters(inputs.facts(spark, small_dir)).collect()
    assert rows
    centres = {r.cluster: r.centre for r in rows}
    for r in rows:
        dists = {c: math.sqrt(sum((r.shares[f] - ctr[f]) ** 2 for f in r.shares))
                 for c, ctr in centres.items()}
        assert abs(dists[r.cluster] - r.distance) < 1e-9
        assert dists[r.cluster] <= min(dists.values()) + 1e-9
    mix = models.annual_fuel_mix(inputs.facts(spark, small_dir))
    assert len(rows) == mix.count()


def test_forecast_beats_naive_on_held_out_days(spark, data_root):
    facts = inputs.facts(spark, os.path.join(data_root, "sf0.1"))
    train = facts.where(F.col("period") < "2024-06-01")
    fc = models.next_day_forecast(train)
    actual = models.daily_series(facts).withColumnRenamed("period", "forecast_period")
    joined = fc.join(actual, models.SERIES + ["forecast_period"])
    err = joined.select(
        F.expr("percentile(abs(forecast - y), 0.5)").alias("model"),
        F.expr("percentile(abs(last_amount - y), 0.5)").alias("naive"),
        F.count(F.lit(1)).alias("n")).first()
    assert err.n > 20
    assert err.model < err.naive


def test_backtest_forecasts_do_not_see_the_days_they_forecast(spark, small_dir):
    facts = inputs.facts(spark, small_dir)
    rows = models.forecast_backtest(facts).collect()
    first = min(r.period for r in rows)
    assert len(rows) >= 500 and (max(r.period for r in rows) - first).days < 28
    error = sorted(abs(r.forecast - r.actual) for r in rows), sorted(abs(r.naive - r.actual) for r in rows)
    assert error[0][len(rows) // 2] <= error[1][len(rows) // 2]
    middle = sorted(r.period for r in rows)[len(rows) // 2]
    changed = facts.withColumn("amount_generated", F.when(F.col("period") >= middle, F.col("amount_generated") * 3 + 1)
                               .otherwise(F.col("amount_generated")))
    again = {tuple(r[:4]): r.forecast for r in models.forecast_backtest(changed).collect()}
    assert all(abs(again[tuple(r[:4])] - r.forecast) < 1e-6 for r in rows if r.period <= middle)


def test_next_day_forecast_by_name(spark, tiny_dir):
    rows = next_day_generation_forecast(spark, tiny_dir).collect()
    assert rows and all((r.forecast_period - r.last_period).days == 1 for r in rows)
