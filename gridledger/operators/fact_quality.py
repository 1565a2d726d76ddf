"""Data-quality reports over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.schemas import FACT_COLUMNS

NAME_VARIANTS_SQL = """
WITH pairs AS (
  SELECT 'fuel' AS kind, fuel_type_code AS code, fuel_type_name AS name, period FROM generation_facts
  UNION ALL
  SELECT 'respondent', respondent_code, respondent_name, period FROM generation_facts),
g AS (
  SELECT kind, code, name, count(*) AS rows, min(period) AS first_period, max(period) AS last_period
  FROM pairs WHERE code IS NOT NULL GROUP BY kind, code, name)
SELECT * FROM g
WHERE (kind, code) IN (SELECT kind, code FROM g GROUP BY kind, code HAVING count(*) >= 2)
"""

TIMEZONE_DOUBLE_REPORTING_SQL = """
SELECT period, respondent_code, fuel_type_code, CAST(count(DISTINCT timezone) AS INTEGER) AS timezones,
       count(*) AS rows, CAST(sum(amount_generated) AS BIGINT) AS amount_generated
FROM generation_facts GROUP BY ALL HAVING count(DISTINCT timezone) >= 2
"""

REPEATED_FACT_ROWS_SQL = """
SELECT *, count(*) AS copies FROM generation_facts GROUP BY ALL HAVING count(*) >= 2
"""

ANOMALY_DAYS_SQL = """
WITH s AS (
  SELECT respondent_code, fuel_type_code, timezone, median(amount_generated) AS m
  FROM generation_facts WHERE amount_generated IS NOT NULL GROUP BY ALL),
d AS (
  SELECT f.respondent_code, f.fuel_type_code, f.timezone, s.m,
         median(abs(f.amount_generated - s.m)) AS mad
  FROM generation_facts f JOIN s
    ON f.respondent_code IS NOT DISTINCT FROM s.respondent_code
   AND f.fuel_type_code IS NOT DISTINCT FROM s.fuel_type_code
   AND f.timezone IS NOT DISTINCT FROM s.timezone
  WHERE f.amount_generated IS NOT NULL GROUP BY ALL)
SELECT f.period, f.respondent_code, f.fuel_type_code, f.timezone, f.amount_generated,
       CAST(d.m AS DOUBLE) AS series_median, CAST(d.mad AS DOUBLE) AS series_mad,
       abs(f.amount_generated - d.m) / d.mad AS score
FROM generation_facts f JOIN d
  ON f.respondent_code IS NOT DISTINCT FROM d.respondent_code
 AND f.fuel_type_code IS NOT DISTINCT FROM d.fuel_type_code
 AND f.timezone IS NOT DISTINCT FROM d.timezone
WHERE f.amount_generated IS NOT NULL AND d.mad > 0 AND abs(f.amount_generated - d.m) > 10 * d.mad
"""

SERIES = ["respondent_code", "fuel_type_code", "timezone"]
#: Fact rows that one task compares at most, about; their texts are held in memory.
ROWS_PER_TASK = 2_000_000


def name_variants(facts: DataFrame) -> DataFrame:
    """Codes carrying two or more names (NULL counts as a name), one row per
    (kind, code, name) with its row count and period span."""
    def one(kind: str, code: str, name: str) -> DataFrame:
        return facts.where(F.col(code).isNotNull()).select(
            F.lit(kind).alias("kind"), F.col(code).alias("code"), F.col(name).alias("name"),
            "period")
    pairs = one("fuel", "fuel_type_code", "fuel_type_name").unionByName(
        one("respondent", "respondent_code", "respondent_name"))
    grouped = pairs.groupBy("kind", "code", "name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("period").alias("first_period"),
        F.max("period").alias("last_period"))
    # The window runs over one row per (kind, code, name): bounded by the
    # number of names a code carries, not by its rows.
    names = F.count(F.lit(1)).over(Window.partitionBy("kind", "code"))
    return grouped.withColumn("_names", names).where(F.col("_names") >= 2).drop("_names")


def timezone_double_reporting(facts: DataFrame) -> DataFrame:
    """(period, respondent, fuel) reported under two or more time zones."""
    return (facts.groupBy("period", "respondent_code", "fuel_type_code")
            .agg(F.count_distinct("timezone").cast("int").alias("timezones"),
                 F.count(F.lit(1)).alias("rows"),
                 F.sum("amount_generated").alias("amount_generated"))
            .where(F.col("timezones") >= 2))


def repeated_fact_rows(facts: DataFrame) -> DataFrame:
    """Distinct fact rows occurring at least twice, with their copy count.

    Nearly all rows are distinct, so counting before the shuffle would only fill
    memory.  The rows are dealt out to as many tasks as their number needs.
    """
    tasks = max(facts.sparkSession.sparkContext.defaultParallelism, facts.count() // ROWS_PER_TASK + 1)
    return (facts.repartition(tasks, *FACT_COLUMNS).groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the result keeps one copy of
    each key column (the left one)."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def anomaly_days(facts: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Rows whose amount is more than ``threshold`` MADs from its series median.

    Medians are exact with bounded memory per series (see
    ``quantiles.exact_median``), so a hot series never gathers in one task.
    The per-series statistics (one row per series) are joined back to the
    rows; adaptive execution broadcasts them when they are small and splits
    skewed partitions otherwise.
    """
    from gridledger.operators.quantiles import exact_median

    amounts = facts.where(F.col("amount_generated").isNotNull())
    med = exact_median(amounts, SERIES, "amount_generated", "series_median")
    dev = null_safe_join(amounts, med, SERIES).withColumn(
        "_dev", F.abs(F.col("amount_generated") - F.col("series_median")))
    mad = exact_median(dev, SERIES, "_dev", "series_mad").where(F.col("series_mad") > 0)
    stats = null_safe_join(med, mad, SERIES)
    diff = F.abs(F.col("amount_generated") - F.col("series_median"))
    return (null_safe_join(amounts, stats, SERIES)
            .where(diff > threshold * F.col("series_mad"))
            .select("period", *SERIES, "amount_generated", "series_median", "series_mad",
                    (diff / F.col("series_mad")).alias("score")))
