"""Time-series analytics over the fact table.

Most reports first reduce rows to one sum per (respondent, fuel, day) or
(respondent, fuel, month) with map-side partial aggregation; the windows that
follow are partitioned by series, so each window partition holds at most one
row per day of that series, however many rows a hot respondent carries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.dates import month_of

CODES = ["respondent_code", "fuel_type_code"]


def complete_rows(facts: DataFrame) -> DataFrame:
    """Rows with period, respondent, fuel and amount all present."""
    return facts.where(F.col("period").isNotNull() & F.col("respondent_code").isNotNull()
                       & F.col("fuel_type_code").isNotNull()
                       & F.col("amount_generated").isNotNull())


def daily_by_series(facts: DataFrame) -> DataFrame:
    """Sum per (respondent, fuel, day) over time zones and copies."""
    return (complete_rows(facts).groupBy(*CODES, "period")
            .agg(F.sum("amount_generated").alias("daily")))


def monthly_by_fuel(facts: DataFrame) -> DataFrame:
    """Sum per (month, respondent, fuel) over complete rows."""
    return (complete_rows(facts)
            .groupBy(month_of(F.col("period")).alias("month"), *CODES)
            .agg(F.sum("amount_generated").alias("amount_generated")))


def _share(num, den):
    return F.when(den != 0, num / den)


DAILY_TOTALS_SQL = """
SELECT period, respondent_code, CAST(sum(amount_generated) AS BIGINT) AS amount_generated,
       count(*) AS rows, CAST(count(DISTINCT fuel_type_code) AS INTEGER) AS fuels
FROM generation_facts GROUP BY ALL
"""


def daily_totals_by_respondent(facts: DataFrame) -> DataFrame:
    return facts.groupBy("period", "respondent_code").agg(
        F.sum("amount_generated").alias("amount_generated"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("fuel_type_code").cast("int").alias("fuels"))


_COMPLETE = ("period IS NOT NULL AND respondent_code IS NOT NULL AND fuel_type_code IS NOT NULL "
             "AND amount_generated IS NOT NULL")

FUEL_MIX_SHARE_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', period) AS DATE) AS month, respondent_code, fuel_type_code,
         CAST(sum(amount_generated) AS BIGINT) AS amount_generated
  FROM generation_facts WHERE {_COMPLETE} GROUP BY ALL)
SELECT *, CAST(sum(amount_generated) OVER (PARTITION BY month, respondent_code) AS BIGINT) AS respondent_total,
       CASE WHEN sum(amount_generated) OVER (PARTITION BY month, respondent_code) <> 0
            THEN amount_generated / sum(amount_generated) OVER (PARTITION BY month, respondent_code) END AS share
FROM m
"""


def fuel_mix_share(facts: DataFrame) -> DataFrame:
    m = monthly_by_fuel(facts)
    total = F.sum("amount_generated").over(Window.partitionBy("month", "respondent_code"))
    return (m.withColumn("respondent_total", total)
            .withColumn("share", _share(F.col("amount_generated"), F.col("respondent_total"))))


MONTHLY_CHANGE_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', period) AS DATE) AS month, respondent_code, fuel_type_code,
         CAST(sum(amount_generated) AS BIGINT) AS amount_generated
  FROM generation_facts WHERE {_COMPLETE} GROUP BY ALL)
SELECT c.month, c.respondent_code, c.fuel_type_code, c.amount_generated,
       p.amount_generated AS prev_month_amount, y.amount_generated AS prev_year_amount,
       CASE WHEN p.amount_generated <> 0 THEN c.amount_generated / p.amount_generated - 1 END AS mom_ratio,
       CASE WHEN y.amount_generated <> 0 THEN c.amount_generated / y.amount_generated - 1 END AS yoy_ratio
FROM m c
LEFT JOIN m p ON p.respondent_code = c.respondent_code AND p.fuel_type_code = c.fuel_type_code
             AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
LEFT JOIN m y ON y.respondent_code = c.respondent_code AND y.fuel_type_code = c.fuel_type_code
             AND y.month = CAST(c.month - INTERVAL 12 MONTH AS DATE)
"""


def monthly_change(facts: DataFrame) -> DataFrame:
    """Month-over-month and year-over-year change per respondent and fuel.

    One aggregate gives the monthly sums; a range window over a month index
    picks the value exactly one and twelve months earlier (NULL when that
    month is absent), so the facts are scanned once and each window
    partition holds one row per month of a series.
    """
    m = monthly_by_fuel(facts).withColumn(
        "_idx", F.year("month") * 12 + F.month("month"))
    w = Window.partitionBy(*CODES).orderBy("_idx")
    out = m.select(
        "month", *CODES, "amount_generated",
        F.first("amount_generated").over(w.rangeBetween(-1, -1)).alias("prev_month_amount"),
        F.first("amount_generated").over(w.rangeBetween(-12, -12)).alias("prev_year_amount"))
    return out.select(
        "*", (_share(F.col("amount_generated"), F.col("prev_month_amount")) - 1).alias("mom_ratio"),
        (_share(F.col("amount_generated"), F.col("prev_year_amount")) - 1).alias("yoy_ratio"))


ROLLING_7DAY_SQL = f"""
WITH d AS (
  SELECT respondent_code, fuel_type_code, period, CAST(sum(amount_generated) AS BIGINT) AS daily
  FROM generation_facts WHERE {_COMPLETE} GROUP BY ALL)
SELECT respondent_code, fuel_type_code, period, daily,
       CAST(count(*) OVER w AS INTEGER) AS days_in_window, avg(daily) OVER w AS avg_7d
FROM d
WINDOW w AS (PARTITION BY respondent_code, fuel_type_code ORDER BY period
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""


def rolling_7day_average(facts: DataFrame, days: int = 7) -> DataFrame:
    d = daily_by_series(facts).withColumn("_day", F.unix_date("period"))
    w = Window.partitionBy(*CODES).orderBy("_day").rangeBetween(-(days - 1), 0)
    return d.select(*CODES, "period", "daily",
                    F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
                    F.avg("daily").over(w).alias("avg_7d"))


YEAR_TO_DATE_SQL = f"""
WITH d AS (
  SELECT respondent_code, fuel_type_code, period, CAST(sum(amount_generated) AS BIGINT) AS daily
  FROM generation_facts WHERE {_COMPLETE} GROUP BY ALL)
SELECT *, CAST(sum(daily) OVER (PARTITION BY respondent_code, fuel_type_code, year(period)
                                ORDER BY period) AS BIGINT) AS ytd
FROM d
"""


def year_to_date_cumulative(facts: DataFrame) -> DataFrame:
    d = daily_by_series(facts)
    w = (Window.partitionBy(*CODES, F.year("period")).orderBy("period")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return d.select(*CODES, "period", "daily", F.sum("daily").over(w).alias("ytd"))


PEAK_DAY_SQL = f"""
WITH d AS (
  SELECT respondent_code, fuel_type_code, period, CAST(sum(amount_generated) AS BIGINT) AS daily
  FROM generation_facts WHERE {_COMPLETE} GROUP BY ALL)
SELECT CAST(date_trunc('month', period) AS DATE) AS month, respondent_code, fuel_type_code,
       arg_max(period, (daily, -epoch(period))) AS peak_period, max(daily) AS peak_amount,
       CAST(count(*) AS INTEGER) AS days
FROM d GROUP BY ALL
"""


def peak_day_per_month(facts: DataFrame) -> DataFrame:
    """Day of the greatest daily sum per (month, respondent, fuel); ties go to
    the earliest day (the order key is (daily, -day))."""
    d = daily_by_series(facts)
    return d.groupBy(month_of(F.col("period")).alias("month"), *CODES).agg(
        F.max_by("period", F.struct(F.col("daily"), -F.unix_date("period"))).alias("peak_period"),
        F.max("daily").alias("peak_amount"),
        F.count(F.lit(1)).cast("int").alias("days"))


TOP_RESPONDENTS_SQL = f"""
WITH y AS (
  SELECT CAST(year(period) AS INTEGER) AS year, fuel_type_code, respondent_code,
         CAST(sum(amount_generated) AS BIGINT) AS amount_generated
  FROM generation_facts WHERE {_COMPLETE} GROUP BY ALL),
r AS (
  SELECT year, fuel_type_code,
         CAST(row_number() OVER (PARTITION BY year, fuel_type_code
                                 ORDER BY amount_generated DESC, respondent_code) AS INTEGER) AS rank,
         respondent_code, amount_generated FROM y)
SELECT * FROM r WHERE rank <= 5
"""


def top_respondents_per_fuel_year(facts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest generators of each fuel in each year (a top-k report).

    Ranking runs over one row per (year, fuel, respondent)."""
    y = (complete_rows(facts)
         .groupBy(F.year("period").alias("year"), "fuel_type_code", "respondent_code")
         .agg(F.sum("amount_generated").alias("amount_generated")))
    w = Window.partitionBy("year", "fuel_type_code").orderBy(
        F.desc("amount_generated"), F.asc("respondent_code"))
    return (y.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("year").cast("int"), "fuel_type_code", F.col("rank").cast("int"),
                    "respondent_code", "amount_generated"))


DOMINANT_FUEL_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', period) AS DATE) AS month, respondent_code, fuel_type_code,
         CAST(sum(amount_generated) AS BIGINT) AS amount_generated
  FROM generation_facts WHERE {_COMPLETE} GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY month, respondent_code
                               ORDER BY amount_generated DESC, fuel_type_code) AS rn,
         CAST(sum(amount_generated) OVER (PARTITION BY month, respondent_code) AS BIGINT) AS respondent_total
  FROM m)
SELECT month, respondent_code, fuel_type_code, amount_generated, respondent_total,
       CASE WHEN respondent_total <> 0 THEN amount_generated / respondent_total END AS share
FROM r WHERE rn = 1
"""


def dominant_fuel_per_respondent_month(facts: DataFrame) -> DataFrame:
    m = monthly_by_fuel(facts)
    part = Window.partitionBy("month", "respondent_code")
    ranked = m.withColumn("respondent_total", F.sum("amount_generated").over(part)) \
        .withColumn("_rn", F.row_number().over(
            part.orderBy(F.desc("amount_generated"), F.asc("fuel_type_code"))))
    return (ranked.where(F.col("_rn") == 1)
            .select("month", "respondent_code", "fuel_type_code", "amount_generated",
                    "respondent_total",
                    _share(F.col("amount_generated"), F.col("respondent_total")).alias("share")))


RESPONDENT_SHARE_SQL = f"""
WITH d AS (
  SELECT period, fuel_type_code, respondent_code, CAST(sum(amount_generated) AS BIGINT) AS amount_generated
  FROM generation_facts WHERE {_COMPLETE} GROUP BY ALL)
SELECT *, CAST(sum(amount_generated) OVER (PARTITION BY period, fuel_type_code) AS BIGINT) AS fuel_total,
       CASE WHEN sum(amount_generated) OVER (PARTITION BY period, fuel_type_code) <> 0
            THEN amount_generated / sum(amount_generated) OVER (PARTITION BY period, fuel_type_code) END AS share
FROM d
"""


def respondent_share_of_all(facts: DataFrame) -> DataFrame:
    d = (complete_rows(facts).groupBy("period", "fuel_type_code", "respondent_code")
         .agg(F.sum("amount_generated").alias("amount_generated")))
    total = F.sum("amount_generated").over(Window.partitionBy("period", "fuel_type_code"))
    return (d.withColumn("fuel_total", total)
            .withColumn("share", _share(F.col("amount_generated"), F.col("fuel_total"))))


ANNUAL_ROLLUP_SQL = f"""
SELECT CASE grouping(year, respondent_code, fuel_type_code)
         WHEN 0 THEN 'respondent_fuel' WHEN 1 THEN 'respondent' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, respondent_code, fuel_type_code,
       CAST(sum(amount_generated) AS BIGINT) AS amount_generated, count(*) AS rows
FROM (SELECT CAST(year(period) AS INTEGER) AS year, respondent_code, fuel_type_code, amount_generated
      FROM generation_facts WHERE {_COMPLETE})
GROUP BY ROLLUP (year, respondent_code, fuel_type_code)
"""

_LEVELS = {0: "respondent_fuel", 1: "respondent", 3: "year", 7: "all"}


def annual_rollup(facts: DataFrame) -> DataFrame:
    """Annual sums with subtotals per respondent, per year and overall (ROLLUP)."""
    rows = complete_rows(facts).select(F.year("period").cast("int").alias("year"),
                                       "respondent_code", "fuel_type_code", "amount_generated")
    rolled = rows.rollup("year", "respondent_code", "fuel_type_code").agg(
        F.sum("amount_generated").alias("amount_generated"), F.count(F.lit(1)).alias("rows"),
        F.grouping_id().alias("_gid"))
    level = F.lit(None).cast("string")
    for gid, name in _LEVELS.items():
        level = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(level)
    return rolled.select(level.alias("level"), "year", "respondent_code", "fuel_type_code",
                         "amount_generated", "rows")


SERIES_FRESHNESS_SQL = """
SELECT respondent_code, min(period) AS first_period, max(period) AS last_period,
       CAST(DATE '2024-06-30' - max(period) AS INTEGER) AS days_behind,
       CAST(count(DISTINCT (fuel_type_code, timezone)) AS INTEGER) AS series, count(*) AS rows
FROM generation_facts WHERE period IS NOT NULL AND respondent_code IS NOT NULL GROUP BY ALL
"""


def series_freshness(facts: DataFrame, as_of="2024-06-30") -> DataFrame:
    rows = facts.where(F.col("period").isNotNull() & F.col("respondent_code").isNotNull())
    as_of_col = F.lit(str(as_of) if isinstance(as_of, (str, dt.date)) else as_of).cast("date")
    return rows.groupBy("respondent_code").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.count_distinct(F.struct("fuel_type_code", "timezone")).cast("int").alias("series"),
        F.count(F.lit(1)).alias("rows"),
    ).select("respondent_code", "first_period", "last_period",
             F.datediff(as_of_col, F.col("last_period")).cast("int").alias("days_behind"),
             "series", "rows")


RESPONDENT_DIRECTORY_SQL = """
WITH r AS (SELECT * FROM generation_facts
           WHERE respondent_code IS NOT NULL AND respondent_name IS NOT NULL AND period IS NOT NULL),
n AS (SELECT respondent_code, period, respondent_name, count(*) AS c FROM r GROUP BY ALL),
cur AS (SELECT respondent_code,
               arg_min(respondent_name, (-epoch(period), -c, respondent_name)) AS current_name
        FROM n GROUP BY ALL)
SELECT r.respondent_code, any_value(cur.current_name) AS current_name,
       CAST(count(DISTINCT respondent_name) AS INTEGER) AS names,
       min(period) AS first_period, max(period) AS last_period,
       CAST(count(DISTINCT fuel_type_code) AS INTEGER) AS fuels
FROM r JOIN cur USING (respondent_code) GROUP BY r.respondent_code
"""


def respondent_directory(facts: DataFrame) -> DataFrame:
    """Respondent dimension: current name (the name on the latest day, ties to
    the most frequent that day, then the smallest), name count, span, fuels."""
    rows = facts.where(F.col("respondent_code").isNotNull() & F.col("respondent_name").isNotNull()
                       & F.col("period").isNotNull())
    per_day = rows.groupBy("respondent_code", "period", "respondent_name").agg(
        F.count(F.lit(1)).alias("c"))
    current = per_day.groupBy("respondent_code").agg(F.min_by(
        "respondent_name",
        F.struct(-F.unix_date("period"), -F.col("c"), F.col("respondent_name"))).alias("current_name"))
    spans = rows.groupBy("respondent_code").agg(
        F.count_distinct("respondent_name").cast("int").alias("names"),
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.count_distinct("fuel_type_code").cast("int").alias("fuels"))
    return spans.join(current, "respondent_code").select(
        "respondent_code", "current_name", "names", "first_period", "last_period", "fuels")
