"""Missing days in daily series and their interpolation.

Each present day is paired with the next present day of its series by a
``lead`` over the series' distinct days, so gaps are found without generating
a calendar and the window holds one row per present day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["respondent_code", "fuel_type_code", "timezone"]

SERIES_GAPS_SQL = """
WITH d AS (SELECT DISTINCT respondent_code, fuel_type_code, timezone, period
           FROM generation_facts WHERE period IS NOT NULL),
n AS (SELECT *, lead(period) OVER (PARTITION BY respondent_code, fuel_type_code, timezone
                                   ORDER BY period) AS nxt FROM d)
SELECT respondent_code, fuel_type_code, timezone, CAST(period + 1 AS DATE) AS gap_start,
       CAST(nxt - 1 AS DATE) AS gap_end, CAST(nxt - period - 1 AS INTEGER) AS days
FROM n WHERE nxt > period + 1
"""

MISSING_RESPONDENT_DAYS_SQL = """
WITH d AS (SELECT DISTINCT respondent_code, period FROM generation_facts
           WHERE period IS NOT NULL AND respondent_code IS NOT NULL),
n AS (SELECT *, lead(period) OVER (PARTITION BY respondent_code ORDER BY period) AS nxt FROM d)
SELECT respondent_code, CAST(period + 1 AS DATE) AS start_day, CAST(nxt - 1 AS DATE) AS end_day,
       CAST(nxt - period - 1 AS INTEGER) AS days
FROM n WHERE nxt > period + 1
"""

GAP_FILLED_SQL = """
WITH d AS (
  SELECT respondent_code, fuel_type_code, timezone, period, sum(amount_generated)::HUGEINT AS v
  FROM generation_facts
  WHERE period IS NOT NULL AND respondent_code IS NOT NULL AND fuel_type_code IS NOT NULL
    AND timezone IS NOT NULL AND amount_generated IS NOT NULL GROUP BY ALL),
n AS (SELECT *, lead(period) OVER w AS nxt, lead(v) OVER w AS nv FROM d
      WINDOW w AS (PARTITION BY respondent_code, fuel_type_code, timezone ORDER BY period)),
g AS (SELECT n.*, CAST(k AS INTEGER) AS k FROM n,
      LATERAL (SELECT unnest(range(0, CASE WHEN nxt IS NULL THEN 1 ELSE nxt - period END)) AS k))
SELECT respondent_code, fuel_type_code, timezone, CAST(period + k AS DATE) AS period,
       CAST(CASE WHEN k = 0 THEN v ELSE
         sign(v * (nxt - period) + (nv - v) * k)
         * ((2 * abs(v * (nxt - period) + (nv - v) * k) + (nxt - period)) // (2 * (nxt - period)))
       END AS BIGINT) AS amount_generated,
       k > 0 AS filled
FROM g
"""


def _next_present(days: DataFrame, keys: list[str], value: str | None = None) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("period")
    out = days.withColumn("_next", F.lead("period").over(w))
    if value:
        out = out.withColumn("_next_value", F.lead(value).over(w))
    return out


def series_gaps(facts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Maximal runs of absent days strictly inside each series' span."""
    keys = keys or SERIES
    days = facts.where(F.col("period").isNotNull()).select(*keys, "period").distinct()
    n = _next_present(days, keys)
    gap = F.datediff("_next", "period") - 1
    return (n.where(gap > 0)
            .select(*keys, F.date_add("period", 1).alias("gap_start"),
                    F.date_sub("_next", 1).alias("gap_end"), gap.cast("int").alias("days")))


def missing_respondent_days(facts: DataFrame) -> DataFrame:
    """Day ranges inside a respondent's span with no fact at all, ready to request again."""
    rows = facts.where(F.col("respondent_code").isNotNull())
    gaps = series_gaps(rows, ["respondent_code"])
    return gaps.select("respondent_code", F.col("gap_start").alias("start_day"),
                       F.col("gap_end").alias("end_day"), "days")


def _round_half_away(num: str, den: str):
    """Column ``num`` divided by column ``den`` (positive), rounded half away
    from zero, computed exactly with integer division on decimals."""
    q = F.expr(f"(2 * abs({num}) + {den}) div (2 * {den})")
    return F.signum(F.col(num)).cast("decimal(38,0)") * q


def gap_filled_daily_series(facts: DataFrame) -> DataFrame:
    """Complete daily series; missing days take the straight-line value between
    the nearest known days, rounded half away from zero."""
    rows = facts.where(F.col("period").isNotNull() & F.col("respondent_code").isNotNull()
                       & F.col("fuel_type_code").isNotNull() & F.col("timezone").isNotNull()
                       & F.col("amount_generated").isNotNull())
    known = rows.groupBy(*SERIES, "period").agg(F.sum("amount_generated").alias("v"))
    n = _next_present(known, SERIES, "v")
    span = F.coalesce(F.datediff("_next", "period"), F.lit(1))
    steps = n.withColumn("_span", span).select(
        *SERIES, "period", "v", "_next", "_next_value", "_span",
        F.explode(F.sequence(F.lit(0), F.col("_span") - 1)).alias("k"))
    v = F.col("v").cast("decimal(38,0)")
    num = v * F.col("_span") + (F.col("_next_value").cast("decimal(38,0)") - v) * F.col("k")
    filled = steps.withColumn("_num", num).withColumn("_den", F.col("_span").cast("decimal(38,0)"))
    value = F.when(F.col("k") == 0, F.col("v")).otherwise(
        _round_half_away("_num", "_den").cast("bigint"))
    return filled.select(*SERIES, F.date_add("period", F.col("k")).alias("period"),
                         value.alias("amount_generated"), (F.col("k") > 0).alias("filled"))
