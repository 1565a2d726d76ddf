"""Monthly generation totals and their ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.dates import month_of
from gridledger.schemas import MONTHLY_COLUMNS

# DuckDB statement of the monthly total over a fact table named generation_facts.
MONTHLY_GENERATION_SQL = """
SELECT CAST(date_trunc('month', period) AS DATE) AS month,
       fuel_type_code, fuel_type_name, respondent_code, respondent_name, units,
       CAST(sum(amount_generated) AS BIGINT) AS amount_generated
FROM generation_facts
GROUP BY ALL
"""

MONTHLY_BY_TIMEZONE_SQL = """
SELECT CAST(date_trunc('month', period) AS DATE) AS month,
       fuel_type_code, fuel_type_name, respondent_code, respondent_name, units, timezone,
       CAST(sum(amount_generated) AS BIGINT) AS amount_generated
FROM generation_facts
GROUP BY ALL
"""


def monthly_generation(facts: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum of amounts per month, fuel code and name, respondent code and name,
    units (plus ``extra_keys``).  NULL is a key value of its own; a group of
    only NULL amounts sums to NULL.  Partial sums are combined map-side, so a
    hot group costs one row per task before the shuffle."""
    keys = [month_of(F.col("period")).alias("month"), "fuel_type_code", "fuel_type_name",
            "respondent_code", "respondent_name", "units", *extra_keys]
    return facts.groupBy(*keys).agg(F.sum("amount_generated").alias("amount_generated"))


def order_monthly(monthly: DataFrame) -> DataFrame:
    """Month ascending (NULL last), then the total descending (NULL first)."""
    return monthly.orderBy(F.asc_nulls_last("month"), F.desc_nulls_first("amount_generated"))


def sorted_months(monthly: DataFrame) -> DataFrame:
    """Rows laid out for a table partitioned by month: each month in one file,
    largest totals first (NULL before them)."""
    return (monthly.select(*MONTHLY_COLUMNS).repartitionByRange("month")
            .sortWithinPartitions("month", F.desc_nulls_first("amount_generated")))


def rebuild_monthly(facts: DataFrame) -> DataFrame:
    """The monthly table in its stored column order and row order."""
    return order_monthly(monthly_generation(facts)).select(*MONTHLY_COLUMNS)


def monthly_by_timezone(facts: DataFrame) -> DataFrame:
    """Monthly totals keeping the time zone as a key."""
    out = monthly_generation(facts, extra_keys=("timezone",))
    return order_monthly(out).select(*MONTHLY_COLUMNS[:-1], "timezone", "amount_generated")
