"""Request-style selections over the fact table: period range, facets, paging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.schemas import FACT_COLUMNS

# Fixed order of a daily series page; every fact column takes part, so rows
# tied on all of them are identical and interchangeable.
PAGE_ORDER = [("period", "desc"), ("respondent_code", "asc"), ("fuel_type_code", "asc"),
              ("timezone", "asc"), ("amount_generated", "asc"), ("fuel_type_name", "asc"),
              ("respondent_name", "asc"), ("timezone_description", "asc"), ("units", "asc")]

GENERATION_IN_PERIOD_SQL = """
SELECT * FROM generation_facts
WHERE period BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""

GENERATION_FOR_RESPONDENTS_SQL = """
SELECT * FROM generation_facts WHERE respondent_code IN ('XNOR')
"""

SERIES_PAGE_SLICE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY period DESC NULLS FIRST, respondent_code NULLS FIRST,
           fuel_type_code NULLS FIRST, timezone NULLS FIRST, amount_generated NULLS FIRST,
           fuel_type_name NULLS FIRST, respondent_name NULLS FIRST,
           timezone_description NULLS FIRST, units NULLS FIRST) - 1 AS position, *
  FROM generation_facts
  WHERE period BETWEEN DATE '2021-01-01' AND DATE '2024-06-30' AND respondent_code IN ('XNOR'))
WHERE position >= 0 AND position < 5000
"""


def _as_date(value) -> Column:
    if isinstance(value, (dt.date, str)):
        return F.lit(str(value)).cast("date")
    return value


def filter_period(facts: DataFrame, start, end, column: str = "period") -> DataFrame:
    """Rows with ``start <= period <= end``; NULL periods never match."""
    return facts.where(F.col(column).between(_as_date(start), _as_date(end)))


def filter_facets(facts: DataFrame, facets: dict[str, list[str]]) -> DataFrame:
    """Rows whose column equals one of the listed values exactly; an empty list
    selects nothing and NULL never matches."""
    out = facts
    for column, values in facets.items():
        out = out.where(F.col(column).isin(list(values)) if values else F.lit(False))
    return out


def select_series(facts: DataFrame, frequency: str = "daily",
                  measures: tuple[str, ...] = ("value",)) -> DataFrame:
    """The daily ``value`` series is the only one the fact table holds; any
    other grain or measure selects no rows."""
    if frequency != "daily" or list(measures) != ["value"]:
        return facts.where(F.lit(False))
    return facts


def _order_cols(order: list[tuple[str, str]]) -> list[Column]:
    return [F.desc_nulls_first(c) if d == "desc" else F.asc_nulls_first(c) for c, d in order]


def page_slice(df: DataFrame, order: list[tuple[str, str]], offset: int = 0,
               length: int = 5000) -> DataFrame:
    """Rows at positions ``offset <= position < offset + length`` of a fixed order.

    Rows are counted per value of the leading column (the day, for a series).
    The counts tell which values the page overlaps, and only their rows are
    sorted and numbered, each value's on its own, however deep the page is.
    """
    lead, direction = order[0]
    sizes = df.groupBy(F.col(lead).alias("_lead")).agg(F.count(F.lit(1)).alias("_size"))
    # One row per leading value, so this window stays small.
    before = Window.orderBy(*_order_cols([("_lead", direction)])).rowsBetween(Window.unboundedPreceding, -1)
    met = sizes.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0))).where(
        (F.col("_start") < offset + length) & (F.col("_start") + F.col("_size") > offset))
    rows = df.join(met, F.col(lead).eqNullSafe(F.col("_lead")))
    place = F.row_number().over(Window.partitionBy("_lead").orderBy(*_order_cols(order)))
    return (rows.withColumn("position", F.col("_start") + place - 1)
            .where((F.col("position") >= offset) & (F.col("position") < offset + length))
            .drop("_lead", "_size", "_start"))


def series_page(facts: DataFrame, start="2021-01-01", end="2024-06-30",
                respondents=("XNOR",), offset: int = 0, length: int = 5000,
                frequency: str = "daily", measures=("value",)) -> DataFrame:
    """One page of a daily series request, as the feed serves it."""
    rows = filter_facets(filter_period(facts, start, end), {"respondent_code": list(respondents)})
    rows = select_series(rows, frequency, tuple(measures))
    return page_slice(rows, PAGE_ORDER, offset, length).select("position", *FACT_COLUMNS)
