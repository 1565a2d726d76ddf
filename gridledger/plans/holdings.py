"""Jobs over everything held: the stage, the raw table, the fact history, and the feed behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.variant import parse_document
from gridledger.operators.facts import flatten_records, project_facts
from gridledger.operators.held_documents import held_records, repaired_raw
from gridledger.operators.restated import month_sums, restated_totals, series_days, total_vintages
from gridledger.operators.unified import apply_differences, feed_differences, unified_days
from gridledger.plans import inputs
from gridledger.plans.extract import land_recorded, with_content
from gridledger.session import fresh_dir
from gridledger.sources.tables import read_parquet, replace_table


def _written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    target = fresh_dir(spark, label)
    replace_table(df, target)
    return read_parquet(spark, target, df.schema)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return held_records(inputs.stage(spark, tables_dir), inputs.raw(spark, tables_dir))


def resync_raw_with_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table repaired from the stage, written as a table of its own; the raw table stays as it is."""
    return _written(spark, repaired_raw(inputs.stage(spark, tables_dir), inputs.raw(spark, tables_dir)), "raw-repaired")


def restated_monthly_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals with each series-day at its latest value, next to totals that count re-extractions again."""
    return restated_totals(month_sums(series_days(_records(spark, tables_dir))))


def monthly_total_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each monthly total changed with every later month of extractions."""
    return total_vintages(_records(spark, tables_dir))


def unified_daily_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean daily table: each series-day once, with one name per code.

    Values and names each need all records, so these are parsed once and kept as a table.
    """
    return unified_days(_written(spark, _records(spark, tables_dir), "records"), inputs.facts(spark, tables_dir))


def reconcile_with_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series-days that the feed now answers with other values than those held.

    The daily table with these changes applied is written beside the result.
    """
    held = _written(spark, unified_daily_generation(spark, tables_dir), "daily")
    responses = inputs.responses(spark, tables_dir)
    pages = with_content(land_recorded(spark, inputs.requests(spark, tables_dir), responses, fresh_dir(spark, "feed")), responses)
    order = ("run_ts", "request_id", "page_no")
    docs = pages.where("outcome = 'landed'").select(*order, parse_document(F.col("content")).alias("doc"))
    feed = project_facts(flatten_records(docs, keep=order, with_position=True).withColumnRenamed("record_index", "position"),
                         keep=(*order, "position"))
    changes = _written(spark, feed_differences(held, feed), "feed-changes")
    _written(spark, apply_differences(held, changes), "daily-updated")
    return changes.drop("respondent_name", "fuel_type_name")
