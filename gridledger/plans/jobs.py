"""Batch jobs over a folder of tables, one function per report.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; nothing
is collected.  Parameters of a report are keyword arguments with the defaults
a daily user runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.names import base_name, parse_page_file_name
from gridledger.operators import (analytics, approx, documents, extractions, fact_quality, fetch_log,
                                  gaps, lineage, stage_audit,
                                  models, monthly, selection)
from gridledger.operators.facts import fact_columns
from gridledger.plans import inputs
from gridledger.schemas import FACT_COLUMNS, MONTHLY_SCHEMA
from gridledger.session import fresh_dir
from gridledger.sources.stage import list_stage
from gridledger.sources.tables import BATCH_COLUMN, append_batch, read_batches, read_parquet, replace_table


def read_stage_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged file as untyped documents with file name and position."""
    return documents.documents_as_text(
        documents.stage_documents(inputs.stage(spark, tables_dir), with_text=True))


def record_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of every staged file, traceable to file, document, position."""
    return lineage.record_lineage(inputs.stage(spark, tables_dir)).select(*lineage.LINEAGE_COLUMNS)


def stage_monthly_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files straight to monthly totals, without history."""
    recs = lineage.stage_records(inputs.stage(spark, tables_dir))
    facts = recs.select(*fact_columns(F.col("rec")))
    return monthly.rebuild_monthly(facts)


def rebuild_monthly_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals over the whole fact table, written as a new table and read back in order."""
    target = fresh_dir(spark, "monthly")
    replace_table(monthly.rebuild_monthly(inputs.facts(spark, tables_dir)), target)
    return monthly.order_monthly(read_parquet(spark, target, MONTHLY_SCHEMA))


def monthly_generation_by_timezone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals with the time zone kept as a key."""
    return monthly.monthly_by_timezone(inputs.facts(spark, tables_dir))


def list_stage_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged files with size in bytes and modification time."""
    return list_stage(inputs.stage(spark, tables_dir))


def stage_compaction_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files by run day and size class, with the files left after merging."""
    return stage_audit.compaction_plan(inputs.stage(spark, tables_dir))


def stage_file_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run start time and page number recovered from each staged file's name."""
    st = inputs.stage(spark, tables_dir)
    parsed = parse_page_file_name(base_name(F.col("path")))
    return st.select("path", parsed["run_ts"].alias("run_ts"), parsed["page"].alias("page"),
                     parsed["conforming"].alias("conforming"))


# --- selections --------------------------------------------------------------

def generation_in_period(spark: SparkSession, tables_dir: str, start="2024-01-01",
                         end="2024-03-31") -> DataFrame:
    """Facts of a date range, both ends inclusive."""
    return selection.filter_period(inputs.facts(spark, tables_dir), start, end)


def generation_for_respondents(spark: SparkSession, tables_dir: str,
                               respondents=("XNOR",)) -> DataFrame:
    """Facts whose respondent is one of the listed codes."""
    return selection.filter_facets(inputs.facts(spark, tables_dir),
                                   {"respondent_code": list(respondents)})


def series_page_slice(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """One page of a daily series request in the feed's fixed order."""
    return selection.series_page(inputs.facts(spark, tables_dir), **params)


# --- fact quality --------------------------------------------------------------

def name_variants_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_quality.name_variants(inputs.facts(spark, tables_dir))


def timezone_double_reporting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_quality.timezone_double_reporting(inputs.facts(spark, tables_dir))


def repeated_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_quality.repeated_fact_rows(inputs.facts(spark, tables_dir))


def anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_quality.anomaly_days(inputs.facts(spark, tables_dir))


# --- analytics -----------------------------------------------------------------

def daily_totals_by_respondent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_totals_by_respondent(inputs.facts(spark, tables_dir))


def fuel_mix_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.fuel_mix_share(inputs.facts(spark, tables_dir))


def monthly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_change(inputs.facts(spark, tables_dir))


def rolling_7day_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rolling_7day_average(inputs.facts(spark, tables_dir))


def year_to_date_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.year_to_date_cumulative(inputs.facts(spark, tables_dir))


def peak_day_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.peak_day_per_month(inputs.facts(spark, tables_dir))


def top_respondents_per_fuel_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_respondents_per_fuel_year(inputs.facts(spark, tables_dir))


def dominant_fuel_per_respondent_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.dominant_fuel_per_respondent_month(inputs.facts(spark, tables_dir))


def respondent_share_of_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.respondent_share_of_all(inputs.facts(spark, tables_dir))


def annual_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.annual_rollup(inputs.facts(spark, tables_dir))


def series_freshness(spark: SparkSession, tables_dir: str, as_of="2024-06-30") -> DataFrame:
    return analytics.series_freshness(inputs.facts(spark, tables_dir), as_of)


def respondent_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.respondent_directory(inputs.facts(spark, tables_dir))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.series_gaps(inputs.facts(spark, tables_dir))


def missing_respondent_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.missing_respondent_days(inputs.facts(spark, tables_dir))


def gap_filled_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.gap_filled_daily_series(inputs.facts(spark, tables_dir))


def approx_distinct_series_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_series_per_month(inputs.facts(spark, tables_dir))


def approx_daily_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_quantiles(inputs.facts(spark, tables_dir))


# --- stage audits ----------------------------------------------------------------

def validate_stage_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_audit.validate_stage_files(inputs.stage(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_audit.schema_drift(inputs.stage(spark, tables_dir))


def value_encoding_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_audit.value_encoding_profile(inputs.stage(spark, tables_dir))


def pending_stage_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_audit.pending_stage_files(inputs.stage(spark, tables_dir),
                                           inputs.raw(spark, tables_dir))


def rewritten_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_audit.rewritten_after_load(inputs.stage(spark, tables_dir),
                                            inputs.raw(spark, tables_dir))


def orphan_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_audit.orphan_raw_files(inputs.stage(spark, tables_dir),
                                        inputs.raw(spark, tables_dir))


def repeated_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_audit.repeated_loads(inputs.raw(spark, tables_dir))


def load_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_audit.load_progress(inputs.stage(spark, tables_dir))


def run_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_audit.run_completeness(inputs.stage(spark, tables_dir))


def unlogged_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_audit.unlogged_runs(inputs.stage(spark, tables_dir),
                                     inputs.requests(spark, tables_dir))


# --- fetch log ---------------------------------------------------------------------

def plan_page_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch_log.plan_page_offsets(inputs.requests(spark, tables_dir))


def page_fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch_log.page_fetch_outcomes(inputs.attempts(spark, tables_dir))


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch_log.request_outcomes(inputs.requests(spark, tables_dir),
                                      inputs.attempts(spark, tables_dir))


def landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch_log.landing_reconciliation(
        inputs.requests(spark, tables_dir), inputs.attempts(spark, tables_dir),
        inputs.stage(spark, tables_dir), inputs.raw(spark, tables_dir))


def retry_wait_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch_log.retry_wait_audit(inputs.attempts(spark, tables_dir))


def fetch_retry_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server errors, retries and waits of each extraction run against its budget."""
    return fetch_log.retry_budget(inputs.requests(spark, tables_dir), inputs.attempts(spark, tables_dir))


def failure_summary_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch_log.failure_summary_by_day(inputs.attempts(spark, tables_dir))


def prior_day_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch_log.prior_day_check(inputs.requests(spark, tables_dir))


# --- extractions -------------------------------------------------------------------

def _lineage(spark, tables_dir):
    return lineage.record_lineage(inputs.stage(spark, tables_dir))


def duplicate_extraction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extractions.duplicate_extractions(_lineage(spark, tables_dir))


def late_arriving_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extractions.late_arriving_records(_lineage(spark, tables_dir))


def value_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extractions.value_revisions(_lineage(spark, tables_dir))


def request_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extractions.request_coverage(inputs.requests(spark, tables_dir),
                                        _lineage(spark, tables_dir))


def validate_records(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every staged record breaking the record rules, one row per issue.

    The issue rows are written as one batch of a quarantine table (a fresh
    folder under the shared folder unless ``quarantine`` is given), and this
    run's batch is returned read back; validation only flags records, the facts
    keep them.
    """
    target = quarantine or fresh_dir(spark, "quarantine")
    issues = stage_audit.validate_records(inputs.stage(spark, tables_dir))
    run = uuid.uuid4().hex
    append_batch(issues, target, run)
    return (read_batches(spark, target, issues.schema, keep_batch=True)
            .where(F.col(BATCH_COLUMN) == run).drop(BATCH_COLUMN))


# --- models ------------------------------------------------------------------------

def fuel_mix_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Respondent-years grouped by fuel-mix shares (k-means)."""
    return models.fuel_mix_clusters(inputs.facts(spark, tables_dir), k=k)


def next_day_generation_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day generation forecast per respondent, fuel and time zone."""
    return models.next_day_forecast(inputs.facts(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str, holdout_days: int = 28) -> DataFrame:
    """Forecasts of the latest days next to the values that came."""
    return models.forecast_backtest(inputs.facts(spark, tables_dir), holdout_days)
