"""Readers for the tables a job folder holds (``<folder>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridledger.schemas import (FACT_SCHEMA, FEED_RESPONSE_SCHEMA, FETCH_ATTEMPT_SCHEMA,
                                FETCH_REQUEST_SCHEMA, RAW_SCHEMA, STAGE_SCHEMA)
from gridledger.session import table_path
from gridledger.sources.stage import read_stage_table
from gridledger.sources.tables import read_parquet

STAGE = "landed_pages"
RAW = "raw_docs"
FACTS = "generation_facts"
REQUESTS = "fetch_requests"
ATTEMPTS = "fetch_attempts"
RESPONSES = "feed_responses"

SCHEMAS = {STAGE: STAGE_SCHEMA, RAW: RAW_SCHEMA, FACTS: FACT_SCHEMA,
           REQUESTS: FETCH_REQUEST_SCHEMA, ATTEMPTS: FETCH_ATTEMPT_SCHEMA,
           RESPONSES: FEED_RESPONSE_SCHEMA}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, read with its declared schema (no inference)."""
    return read_parquet(spark, table_path(tables_dir, name), SCHEMAS[name])


def stage(spark, tables_dir):
    """The stage table, spread over the cores when it scans in few partitions."""
    return read_stage_table(spark, table_path(tables_dir, STAGE))


def raw(spark, tables_dir):
    return read(spark, tables_dir, RAW)


def facts(spark, tables_dir):
    return read(spark, tables_dir, FACTS)


def requests(spark, tables_dir):
    return read(spark, tables_dir, REQUESTS)


def attempts(spark, tables_dir):
    return read(spark, tables_dir, ATTEMPTS)


def responses(spark, tables_dir):
    return read(spark, tables_dir, RESPONSES)
