"""Typed records of staged files with their source position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.names import base_name, parse_page_file_name
from gridledger.operators.documents import stage_documents
from gridledger.operators.facts import fact_columns, flatten_records
from gridledger.schemas import FACT_COLUMNS

LINEAGE_KEYS = ["file_name", "doc_index", "record_index"]


def stage_records(stage: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records of every staged file: file_name, doc_index, record_index, rec."""
    docs = stage_documents(stage, keep=keep)
    return flatten_records(docs, keep=("file_name", "doc_index", *keep), with_position=True)


def record_lineage(stage: DataFrame) -> DataFrame:
    """Typed records with file, document and position, plus the run start time
    recovered from the file name (NULL for a non-conforming name).  The name
    is parsed once per file, before the records are exploded."""
    named = stage.withColumn("_run", parse_page_file_name(base_name(F.col("path"))))
    named = named.withColumn("run_ts", F.col("_run.run_ts")).withColumn("page", F.col("_run.page"))
    recs = stage_records(named.drop("_run"), keep=("run_ts", "page"))
    return recs.select(F.col("file_name"), F.col("doc_index").cast("int"),
                       F.col("record_index").cast("int"), "run_ts", "page",
                       *fact_columns(F.col("rec")))


LINEAGE_COLUMNS = LINEAGE_KEYS + ["run_ts"] + FACT_COLUMNS
