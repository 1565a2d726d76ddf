"""Every document held in the stage or the raw table, each file once.

A staged file counts as it is now, whatever was loaded under its name before.  A
file that the stage has lost counts as it was first loaded.  So pending,
rewritten and repeated loads of the raw table make no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.names import base_name, parse_page_file_name, stage_name
from gridledger.functions.variant import parse_document
from gridledger.operators.documents import stage_documents
from gridledger.operators.facts import flatten_records, project_facts
from gridledger.operators.stage_audit import rewritten_after_load


def first_loads(raw: DataFrame, stage: DataFrame) -> DataFrame:
    """Raw rows of the files that the stage has lost, from each file's first load only."""
    first = (raw.groupBy("file_name").agg(F.min("loaded_at").alias("loaded_at"))
             .join(stage.select(stage_name(F.col("path")).alias("file_name")), "file_name", "left_anti"))
    return raw.join(first, ["file_name", "loaded_at"], "left_semi")


def repaired_raw(stage: DataFrame, raw: DataFrame) -> DataFrame:
    """The raw table as it should be: ``file_name``, ``json_data`` and the file's ``state``.

    The state is 'pending' (not loaded yet), 'rewritten' (since its load), 'lost' (from the stage) or 'unchanged'.
    """
    staged = stage_documents(stage, with_text=True).select("file_name", "json_data")
    loaded = raw.select("file_name").distinct().withColumn("_loaded", F.lit(True))
    rewritten = rewritten_after_load(stage, raw).select("file_name").withColumn("_rewritten", F.lit(True))
    state = F.when(F.col("_loaded").isNull(), "pending").when(F.col("_rewritten"), "rewritten").otherwise("unchanged")
    staged = staged.join(loaded.join(rewritten, "file_name", "left"), "file_name", "left")
    return staged.select("file_name", "json_data", state.alias("state")).unionByName(
        first_loads(raw, stage).select("file_name", "json_data", F.lit("lost").alias("state")))


def held_records(stage: DataFrame, raw: DataFrame) -> DataFrame:
    """Typed records of all held documents with the run time and page of their file's name."""
    run = parse_page_file_name(base_name(F.col("path")))
    staged = stage_documents(stage.withColumn("_run", run), keep=("_run",)).select("_run", "doc")
    lost = first_loads(raw, stage).select(parse_page_file_name(base_name(F.col("file_name"))).alias("_run"),
                                          parse_document(F.col("json_data")).alias("doc"))
    records = flatten_records(staged.unionByName(lost), keep=("_run",))
    return project_facts(records.select("rec", "_run.run_ts", "_run.page"), keep=("run_ts", "page"))
