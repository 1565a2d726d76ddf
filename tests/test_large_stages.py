"""What a task holds in memory, and how often the stage is parsed, follow from the plans."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridledger.operators import fact_quality
from gridledger.operators.extractions import latest_values
from gridledger.operators.fact_quality import repeated_fact_rows
from gridledger.operators.facts import flatten_records, project_facts
from gridledger.functions.variant import parse_document
from gridledger.plans import holdings, jobs
from gridledger.schemas import FACT_SCHEMA
from gridledger.sources.stage import balance, stream_stage_folder
from gridledger.streaming.common import LISTING_TASKS, RunStats, run_to_end


@pytest.fixture
def plan(capsys):
    """A query's physical plan as text, from the result down to the scans."""
    def text(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out
    return text


def test_whole_records_are_sorted_after_they_are_dealt_out_by_key(spark, small_dir, plan):
    records = jobs._lineage(spark, small_dir)
    for df in (latest_values(records), jobs.value_revisions(spark, small_dir)):
        before_the_shuffle = plan(df).split("Exchange hashpartitioning(period")[-1]
        assert "Generate" in before_the_shuffle
        assert "Sort" not in before_the_shuffle and "Aggregate" not in before_the_shuffle


def test_the_duplicates_report_parses_the_stage_once(spark, small_dir, plan):
    assert plan(jobs.duplicate_extraction_report(spark, small_dir)).count("Generate posexplode(try_variant_get") == 1


def test_the_daily_table_reads_records_that_are_parsed_already(spark, small_dir, plan):
    assert "Generate" not in plan(holdings.unified_daily_generation(spark, small_dir))


def test_repeated_rows_are_counted_in_tasks_of_bounded_size(spark, monkeypatch, plan):
    monkeypatch.setattr(fact_quality, "ROWS_PER_TASK", 2)
    day = dt.date(2024, 1, 1)
    rows = [(day, "NG", "Gas", f"X{i // 3}", None, "E", "E", i // 3, "MWh") for i in range(100)]
    found = repeated_fact_rows(spark.createDataFrame(rows, FACT_SCHEMA))
    assert ", 51), REPARTITION_BY_NUM" in plan(found)
    assert {r.respondent_code: r.copies for r in found.collect()} == {f"X{i}": 3 for i in range(33)}


def test_elements_that_are_no_records_keep_their_rows(spark):
    text = '{"response": {"data": [null, 3, {"value": 2.5, "respondent": {"a": 1}, "fueltype": 7.50, "timezone": true}]}}'
    docs = spark.createDataFrame([(text,)], "j string").select(parse_document(F.col("j")).alias("doc"))
    got = [tuple(r) for r in project_facts(flatten_records(docs)).collect()]
    assert got == [(None,) * 9, (None,) * 9, (None, "7.5", None, '{"a":1}', None, "true", None, 3, None)]


def test_each_core_gets_several_shares_of_unlike_files(spark):
    cores = spark.sparkContext.defaultParallelism
    files = spark.range(100).selectExpr("cast(id as string) as path").repartition(cores + 1)
    assert balance(files).rdd.getNumPartitions() == cores + 1
    assert balance(files, per_core=4).rdd.getNumPartitions() == 4 * cores


def test_few_tasks_look_up_the_files_of_a_batch(spark, tmp_path):
    (tmp_path / "stage").mkdir()
    (tmp_path / "stage" / "a.json").write_text("{}")
    before, seen = spark.conf.get(LISTING_TASKS), []
    writer = stream_stage_folder(spark, str(tmp_path / "stage")).writeStream.foreachBatch(
        lambda batch, epoch: seen.append(int(spark.conf.get(LISTING_TASKS)))).option("checkpointLocation", str(tmp_path / "checkpoint"))
    run_to_end(writer, RunStats())
    assert seen == [4 * spark.sparkContext.defaultParallelism] and spark.conf.get(LISTING_TASKS) == before
