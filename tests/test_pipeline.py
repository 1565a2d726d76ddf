"""The daily pipeline on a folder of JSON files: golden pages and restarts.

All page contents below are made up for the tests.
"""

import datetime as dt
import glob
import json
import os
import tempfile
import time
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from gridledger.plans.incremental import daily_load_and_refresh, extract_load_and_refresh
from gridledger.schemas import FACT_SCHEMA
from gridledger.sources.stage import read_stage_folder
from gridledger.streaming import pipeline
from gridledger.streaming.pipeline import (PipelineTables, consume_new_rows, ingest_new_files,
                                           read_facts, read_monthly, read_raw, run_pipeline)


def record(period, fuel, name, tz, value):
    return {"period": period, "fueltype": fuel, "type-name": name, "respondent": "NY",
            "respondent-name": "New York", "timezone": tz, "timezone-description": tz,
            "value": value, "value-units": "megawatthours"}


PAGE_A = [record("2024-01-31", "NG", "Natural Gas", "Eastern", "100"),
          record("2024-01-31", "NG", "Natural Gas", "Central", "110"),
          record("2024-01-31", "WND", "Wind", "Eastern", "12.5"),
          record("2024-01-31", "SUN", "Solar", "Eastern", None)]
PAGE_B = [record("2024-02-01", "NG", "Natural Gas", "Eastern", 90),
          record("2024-02-01", "WND", "Wind", "Eastern", "-2.5")]


def envelope(recs):
    return json.dumps({"response": {"total": str(len(recs)), "data": recs}})


def land(stage, name, recs, age_days=0):
    path = os.path.join(stage, name)
    with open(path, "w") as f:
        f.write(envelope(recs))
    if age_days:
        old = time.time() - age_days * 86400
        os.utime(path, (old, old))


def monthly(spark, t):
    return [(r.month, r.fuel_type_code, r.amount_generated) for r in read_monthly(spark, t).collect()]


@pytest.fixture()
def tables():
    root = tempfile.mkdtemp(prefix="gridledger-pipeline-")
    stage = os.path.join(root, "stage")
    os.makedirs(stage)
    t = PipelineTables(stage=stage, raw=f"{root}/raw", facts=f"{root}/facts",
                       monthly=f"{root}/monthly", work=f"{root}/work", stage_format="files")
    return t


def counts(spark, t):
    return read_raw(spark, t).count(), read_facts(spark, t).count()


def test_golden_pages_and_incremental_runs(spark, tables):
    t = tables
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    land(t.stage, "2024-02-01_16-10-00_0.json", PAGE_A)
    assert run_pipeline(spark, t) == "All tables updated"
    assert counts(spark, t) == (1, 4)
    assert monthly(spark, t) == [(jan, "SUN", None), (jan, "NG", 210), (jan, "WND", 13)]

    marker = os.path.join(t.work, "markers", "monthly")
    before = os.path.getmtime(marker)
    run_pipeline(spark, t)
    assert counts(spark, t) == (1, 4)
    assert os.path.getmtime(marker) == before  # nothing new: monthly not rewritten

    land(t.stage, "2024-02-02_16-10-00_0.json", PAGE_B)
    land(t.stage, "2024-02-03_16-10-00_0.json", [])
    run_pipeline(spark, t)
    assert counts(spark, t) == (3, 6)
    assert monthly(spark, t) == [(jan, "SUN", None), (jan, "NG", 210), (jan, "WND", 13),
                                 (feb, "NG", 90), (feb, "WND", -3)]

    land(t.stage, "2024-02-01_16-10-00_0.json", PAGE_A[:1])  # rewritten in place
    run_pipeline(spark, t)
    assert counts(spark, t) == (3, 6)

    land(t.stage, "2024-02-05_16-10-00_0.json", PAGE_B)  # same day extracted again
    run_pipeline(spark, t)
    assert counts(spark, t) == (4, 8)
    assert (feb, "NG", 180) in monthly(spark, t) and (feb, "WND", -6) in monthly(spark, t)

    land(t.stage, "2024-02-06_16-10-00_0.json", PAGE_A, age_days=30)  # old modification time
    run_pipeline(spark, t)
    assert counts(spark, t) == (5, 12)
    assert (jan, "NG", 420) in monthly(spark, t) and (jan, "WND", 26) in monthly(spark, t)

    # A stop after the facts are committed but before the monthly rebuild.
    land(t.stage, "2024-02-07_16-10-00_0.json", PAGE_B)
    ingest_new_files(spark, t)
    consume_new_rows(spark, t)
    assert (feb, "NG", 270) not in monthly(spark, t)
    run_pipeline(spark, t)
    assert counts(spark, t) == (6, 14)
    assert (feb, "NG", 270) in monthly(spark, t) and (feb, "WND", -9) in monthly(spark, t)

    # The month-by-month refreshes left the same table as a full rebuild.
    from gridledger.operators.monthly import rebuild_monthly
    full = sorted(tuple(r) for r in rebuild_monthly(read_facts(spark, t)).collect())
    assert sorted(tuple(r) for r in read_monthly(spark, t).collect()) == full


def test_rows_consumed_before_a_replay_are_not_consumed_again(spark, tables, monkeypatch):
    """Ingest stops after writing raw rows, a refresh consumes them, then all runs again."""
    write = pipeline.append_batch

    def stop_at_the_index(df, path, *args, **kwargs):
        if path.endswith(pipeline.NAME_INDEX):
            raise RuntimeError("stopped")
        write(df, path, *args, **kwargs)

    land(tables.stage, "2024-02-01_16-10-00_0.json", PAGE_A)
    with monkeypatch.context() as patch:
        patch.setattr(pipeline, "append_batch", stop_at_the_index)
        with pytest.raises(Exception, match="stopped"):
            ingest_new_files(spark, tables)
    pipeline.refresh(spark, tables)
    assert counts(spark, tables) == (1, 4)
    run_pipeline(spark, tables)
    assert counts(spark, tables) == (1, 4)


def test_stored_months_are_in_order(spark, tables):
    values = [5, None, 70, -3, 20]
    land(tables.stage, "2024-02-01_16-10-00_0.json",
         [record("2024-01-31", f"F{i}", "Fuel", "Eastern", v) for i, v in enumerate(values)])
    run_pipeline(spark, tables)
    (part,) = glob.glob(f"{tables.monthly}/month=2024-01-01/*.parquet")
    assert pq.ParquetFile(part).read().column("amount_generated").to_pylist() == [None, 70, 20, 5, -3]


def test_replayed_batch_is_not_duplicated(spark, tables):
    """Rewriting a batch id replaces that batch instead of adding rows."""
    from gridledger.sources.tables import append_batch, read_batches
    from gridledger.schemas import RAW_SCHEMA
    rows = spark.createDataFrame([("{}", "a.json", dt.datetime(2024, 1, 1))], RAW_SCHEMA)
    append_batch(rows, tables.raw, "q-000000000001")
    append_batch(rows, tables.raw, "q-000000000001")
    append_batch(rows, tables.raw, "q-000000000002")
    assert read_batches(spark, tables.raw, RAW_SCHEMA).count() == 2


def test_bad_content_fails_the_load(spark, tables):
    with open(os.path.join(tables.stage, "2024-03-01_16-10-00_0.json"), "w") as f:
        f.write('{"response": {"total": 1, "data": []}} trailing text')  # made up, not JSON
    with pytest.raises(Exception):
        ingest_new_files(spark, tables)


def test_equal_names_in_subfolders_are_different_files(spark, tables):
    for day, recs in (("day=1", PAGE_A), ("day=2", PAGE_B), ("a b+c", PAGE_B)):
        os.makedirs(os.path.join(tables.stage, day))
        land(tables.stage, f"{day}/2024-02-02_16-10-00_0.json", recs)
    for _ in range(2):
        ingest_new_files(spark, tables)
        assert sorted(r.file_name for r in read_raw(spark, tables).collect()) == [
            f"{day}/2024-02-02_16-10-00_0.json" for day in ("a b+c", "day=1", "day=2")]


def test_texts_of_loaded_files_are_not_shuffled(spark, tables):
    land(tables.stage, "2024-02-02_16-10-00_0.json", PAGE_A)
    files = read_stage_folder(spark, tables.stage).repartition(4)
    query = pipeline.new_stage_rows(spark, files, tables)._jdf.queryExecution()
    plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(query, "formatted")
    shuffles = [step for step in plan.split("\n\n") if "Arguments: hashpartitioning" in step]
    assert shuffles and not any("content" in step for step in shuffles)


def test_the_marker_has_one_size_for_any_number_of_history_files(spark, tables):
    sizes = set()
    for parts in (1, 9):
        path = f"{tables.work}/history-{parts}"
        spark.createDataFrame([], FACT_SCHEMA).unionByName(spark.createDataFrame(
            [(None, str(i), *[None] * 7) for i in range(50)], FACT_SCHEMA)).repartition(parts).write.parquet(path)
        marker = pipeline.facts_fingerprint(spark, replace(tables, fact_history=[path]))
        assert marker == pipeline.facts_fingerprint(spark, replace(tables, fact_history=[path]))
        assert marker.split("#")[1].startswith(f"{parts}:")
        sizes.add(len(marker) < 60)
    assert sizes == {True}
