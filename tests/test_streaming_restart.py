"""Streaming jobs stopped and restarted part-way give the one-run result."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest

from gridledger.operators.monthly import monthly_generation
from gridledger.operators.facts import raw_to_facts
from gridledger.plans import incremental
from gridledger.schemas import FETCH_ATTEMPT_SCHEMA, RAW_SCHEMA, STAGE_SCHEMA
from gridledger.sources.tables import stream_parquet
from gridledger.streaming import monitors, upsert


def split_copy(src, dest, parts):
    frame = pd.read_parquet(src)
    os.makedirs(dest)
    size = (len(frame) + parts - 1) // parts
    return [frame.iloc[i * size:(i + 1) * size] for i in range(parts)]


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="gridledger-restart-")


def test_latest_value_upsert_survives_restart(spark, tiny_dir, work):
    stage = os.path.join(work, "stage")
    # Later files first, so an older extraction arrives after a newer one.
    pieces = split_copy(os.path.join(tiny_dir, "landed_pages.parquet"), stage, 2)[::-1]
    table = os.path.join(work, "latest")
    for i, piece in enumerate(pieces):
        piece.to_parquet(os.path.join(stage, f"part-{i}.parquet"))
        stream = stream_parquet(spark, stage, STAGE_SCHEMA)
        upsert.stream_upsert(spark, stream, table, work)
    upsert.stream_upsert(spark, stream_parquet(spark, stage, STAGE_SCHEMA), table, work)
    got = sorted((tuple(r) for r in upsert.read_latest(spark, table).collect()), key=repr)
    once = sorted((tuple(r) for r in incremental.latest_extraction_upsert(spark, tiny_dir).collect()), key=repr)
    assert got == once


def test_monthly_totals_survive_restart(spark, tiny_dir, work):
    raw_dir = os.path.join(work, "raw")
    pieces = split_copy(os.path.join(tiny_dir, "raw_docs.parquet"), raw_dir, 3)
    out, ck = os.path.join(work, "totals"), os.path.join(work, "checkpoint")
    for i, piece in enumerate(pieces):
        piece.to_parquet(os.path.join(raw_dir, f"part-{i}.parquet"))
        monitors.stream_monthly_totals(spark, stream_parquet(spark, raw_dir, RAW_SCHEMA), out, ck)
    monitors.stream_monthly_totals(spark, stream_parquet(spark, raw_dir, RAW_SCHEMA), out, ck)
    got = sorted((tuple(r) for r in monitors.monthly_totals(spark, out).collect()), key=repr)
    raw = spark.read.schema(RAW_SCHEMA).parquet(os.path.join(tiny_dir, "raw_docs.parquet"))
    exp = sorted((tuple(r) for r in monthly_generation(raw_to_facts(raw)).collect()), key=repr)
    assert got == exp


def test_attempts_are_counted_by_page_across_restarts(spark, work):
    at = dt.datetime(2024, 2, 1, 16, 11, tzinfo=dt.timezone.utc)
    for rows in ([(1, 0, 1, 500), (1, 0, 2, 500), (1, 5, 1, 200)], [(1, 0, 3, 500), (2, 0, 1, 500), (2, 5, 1, None)]):
        spark.createDataFrame([(*r, None, at) for r in rows], FETCH_ATTEMPT_SCHEMA).write.mode("append").parquet(f"{work}/log")
        monitors.stream_attempt_monitor(spark, stream_parquet(spark, f"{work}/log", FETCH_ATTEMPT_SCHEMA), f"{work}/out",
                                        f"{work}/checkpoint")
    got = {r.status_class: (r.attempts, r.pages) for r in monitors.attempt_monitor(spark, f"{work}/out").collect()}
    assert got == {"5xx": (4, 2), "2xx": (1, 1), "connection": (1, 1)}
    assert {"request_id", "page_offset"} <= set(spark.read.parquet(f"{work}/out").columns)
