"""Reports over stage, raw table, history and feed, against a plain reading of small tables.

All pages and amounts are made up for the tests.
"""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from gridledger.operators import held_documents, restated, unified
from gridledger.plans import holdings
from gridledger.schemas import RAW_SCHEMA, STAGE_SCHEMA

T0 = dt.datetime(2024, 3, 1)


def page(*records):
    return json.dumps({"response": {"data": [
        {"fueltype": f, "period": d, "respondent": r, "timezone": "E", "value": v} for d, r, f, v in records]}})


A, B = page(("2024-01-01", "NY", "NG", 5)), page(("2024-01-01", "NY", "NG", 7), ("2024-01-02", "NY", "NG", None))
C = page(("2024-01-01", "NY", "NG", 1), ("2024-01-31", "NY", "SUN", "2.5"), ("2024-01-03", None, "NG", 4))


@pytest.fixture(scope="module")
def tables(spark):
    stage = [("2024-02-01_00-00-00_0.json", A), ("2024-02-02_00-00-00_0.json", f"[{A},{B}]"), ("2024-02-03_00-00-00_0.json", C),
             ("odd name.json", A)]
    raw = [("2024-02-01_00-00-00_0.json", json.dumps(json.loads(A), indent=1), 0), ("2024-02-02_00-00-00_0.json", A, 0),
           ("2024-01-15_00-00-00_0.json", C, 1), ("2024-01-15_00-00-00_0.json", C, 1), ("2024-01-15_00-00-00_0.json", C, 5)]
    return (spark.createDataFrame([(f"stage/{n}", T0, c) for n, c in stage], STAGE_SCHEMA),
            spark.createDataFrame([(c, n, T0 + dt.timedelta(days=d)) for n, c, d in raw], RAW_SCHEMA))


def test_the_raw_table_is_repaired_once(spark, tables):
    stage, raw = tables
    out = held_documents.repaired_raw(stage, raw)
    got = Counter((r.file_name[:10], json.dumps(json.loads(r.json_data)), r.state) for r in out.collect())
    assert got == Counter([("2024-02-01", A, "unchanged"), ("2024-02-02", A, "rewritten"), ("2024-02-02", B, "rewritten"),
                           ("2024-02-03", C, "pending"), ("odd name.j", A, "pending"), *[("2024-01-15", C, "lost")] * 2])
    again = spark.createDataFrame([(r.json_data, r.file_name, T0) for r in out.collect()], RAW_SCHEMA)
    second = held_documents.repaired_raw(stage, again).collect()
    assert Counter((r.file_name, r.json_data) for r in second) == Counter((r.file_name, r.json_data) for r in out.collect())
    assert {r.state for r in second} == {"unchanged", "lost"}


def test_each_series_day_counts_once_at_its_latest_value(tables):
    out = restated.restated_totals(restated.month_sums(restated.series_days(held_documents.held_records(*tables))))
    assert {(r.fuel_type_code, r.amount_generated, r.plain_amount, r.series_days, r.records) for r in out.collect()} == {
        ("NG", 1, 1 + 1 + 5 + 5 + 7 + 1, 2, 7), ("SUN", 3, 9, 1, 3)}


def test_new_records_restate_totals_like_a_full_run(spark, small_dir):
    records = held_documents.held_records(*[spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("landed_pages", "raw_docs")])
    part = [restated.series_days(records.where(f"pmod(hash(run_ts, page), 3) = {i}")).cache() for i in range(3)]
    known, sums = part[0], restated.month_sums(part[0])
    for new in part[1:]:
        sums, known = restated.restate(sums, known, new), restated.merge_states(known, new)
    full = restated.restated_totals(restated.month_sums(restated.series_days(records)))
    assert Counter(restated.restated_totals(sums).collect()) == Counter(full.collect())


def test_vintages_end_at_the_restated_totals(spark, small_dir):
    rows = defaultdict(list)
    for r in holdings.monthly_total_vintages(spark, small_dir).collect():
        rows[tuple(r[:4])].append(r)
    for group in rows.values():
        group.sort(key=lambda r: r.vintage)
        assert [r.previous_amount for r in group] == [None, *[r.amount_generated for r in group[:-1]]]
    last = {k: (g[-1].amount_generated, g[-1].series_days) for k, g in rows.items()}
    assert last == {tuple(r[:4]): (r.amount_generated, r.series_days)
                    for r in holdings.restated_monthly_generation(spark, small_dir).collect()}


def test_unified_days_prefer_documents_and_current_names(spark):
    day = [dt.date(2024, 1, i) for i in range(1, 5)]
    columns = "period date, respondent_code string, fuel_type_code string, timezone string, respondent_name string, " \
              "fuel_type_name string, amount_generated long"
    records = spark.createDataFrame([(day[0], "NY", "NG", "E", "York", "Gas", 9, T0, 0), (day[0], "NY", "NG", "E", "York", "gas", None,
                                                                                       T0, 1)],
                                    columns + ", run_ts timestamp_ntz, page int")
    facts = spark.createDataFrame(
        [(day[0], "NY", "NG", "E", "Old", "Gas ", 1)] + [(day[1], "NY", "NG", "E", n, "gas", v) for n, v in
                                                        ((" New ", 4), ("New", 2), ("Alt", 2), (None, 8), ("Alt", None))]
        + [(day[2], "CA", "SUN", "P", None, None, None), (None, "NY", "NG", "E", "Bad", "Bad", 1)], columns)
    got = {tuple(r) for r in unified.unified_days(records, facts).collect()}
    assert got == {(day[0], "NY", "NG", "E", "Alt", "gas", None, "documents"), (day[1], "NY", "NG", "E", "Alt", "gas", 2, "history"),
                   (day[2], "CA", "SUN", "P", None, None, None, "history")}


def test_applied_changes_leave_no_difference(spark, small_dir):
    changes = holdings.reconcile_with_feed(spark, small_dir).collect()
    assert {r.change for r in changes} == {"missing", "revised"}
    assert all(r.held_amount != r.feed_amount or r.change == "missing" for r in changes)
    held = spark.createDataFrame([(T0.date(), "NY", "NG", "E", "York", "Gas", 1, "history")],
                                 "period date, respondent_code string, fuel_type_code string, timezone string, respondent_name "
                                 "string, fuel_type_name string, amount_generated long, source string")
    feed = spark.createDataFrame([(T0.date(), "NY", f, "E", "York", "Gas", v, T0, 1, 0, i) for i, (f, v) in
                                  enumerate([("NG", 3), ("NG", None), ("SUN", 4)])],
                                 "period date, respondent_code string, fuel_type_code string, timezone string, respondent_name string, "
                                 "fuel_type_name string, amount_generated long, run_ts timestamp_ntz, request_id long, page_no int, "
                                 "position int")
    changes = unified.feed_differences(held, feed)
    assert {(r.fuel_type_code, r.change, r.held_amount, r.feed_amount) for r in changes.collect()} == {
        ("NG", "revised", 1, None), ("SUN", "missing", None, 4)}
    assert unified.feed_differences(unified.apply_differences(held, changes), feed).count() == 0
