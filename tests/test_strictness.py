"""Input that looks nearly right is refused instead of being cut or misread."""
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gridledger.functions.names import parse_page_file_name
from gridledger.functions.variant import as_amount, as_date, parse_document
from gridledger.operators.documents import stage_documents
from gridledger.operators.models import annual_fuel_mix
from gridledger.schemas import STAGE_SCHEMA
from gridledger.streaming.upsert import read_latest, upsert_stage

NAME = "2024-01-02_16-10-00_0.json"


def test_a_name_ending_in_a_line_feed_does_not_conform(spark):
    rows = spark.createDataFrame([(NAME,), (NAME + "\n",)], "name string").select(parse_page_file_name(F.col("name")).alias("n"))
    assert [r.n.conforming for r in rows.collect()] == [True, False]


@pytest.mark.parametrize("value", ['{"a":1},{"a":2}', "1],[2", '{"a":1} x', "", '{"a":1'])
def test_text_that_is_not_one_document_fails(spark, value):
    texts = spark.createDataFrame([(value,)], "j string")
    with pytest.raises(Exception, match="not one JSON document"):
        texts.select(F.to_json(parse_document(F.col("j")))).collect()
    stage = spark.createDataFrame([("stage/" + NAME, dt.datetime(2024, 1, 2), value)], STAGE_SCHEMA)
    with pytest.raises(Exception):
        stage_documents(stage, with_text=True).collect()


def test_booleans_and_padded_dates_fail(spark):
    record = spark.createDataFrame([('{"value": true, "period": "2024-01-15\\n"}',)], "j string").select(
        F.parse_json("j").alias("v"))
    with pytest.raises(Exception, match="not a number"):
        record.select(as_amount(F.col("v"))).collect()
    with pytest.raises(Exception, match="invalid period"):
        record.select(as_date(F.col("v"), "period")).collect()


def stage_file(spark, run, day, value):
    record = {"period": day, "respondent": "XA", "respondent-name": "A", "fueltype": "NG", "type-name": "Gas",
              "timezone": "Eastern", "timezone-description": "Eastern", "value": value, "value-units": "megawatthours"}
    text = json.dumps({"response": {"total": 1, "data": [record]}})
    return spark.createDataFrame([(f"stage/{run}_16-10-00_0.json", dt.datetime(2024, 3, 1), text)], STAGE_SCHEMA)


def test_every_upsert_call_keeps_its_records(spark, tmp_path):
    table, staging = str(tmp_path / "latest"), str(tmp_path / "staging")
    for run, day, value in (("2024-02-02", "2024-02-01", 5), ("2024-02-04", "2024-02-03", 7),
                            ("2024-02-05", "2024-02-01", 6), ("2024-02-03", "2024-02-01", 9),
                            ("2024-02-05", "2024-02-01", 6)):
        upsert_stage(spark, stage_file(spark, run, day, value), table, staging)
    got = {str(r.period): r.amount_generated for r in read_latest(spark, table).collect()}
    assert got == {"2024-02-01": 6, "2024-02-03": 7}


def test_a_year_without_generation_keeps_its_row(spark):
    facts = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "NG", "Gas", "XA", "A", "E", "E", 0, "MWh"),
         (dt.date(2024, 1, 1), "NG", "Gas", "XB", "B", "E", "E", 4, "MWh")],
        "period date, fuel_type_code string, fuel_type_name string, respondent_code string, respondent_name string, "
        "timezone string, timezone_description string, amount_generated long, units string")
    assert {r.respondent_code: r.NG for r in annual_fuel_mix(facts).collect()} == {"XA": 0.0, "XB": 1.0}
