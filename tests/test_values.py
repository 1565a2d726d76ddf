"""Casting rules, document shapes, file names and paging on small built rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gridledger.functions.dates import prior_day
from gridledger.functions.names import page_file_name, parse_page_file_name
from gridledger.functions.variant import as_amount, as_date, as_string
from gridledger.operators.documents import frame_files, split_documents
from gridledger.operators.selection import page_slice
from gridledger.schemas import  STAGE_SCHEMA


def amounts(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "j string")
    return [r[0] for r in df.select(as_amount(F.parse_json("j"), "value")).collect()]


def test_amount_rounding(spark):
    docs = ['{"value":"12"}', '{"value":" 7 "}', '{"value":"1e3"}', '{"value":"3000000000"}',
            '{"value":"12.5"}', '{"value":12.5}', '{"value":"-12.5"}', '{"value":"12.4999999999"}',
            '{"value":null}', '{}', '{"value":"-2.5"}', '{"value":"7.50"}']
    assert amounts(spark, docs) == [12, 7, 1000, 3000000000, 13, 13, -13, 12, None, None, -3, 8]


@pytest.mark.parametrize("bad", ['{"value":""}', '{"value":"abc"}'])
def test_amount_rejects_text(spark, bad):
    with pytest.raises(Exception):
        amounts(spark, [bad])


def test_dates(spark):
    df = spark.createDataFrame([('{"period":"2024-01-15"}',), ('{"p":1}',)], "j string")
    assert [r[0] for r in df.select(as_date(F.parse_json("j"), "period")).collect()] == [
        dt.date(2024, 1, 15), None]
    for bad in ["2024-02-30", "01/15/2024", "2024-01"]:
        df = spark.createDataFrame([(f'{{"period":"{bad}"}}',)], "j string")
        with pytest.raises(Exception):
            df.select(as_date(F.parse_json("j"), "period")).collect()


def test_keys_are_exact(spark):
    df = spark.createDataFrame([('{"fueltype":"NG","Fueltype":"X","type-name":"Wind "}',)], "j string")
    v = F.parse_json("j")
    row = df.select(as_string(v, "fueltype"), as_string(v, "Fueltype2"), as_string(v, "type-name")).first()
    assert tuple(row) == ("NG", None, "Wind ")


def test_document_shapes(spark):
    rows = [("stage/a.json", '{"a":1}'), ("stage/b.json", '[{"a":1},{"a":2}]'),
            ("stage/c.json", "[]"), ("stage/d.json", '{"a":1}\n{"a":2}'),
            ("stage/e.json", '{\n  "a": {"b": "}{"}\n}')]
    stage = spark.createDataFrame([(p, dt.datetime(2024, 1, 1), c) for p, c in rows], STAGE_SCHEMA)
    out = {r.path: (r.shape, r.n) for r in frame_files(stage).select(
        "path", "shape", F.size("documents").alias("n")).collect()}
    assert out == {"stage/a.json": ("object", 1), "stage/b.json": ("array", 2),
                   "stage/c.json": ("array", 0), "stage/d.json": ("multi", 2),
                   "stage/e.json": ("object", 1)}


def test_split_documents(spark):
    whole = '{"a":"}{\\" [1] 2", "b": [1, {"c": null}, "x"]}'
    texts = {'{"a":"}{"} [1] 2': ['{"a":"}{"}', "[1]", "2"], f"{whole}\n{whole}{whole}": [whole] * 3, whole: [whole],
             '"a b" "c"true\r\n-1.5e3': ['"a b"', '"c"', "true", "-1.5e3"]}
    long = json.dumps({"data": [{"text": "} {" * 200_000, "n": i} for i in range(3)], "list": [0] * 300_000})
    texts[f"{long} {long}"] = [long, long]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", split_documents(F.col("t")).alias("d"))
    assert {r.t: r.d for r in rows.collect()} == texts


@pytest.mark.parametrize("text", ["   ", '{"a":1} nope', '{"a":1} {"b":[1 2]}', '{"a":1 "b":2}', '[{"a":1} {"a":2}]',
                                  '{"a":1} {"a', '{"a":1}\x1e{"a":'])
def test_text_with_anything_but_documents_fails(spark, text):
    stage = spark.createDataFrame([("stage/a.json", dt.datetime(2024, 1, 1), text)], STAGE_SCHEMA)
    with pytest.raises(Exception, match="not one JSON document"):
        frame_files(stage).select(F.size("documents")).collect()


def test_file_names(spark):
    df = spark.createDataFrame([("2024-02-01_16-10-00_0.json",), ("2024-02-01_16-10-00_007.json",),
                                ("2024-02-30_16-10-00_0.json",), ("a+b c.json",),
                                ("2024-02-01_16-10-60_0.json",), ("2024-02-01_24-00-00_0.json",),
                                ("2024-02-01_16-10-00_.json",), ("x2024-02-01_16-10-00_0.json",)],
                               "n string")
    got = [tuple(r[0]) for r in df.select(parse_page_file_name(F.col("n"))).collect()]
    assert got == [(dt.datetime(2024, 2, 1, 16, 10), 0, True),
                   (dt.datetime(2024, 2, 1, 16, 10), 7, True),
                   (None, None, False), (None, None, False), (None, None, False),
                   (None, None, False), (None, None, False), (None, None, False)]
    ts = spark.createDataFrame([(dt.datetime(2024, 3, 1, 16, 10),)], "t timestamp_ntz")
    row = ts.select(page_file_name(F.col("t"), F.lit(12)), prior_day(F.col("t"))).first()
    assert tuple(row) == ("2024-03-01_16-10-00_12.json", dt.date(2024, 2, 29))


def test_page_slice_positions(spark):
    df = spark.range(0, 50).select(F.col("id").alias("v"))
    got = [(r.position, r.v) for r in page_slice(df, [("v", "desc")], offset=10, length=5)
           .orderBy("position").collect()]
    assert got == [(10, 39), (11, 38), (12, 37), (13, 36), (14, 35)]


def test_line_mode_reader_and_outer_arrays(spark, tmp_path):
    from gridledger.operators.documents import strip_outer_array
    from gridledger.sources.stage import read_stage_json_lines
    # Made-up staged files: two one-line documents, and an outer array.
    (tmp_path / "a+b c.json").write_text('{"a":1}\n{"a":2}\n')
    (tmp_path / "d.json").write_text('[{"a":3},{"a":4}]\n')
    docs = strip_outer_array(read_stage_json_lines(spark, str(tmp_path)))
    got = sorted((r.file_name, r.a) for r in docs.select(
        "file_name", F.variant_get("json_data", "$.a", "int").alias("a")).collect())
    assert got == [("a+b c.json", 1), ("a+b c.json", 2), ("d.json", 3), ("d.json", 4)]


def test_pages_equal_slices_of_the_sorted_rows(spark):
    rows = [(None if i % 17 == 3 else i % 17, (i * 7919) % 101) for i in range(3000)]  # repeats on purpose
    df = spark.createDataFrame(rows, "a int, b int").repartition(7)
    want = sorted(rows, key=lambda r: (r[0] is not None, -(r[0] or 0), r[1]))
    for offset, length in [(0, 10), (1200, 900), (2950, 100), (5000, 5)]:
        got = page_slice(df, [("a", "desc"), ("b", "asc")], offset, length).orderBy("position").collect()
        assert [(r.position, (r.a, r.b)) for r in got] == list(enumerate(want))[offset:offset + length]


def test_names_keep_the_folders_inside_the_stage(spark):
    from gridledger.functions.names import base_name, stage_name
    df = spark.createDataFrame([("stage/a/x.json",), ("stage/x.json",), ("b/stage/x.json",)], "path string")
    got = [tuple(r) for r in df.select(stage_name(F.col("path")), base_name(F.col("path"))).collect()]
    assert got == [("a/x.json", "x.json"), ("x.json", "x.json"), ("b/stage/x.json", "x.json")]
