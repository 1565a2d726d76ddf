"""Audits of the stage, the raw table and their agreement.

Per-file facts (framing, declared total, records carried) are computed from
one parse of each file; joins between the stage and the raw table run on file
names only, with the raw side reduced to distinct names first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.dates import ntz_as_utc_micros
from gridledger.functions.names import base_name, parse_page_file_name, stage_name
from gridledger.functions.variant import field
from gridledger.operators.documents import frame_files, stage_documents
from gridledger.operators.facts import record_array
from gridledger.schemas import RECORD_KEYS

DEFAULT_PAGE_LENGTH = 5000
_WHITESPACE_EDGE = r"^\s|\s$"
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def declared_total(doc: Column) -> Column:
    """``response.total`` as an integer (JSON number or numeric string, white
    space ignored); NULL when absent or not a whole number."""
    exact = field(doc, "response", "total", type_="decimal(38,18)")
    return F.when(exact == F.floor(exact), exact.cast("bigint"))


def _record_count(doc: Column) -> Column:
    return F.coalesce(F.array_size(record_array(doc)), F.lit(0))


def file_summary(stage: DataFrame) -> DataFrame:
    """One row per staged file: path, file_name, modified_at, shape, documents,
    records, declared_total, total_ok, short, page_length."""
    framed = frame_files(stage.withColumn("file_name", stage_name(F.col("path"))))
    docs = F.col("documents")
    first = F.try_element_at(docs, F.lit(1))
    records = F.aggregate(docs, F.lit(0).cast("bigint"), lambda acc, d: acc + _record_count(d))
    length = field(first, "request", "params", "length", type_="int")
    out = framed.select(
        "path", "file_name", "modified_at", "shape",
        F.size(docs).cast("int").alias("documents"),
        records.alias("records"),
        declared_total(first).alias("declared_total"),
        F.forall(docs, lambda d: declared_total(d).isNotNull()).alias("total_ok"),
        F.coalesce(length, F.lit(DEFAULT_PAGE_LENGTH)).alias("page_length"))
    return out.withColumn("short", F.col("records") < F.col("declared_total"))


def validate_stage_files(stage: DataFrame) -> DataFrame:
    return file_summary(stage).select("path", "shape", "documents", "records", "declared_total",
                                      "total_ok", "short")


def _record_map(rec: Column) -> Column:
    return F.try_variant_get(rec, "$", "map<string,variant>")


def _is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == F.lit("STRING")


def _is_number(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")


def _value_sign(rec: Column) -> Column:
    """Sign of the numeric value (JSON number or numeric string), NULL otherwise."""
    return F.signum(field(rec, "value", type_="double"))


def _fractional(rec: Column) -> Column:
    exact = field(rec, "value", type_="decimal(38,18)")
    approx = field(rec, "value", type_="double")
    return F.coalesce(exact != F.floor(exact), approx != F.floor(approx), F.lit(False))


def record_issues(rec: Column) -> Column:
    """Array of issue codes of one record (empty when the record is clean)."""
    m = _record_map(rec)
    keys = F.coalesce(F.map_keys(m), F.array().cast("array<string>"))
    expected = F.array(*[F.lit(k) for k in RECORD_KEYS])
    value = m["value"]
    missing = F.transform(F.filter(expected, lambda k: ~F.array_contains(keys, k)),
                          lambda k: F.concat(F.lit("missing:"), k))
    extra = F.transform(F.filter(keys, lambda k: ~F.array_contains(expected, k)),
                        lambda k: F.concat(F.lit("extra:"), k))
    rounded = field(rec, "value", type_="decimal(38,0)")
    padded = F.exists(F.coalesce(F.map_values(m), F.array().cast("array<variant>")),
                      lambda x: _is_string(x) & F.variant_get(x, "$", "string").rlike(_WHITESPACE_EDGE))
    flags = [
        (F.coalesce(F.is_variant_null(value), F.lit(False)), "null_value"),
        (_fractional(rec), "fractional_value"),
        (F.coalesce(_value_sign(rec) < 0, F.lit(False)), "negative_value"),
        (F.coalesce(F.abs(rounded) > F.lit(2147483647), F.lit(False)), "beyond_int32"),
        (F.coalesce(padded, F.lit(False)), "padded_text"),
    ]
    singles = F.filter(F.array(*[F.when(c, F.lit(code)) for c, code in flags]),
                       lambda x: x.isNotNull())
    return F.concat(missing, extra, singles)


def stage_record_rows(stage: DataFrame) -> DataFrame:
    """file_name, doc_index, record_index, rec for every staged record."""
    docs = stage_documents(stage)
    recs = docs.select("file_name", "doc_index",
                       F.posexplode_outer(record_array(F.col("doc"))).alias("record_index", "rec"))
    return recs.where(F.col("record_index").isNotNull())


def validate_records(stage: DataFrame) -> DataFrame:
    """One row per (record, issue) of every staged record breaking the record rules."""
    recs = stage_record_rows(stage)
    issues = recs.select("file_name", F.col("doc_index").cast("int"),
                         F.col("record_index").cast("int"),
                         F.explode_outer(record_issues(F.col("rec"))).alias("issue"))
    return issues.where(F.col("issue").isNotNull())


def schema_drift(stage: DataFrame) -> DataFrame:
    """Record keys outside the expected nine, with record and file counts."""
    recs = stage_record_rows(stage)
    keys = F.coalesce(F.map_keys(_record_map(F.col("rec"))), F.array().cast("array<string>"))
    expected = F.array(*[F.lit(k) for k in RECORD_KEYS])
    extra = recs.select("file_name", F.explode_outer(
        F.filter(keys, lambda k: ~F.array_contains(expected, k))).alias("key_name")) \
        .where(F.col("key_name").isNotNull())
    counted = extra.groupBy("key_name").agg(F.count(F.lit(1)).alias("records"),
                                            F.count_distinct("file_name").alias("files"))
    variant_of = F.try_element_at(
        F.filter(expected, lambda e: F.lower(e) == F.lower(F.col("key_name"))), F.lit(1))
    return counted.withColumn("case_variant_of", variant_of)


def value_encoding_profile(stage: DataFrame) -> DataFrame:
    """Per file, how ``value`` is encoded across its records."""
    recs = stage_record_rows(stage)
    m = _record_map(F.col("rec"))
    v = m["value"]
    has = F.coalesce(F.array_contains(F.map_keys(m), F.lit("value")), F.lit(False))
    is_null = has & F.coalesce(F.is_variant_null(v), F.lit(False))
    is_num = has & ~is_null & F.coalesce(_is_number(v), F.lit(False))
    is_str = has & ~is_null & F.coalesce(_is_string(v), F.lit(False))
    text = F.variant_get(v, "$", "string")
    padded = is_str & F.coalesce(text.rlike(_WHITESPACE_EDGE), F.lit(False))
    frac = (is_num | is_str) & _fractional(F.col("rec"))

    def count_if(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    return recs.groupBy("file_name").agg(
        count_if(is_num).alias("number_values"), count_if(is_str & ~padded).alias("string_values"),
        count_if(padded).alias("padded_values"), count_if(is_null).alias("null_values"),
        count_if(~has).alias("missing_values"), count_if(frac).alias("fractional_values"))


def _raw_names(raw: DataFrame) -> DataFrame:
    return raw.select("file_name").distinct()


def pending_stage_files(stage: DataFrame, raw: DataFrame) -> DataFrame:
    """Staged files whose name is in no raw row, flagging back-dated ones."""
    files = stage.withColumn("file_name", stage_name(F.col("path")))
    pending = files.join(_raw_names(raw), "file_name", "left_anti")
    run_ts = parse_page_file_name(base_name(F.col("path")))["run_ts"]
    pending = pending.withColumn("run_ts", run_ts)
    day = F.lit(86_400_000_000)
    backdated = F.when(F.col("run_ts").isNotNull(),
                       F.unix_micros("modified_at") < ntz_as_utc_micros(F.col("run_ts")) - day)
    return pending.select("path", "modified_at", "run_ts", backdated.alias("backdated"))


def rewritten_after_load(stage: DataFrame, raw: DataFrame) -> DataFrame:
    """Names whose staged documents differ, as parsed JSON values, from the raw
    documents loaded under the same name.  Documents are compared by a digest
    of their canonical JSON text, so the join keys stay small; each side is
    parsed once and the names held in common come from paths and names alone.
    """
    stage_names = stage.select(stage_name(F.col("path")).alias("file_name")).distinct()
    raw_names = raw.select("file_name").distinct()
    stage_set = (stage_documents(stage).select("file_name", F.sha2(F.to_json("doc"), 256).alias("h"))
                 .distinct().join(raw_names, "file_name", "left_semi").withColumn("_s", F.lit(True)))
    raw_set = (raw.select("file_name", F.sha2(F.to_json(F.parse_json("json_data")), 256).alias("h"))
               .distinct().join(stage_names, "file_name", "left_semi").withColumn("_r", F.lit(True)))
    diff = (stage_set.join(raw_set, ["file_name", "h"], "full_outer")
            .where(F.col("_s").isNull() | F.col("_r").isNull())
            .select("file_name").distinct())
    modified = stage.select(stage_name(F.col("path")).alias("file_name"), "modified_at")
    last = raw.groupBy("file_name").agg(F.max("loaded_at").alias("last_loaded_at"))
    return diff.join(modified, "file_name").join(last, "file_name") \
        .select("file_name", "modified_at", "last_loaded_at")


#: Upper size of each class of staged files in bytes; the last one is also the size files are merged to.
SIZE_CLASSES = {"tiny": 10_000, "small": 1_000_000, "medium": 128 << 20}


def compaction_plan(stage: DataFrame) -> DataFrame:
    """Staged files per run day and size class, and how many the day's files would be once merged.

    Files of the target size and above stay as they are.  Only sizes and names are shuffled.
    """
    target = SIZE_CLASSES["medium"]
    size = F.octet_length("content").cast("bigint")
    size_class = F.lit("large")
    for name, limit in reversed(SIZE_CLASSES.items()):
        size_class = F.when(F.col("size") < limit, name).otherwise(size_class)
    day = F.to_date(parse_page_file_name(base_name(F.col("path")))["run_ts"])
    classes = (stage.select(day.alias("run_day"), size.alias("size")).withColumn("size_class", size_class)
               .groupBy("run_day", "size_class").agg(F.count("*").alias("files"), F.sum("size").alias("bytes")))
    merged = F.when(F.col("size_class") != "large", F.struct("bytes"))
    whole = Window.partitionBy("run_day")
    return classes.select(
        "run_day", "size_class", "files", "bytes",
        F.when(F.count(merged).over(whole) > 0, F.greatest(F.ceil(F.sum(merged["bytes"]).over(whole) / target), F.lit(1)))
        .otherwise(0).cast("bigint").alias("merged_files"))


def orphan_raw_files(stage: DataFrame, raw: DataFrame) -> DataFrame:
    """Raw file names whose file is no longer in the stage."""
    names = stage.select(stage_name(F.col("path")).alias("file_name"))
    per_name = raw.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
    return per_name.join(names, "file_name", "left_anti")


def repeated_loads(raw: DataFrame) -> DataFrame:
    """Files the raw table took in more than once (distinct load times)."""
    return (raw.groupBy("file_name").agg(
        F.count_distinct("loaded_at").cast("int").alias("loads"),
        F.count(F.lit(1)).alias("raw_rows"), F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
        .where(F.col("loads") > 1))


def conforming_files(stage: DataFrame) -> DataFrame:
    """file_summary rows of conforming names with run_ts and page added."""
    summary = file_summary(stage)
    parsed = parse_page_file_name(base_name(F.col("file_name")))
    return (summary.withColumn("_p", parsed).where(F.col("_p.conforming"))
            .withColumn("run_ts", F.col("_p.run_ts")).withColumn("page", F.col("_p.page"))
            .drop("_p"))


def load_progress(stage: DataFrame) -> DataFrame:
    """Per conforming file, the extractor's progress figure next to the records received."""
    files = conforming_files(stage)
    progress = F.least(F.col("page_length").cast("bigint") * (F.col("page") + 1),
                       F.col("declared_total"))
    return files.select("file_name", "run_ts", "page", "declared_total", "page_length",
                        F.when(F.col("declared_total").isNotNull(), progress).alias("progress"),
                        "records")


def run_completeness(stage: DataFrame) -> DataFrame:
    """Per run: pages, records landed, the declared total and what is missing."""
    runs = conforming_files(stage).groupBy("run_ts").agg(
        F.count(F.lit(1)).cast("int").alias("pages"), F.sum("records").alias("records"),
        F.max("declared_total").alias("declared_total"))
    return runs.select("run_ts", "pages", "records", "declared_total",
                       (F.col("declared_total") - F.col("records")).alias("missing"),
                       (F.col("records") == F.col("declared_total")).alias("complete"))


def unlogged_runs(stage: DataFrame, requests: DataFrame) -> DataFrame:
    """Runs that landed files but have no entry in the request log."""
    parsed = parse_page_file_name(base_name(F.col("path")))
    files = stage.select(parsed.alias("p"), "modified_at").where(F.col("p.conforming")) \
        .select(F.col("p.run_ts").alias("run_ts"), "modified_at")
    runs = files.groupBy("run_ts").agg(F.count(F.lit(1)).cast("int").alias("files"),
                                       F.min("modified_at").alias("first_modified_at"))
    logged = requests.select("run_ts").where(F.col("run_ts").isNotNull()).distinct()
    return runs.join(logged, "run_ts", "left_anti")


__all__ = ["file_summary", "validate_stage_files", "validate_records", "schema_drift",
           "value_encoding_profile", "pending_stage_files", "rewritten_after_load",
           "orphan_raw_files", "repeated_loads", "load_progress", "run_completeness",
           "unlogged_runs"]


# DuckDB statements of the reports above that SQL can state (stage table
# landed_pages, raw table raw_docs, request log fetch_requests).
_NAME = "regexp_extract(path, '[^/]*$')"
_NAME_RE = r"^(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})_(\d+)\.json$"
_RUN_TS = (f"CASE WHEN regexp_matches({_NAME}, '{_NAME_RE}') THEN "
           f"CAST(try_strptime(regexp_extract({_NAME}, '{_NAME_RE}', 1), '%Y-%m-%d_%H-%M-%S') AS TIMESTAMP) END")
_PAGE = (f"CASE WHEN {_RUN_TS} IS NOT NULL THEN "
         f"TRY_CAST(regexp_extract({_NAME}, '{_NAME_RE}', 2) AS INTEGER) END")

LIST_STAGE_FILES_SQL = """
SELECT path, CAST(strlen(content) AS BIGINT) AS size_bytes, modified_at FROM landed_pages
"""

STAGE_FILE_RUNS_SQL = f"""
SELECT path, CASE WHEN {_PAGE} IS NOT NULL THEN {_RUN_TS} END AS run_ts, {_PAGE} AS page,
       {_PAGE} IS NOT NULL AS conforming
FROM landed_pages
"""

COMPACTION_PLAN_SQL = f"""
WITH f AS (SELECT CAST(CASE WHEN {_PAGE} IS NOT NULL THEN {_RUN_TS} END AS DATE) AS run_day, strlen(content) AS size
           FROM landed_pages),
c AS (SELECT run_day, CASE WHEN size < 10000 THEN 'tiny' WHEN size < 1000000 THEN 'small'
                           WHEN size < 134217728 THEN 'medium' ELSE 'large' END AS size_class,
             count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes FROM f GROUP BY ALL)
SELECT *, CAST(coalesce(greatest(ceil(sum(bytes) FILTER (WHERE size_class <> 'large') OVER (PARTITION BY run_day)
                                      / 134217728), 1), 0) AS BIGINT) AS merged_files
FROM c
"""

PENDING_STAGE_FILES_SQL = f"""
SELECT path, modified_at, CASE WHEN {_PAGE} IS NOT NULL THEN {_RUN_TS} END AS run_ts,
       CASE WHEN {_PAGE} IS NOT NULL
            THEN epoch_us(modified_at) < epoch_us(timezone('UTC', {_RUN_TS})) - 86400000000 END
         AS backdated
FROM landed_pages
WHERE {_NAME} NOT IN (SELECT file_name FROM raw_docs)
"""

ORPHAN_RAW_FILES_SQL = f"""
SELECT file_name, count(*) AS raw_rows, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM raw_docs WHERE file_name NOT IN (SELECT {_NAME} FROM landed_pages) GROUP BY file_name
"""

REPEATED_LOADS_SQL = """
SELECT file_name, CAST(count(DISTINCT loaded_at) AS INTEGER) AS loads, count(*) AS raw_rows,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM raw_docs GROUP BY file_name HAVING count(DISTINCT loaded_at) > 1
"""

UNLOGGED_RUNS_SQL = f"""
SELECT run_ts, CAST(count(*) AS INTEGER) AS files, min(modified_at) AS first_modified_at
FROM (SELECT {_RUN_TS} AS run_ts, {_PAGE} AS page, modified_at FROM landed_pages)
WHERE page IS NOT NULL AND run_ts NOT IN (SELECT run_ts FROM fetch_requests)
GROUP BY run_ts
"""
