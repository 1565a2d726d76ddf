"""Table schemas and the record-to-fact field mapping of the energy feed."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine keys of one feed record, in the order the fact table stores them,
# with the fact column each key fills and the column's type.
FACT_MAPPING = [
    ("period", "period", "date"),
    ("fueltype", "fuel_type_code", "string"),
    ("type-name", "fuel_type_name", "string"),
    ("respondent", "respondent_code", "string"),
    ("respondent-name", "respondent_name", "string"),
    ("timezone", "timezone", "string"),
    ("timezone-description", "timezone_description", "string"),
    ("value", "amount_generated", "bigint"),
    ("value-units", "units", "string"),
]

RECORD_KEYS = [key for key, _, _ in FACT_MAPPING]
FACT_COLUMNS = [column for _, column, _ in FACT_MAPPING]

FACT_SCHEMA = T.StructType([
    T.StructField("period", T.DateType()),
    T.StructField("fuel_type_code", T.StringType()),
    T.StructField("fuel_type_name", T.StringType()),
    T.StructField("respondent_code", T.StringType()),
    T.StructField("respondent_name", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("timezone_description", T.StringType()),
    T.StructField("amount_generated", T.LongType()),
    T.StructField("units", T.StringType()),
])

MONTHLY_KEYS = ["month", "fuel_type_code", "fuel_type_name", "respondent_code",
                "respondent_name", "units"]
MONTHLY_COLUMNS = MONTHLY_KEYS + ["amount_generated"]

MONTHLY_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("fuel_type_code", T.StringType()),
    T.StructField("fuel_type_name", T.StringType()),
    T.StructField("respondent_code", T.StringType()),
    T.StructField("respondent_name", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("amount_generated", T.LongType()),
])

# The stage: one row per landed JSON file.
STAGE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

# The raw table: one row per JSON document, kept as text.
RAW_SCHEMA = T.StructType([
    T.StructField("json_data", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

FETCH_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("measures", T.ArrayType(T.StringType())),
    T.StructField("start_day", T.StringType()),
    T.StructField("end_day", T.StringType()),
    T.StructField("respondents", T.ArrayType(T.StringType())),
    T.StructField("page_length", T.IntegerType()),
    T.StructField("probe_total", T.LongType()),
])

FEED_RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

FETCH_ATTEMPT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempted_at", T.TimestampType()),
])

# Natural key of one series-day in the feed.
SERIES_DAY_KEY = ["period", "respondent_code", "fuel_type_code", "timezone"]
