"""Lateral flatten of record arrays and the typed fact projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.variant import field, parse_document, strict_amount, strict_date
from gridledger.schemas import FACT_MAPPING, RECORD_KEYS

RECORDS_PATH = ("response", "data")
#: The texts of a record's keys, all found in one pass over the record.
RECORD_TEXTS = "struct<" + ", ".join(f"`{key}`: string" for key in RECORD_KEYS) + ">"


def record_array(doc: Column, path: tuple[str, ...] = RECORDS_PATH) -> Column:
    """The document's record array; NULL when missing, null or not an array."""
    return field(doc, *path, type_="array<variant>")


def fact_columns(rec: Column) -> list[Column]:
    """The nine typed fact columns of a record's texts, in fact-table order."""
    typed = {"date": strict_date, "bigint": strict_amount, "string": lambda text, key: text}
    return [typed[type_](rec.getField(key), key).alias(column) for key, column, type_ in FACT_MAPPING]


def flatten_records(docs: DataFrame, doc: str = "doc", keep: tuple[str, ...] = (),
                    with_position: bool = False) -> DataFrame:
    """One row per element of each document's record array (``rec``, the texts of its keys).

    An empty, missing, null or non-array record array yields no rows; an element
    that is no object has NULL for every key.
    """
    arr = field(F.col(doc), *RECORDS_PATH, type_=f"array<{RECORD_TEXTS}>")
    out = docs.select(*keep, F.posexplode_outer(arr).alias("record_index", "rec")).where(F.col("record_index").isNotNull())
    return out if with_position else out.drop("record_index")


def project_facts(records: DataFrame, rec: str = "rec", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fact rows from flattened records; other record keys are ignored."""
    return records.select(*keep, *fact_columns(F.col(rec)))


def raw_to_facts(raw: DataFrame, json_col: str = "json_data") -> DataFrame:
    """Facts of raw rows: parse each document, flatten its records, cast them.

    A repeated raw row gives its facts again; nothing is deduplicated.
    """
    docs = raw.select(parse_document(F.col(json_col)).alias("doc"))
    return project_facts(flatten_records(docs))


# DuckDB statement of the facts of every raw row (raw table named raw_docs).
RAW_FACTS_SQL = """
WITH d AS (SELECT CAST(json_data AS JSON) AS j FROM raw_docs),
r AS (SELECT unnest(CAST(j->'$.response.data' AS JSON[])) AS rec
      FROM d WHERE json_type(j->'$.response.data') = 'ARRAY')
SELECT CAST(rec->>'$.period' AS DATE) AS period,
       rec->>'$.fueltype' AS fuel_type_code,
       rec->>'$."type-name"' AS fuel_type_name,
       rec->>'$.respondent' AS respondent_code,
       rec->>'$."respondent-name"' AS respondent_name,
       rec->>'$.timezone' AS timezone,
       rec->>'$."timezone-description"' AS timezone_description,
       CAST(round(CAST(trim(rec->>'$.value') AS DOUBLE)) AS BIGINT) AS amount_generated,
       rec->>'$."value-units"' AS units
FROM r
"""
