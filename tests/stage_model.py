"""A plain-Python reading of staged files, used as the expected side of tests.

It parses each file with the standard json module, applies the record casts
with exact decimals, and returns pandas frames that DuckDB aggregates.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

KEYS = ["period", "fueltype", "type-name", "respondent", "respondent-name", "timezone",
        "timezone-description", "value", "value-units"]
COLUMNS = ["period", "fuel_type_code", "fuel_type_name", "respondent_code", "respondent_name",
           "timezone", "timezone_description", "amount_generated", "units"]
NAME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})_(\d{2})-(\d{2})-(\d{2})_(\d+)\.json$")


def top_documents(text: str) -> list:
    dec = json.JSONDecoder()
    out, i = [], 0
    while True:
        while i < len(text) and text[i] in " \t\n\r":
            i += 1
        if i >= len(text):
            return out
        obj, i = dec.raw_decode(text, i)
        out.append(obj)


def documents(text: str) -> list:
    out = []
    for d in top_documents(text):
        out.extend(d if isinstance(d, list) else [d])
    return out


def records(doc) -> list:
    if not isinstance(doc, dict) or not isinstance(doc.get("response"), dict):
        return []
    data = doc["response"].get("data")
    return data if isinstance(data, list) else []


def as_decimal(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return Decimal(repr(v)) if isinstance(v, float) else Decimal(v)
    if isinstance(v, str):
        return Decimal(v.strip())
    return None


def amount(v):
    d = as_decimal(v)
    return None if d is None else int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def run_of(name: str):
    m = NAME.match(name)
    if not m:
        return None, None
    y, mo, d, h, mi, s, page = m.groups()
    try:
        ts = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None, None
    return ts, int(page)


def typed(rec) -> dict:
    rec = rec if isinstance(rec, dict) else {}
    p = rec.get("period")
    return {
        "period": None if p is None else dt.date.fromisoformat(p),
        "fuel_type_code": text(rec.get("fueltype")),
        "fuel_type_name": text(rec.get("type-name")),
        "respondent_code": text(rec.get("respondent")),
        "respondent_name": text(rec.get("respondent-name")),
        "timezone": text(rec.get("timezone")),
        "timezone_description": text(rec.get("timezone-description")),
        "amount_generated": amount(rec.get("value")),
        "units": text(rec.get("value-units")),
    }


def stage_frame(stage: pd.DataFrame) -> pd.DataFrame:
    """One row per staged record with its position and typed columns."""
    rows = []
    for path, content in zip(stage["path"], stage["content"]):
        name = path.rsplit("/", 1)[-1]
        run_ts, page = run_of(name)
        for di, doc in enumerate(documents(content)):
            for ri, rec in enumerate(records(doc)):
                rows.append({"file_name": name, "doc_index": di, "record_index": ri,
                             "run_ts": run_ts, "page": page, **typed(rec)})
    return pd.DataFrame(rows, columns=["file_name", "doc_index", "record_index", "run_ts", "page",
                                       *COLUMNS])


def canonical(obj) -> str:
    return json.dumps(obj, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
