"""Record-rule reports checked against the rules applied in plain Python."""

import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from gridledger.plans import jobs
from helpers import table
from stage_model import KEYS, documents, records

WS = " \t\n\r\x0b\x0c"


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return Decimal(repr(v)) if isinstance(v, float) else Decimal(v)
    if isinstance(v, str):
        try:
            return Decimal(v.strip())
        except Exception:
            return None
    return None


def issues(rec):
    rec = rec if isinstance(rec, dict) else {}
    out = [f"missing:{k}" for k in KEYS if k not in rec]
    out += [f"extra:{k}" for k in rec if k not in KEYS]
    v = rec.get("value")
    if "value" in rec and v is None:
        out.append("null_value")
    n = number(v)
    if n is not None:
        if n != n.to_integral_value():
            out.append("fractional_value")
        if n < 0:
            out.append("negative_value")
        if abs(n.quantize(Decimal(1), rounding=ROUND_HALF_UP)) > 2147483647:
            out.append("beyond_int32")
    if any(isinstance(x, str) and x and (x[0] in WS or x[-1] in WS) for x in rec.values()):
        out.append("padded_text")
    return out


def staged_records(folder):
    st = table(os.path.join(folder, "landed_pages.parquet"))
    for path, content in zip(st.path, st.content):
        name = path.rsplit("/", 1)[-1]
        for di, doc in enumerate(documents(content)):
            for ri, rec in enumerate(records(doc)):
                yield name, di, ri, rec


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_validate_records(spark, data_root, name):
    folder = os.path.join(data_root, name)
    exp = sorted((f, d, r, i) for f, d, r, rec in staged_records(folder) for i in issues(rec))
    got = sorted(tuple(r) for r in jobs.validate_records(spark, folder).collect())
    assert got == exp


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_schema_drift_and_value_encoding(spark, data_root, name):
    folder = os.path.join(data_root, name)
    drift, files = {}, {}
    profile = {}
    for f, _, _, rec in staged_records(folder):
        rec = rec if isinstance(rec, dict) else {}
        for k in rec:
            if k not in KEYS:
                drift[k] = drift.get(k, 0) + 1
                files.setdefault(k, set()).add(f)
        p = profile.setdefault(f, [0] * 6)
        v = rec.get("value")
        if "value" not in rec:
            p[4] += 1
        elif v is None:
            p[3] += 1
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            p[0] += 1
        elif isinstance(v, str):
            p[2 if v and (v[0] in WS or v[-1] in WS) else 1] += 1
        n = number(v) if "value" in rec and v is not None else None
        if n is not None and n != n.to_integral_value():
            p[5] += 1
    lower = {k.lower(): k for k in KEYS}
    exp = sorted((k, c, len(files[k]), lower.get(k.lower())) for k, c in drift.items())
    assert sorted(tuple(r) for r in jobs.schema_drift_report(spark, folder).collect()) == exp
    got = sorted(tuple(r) for r in jobs.value_encoding_profile(spark, folder).collect())
    assert got == sorted((f, *p) for f, p in profile.items())
