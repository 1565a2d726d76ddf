import datetime as dt
import decimal
import math

import duckdb
import pandas as pd


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(sql, **frames):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name, frame in frames.items():
        con.register(name, frame)
    return sorted((tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)


def table(path):
    return pd.read_parquet(path)
