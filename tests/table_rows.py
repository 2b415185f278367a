"""Rows of Spark and DuckDB results in one comparable form."""

import datetime as dt
import decimal
import math
import os


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalize_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return normalize_rows([tuple(r) for r in df.collect()])


def duckdb_rows(sql, base, tables):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return normalize_rows(con.execute(sql).fetchall())
