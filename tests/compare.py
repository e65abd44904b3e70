"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql import types as T

TABLES = ("observations", "stations", "countries", "observation_updates")


def duckdb_rows(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(frame: pd.DataFrame, schema: T.StructType) -> list[tuple]:
    cols = []
    for field in schema.fields:
        s = frame[field.name]
        if isinstance(field.dataType, T.TimestampType):
            s = pd.to_datetime(s, utc=True).dt.tz_localize(None)
            s = s.map(lambda v: None if pd.isna(v) else v.isoformat())
        elif isinstance(field.dataType, T.DateType):
            s = pd.to_datetime(s).map(lambda v: None if pd.isna(v) else v.strftime("%Y-%m-%d"))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            s = s.map(lambda v: None if v is None or (not isinstance(v, float) and pd.isna(v)) else float(v))
        elif isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            s = s.map(lambda v: None if v is None or pd.isna(v) else int(v))
        elif isinstance(field.dataType, T.BooleanType):
            s = s.map(lambda v: None if v is None or pd.isna(v) else bool(v))
        else:
            s = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v)
        cols.append(list(s))
    return list(zip(*cols)) if cols else []


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 6):+.6e}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def assert_same_rows(spark_df, sql: str, source_dir: str, rel: float = 1e-9, abs_: float = 1e-9, key=None):
    got_frame = spark_df.toPandas()
    exp_frame = duckdb_rows(sql, source_dir)
    assert list(got_frame.columns) == list(exp_frame.columns), (list(got_frame.columns), list(exp_frame.columns))
    got = _normalise(got_frame, spark_df.schema)
    exp = _normalise(exp_frame, spark_df.schema)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs duckdb {len(exp)}"
    if key:
        idx = [spark_df.columns.index(k) for k in key]
        def order(r):
            return _sort_key([r[i] for i in idx])

    else:
        order = _sort_key
    got.sort(key=order)
    exp.sort(key=order)
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, e)), f"row differs:\n spark     {g}\n duckdb    {e}"
