"""Compares a DataFrame with DuckDB SQL over the same Parquet folder."""

import math
from collections import Counter
import os

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{data_dir}/{f}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(df):
    return sorted((_norm(tuple(r)) for r in df.collect()), key=repr)


def sql_rows(con, sql):
    return sorted((_norm(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql):
    got, want = rows_of(df), sql_rows(con, sql)
    if got != want:
        g, w = Counter(map(repr, got)), Counter(map(repr, want))
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; missing {missing}; unexpected {extra}")
