"""Comparison of Spark results with DuckDB results as multisets of rows."""

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import Row

TABLES = ["organisation", "action", "outcome", "objective", "fund", "customer_market", "market",
          "survey_invite", "survey_response", "survey_answer", "intensity_score", "customer_group"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int):
        return float(v)
    return v


def spark_rows(df, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    got = rel.columns
    idx = [got.index(c) for c in columns]
    return sorted((tuple(norm(row[i]) for i in idx) for row in rel.fetchall()), key=repr)


def assert_same(df, con, sql):
    columns = df.columns
    left, right = spark_rows(df, columns), duck_rows(con, sql, columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    diffs = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, e.g. spark {diffs[0][0]} vs sql {diffs[0][1]}"
