"""Helpers to compare a Spark job with its SQL restatement run on DuckDB."""

import math

import duckdb

from tabledata import TABLE_NAMES


def run_sql(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, tables_dir: str, sql: str):
    s_cols, s_rows = rows_of(spark_df)
    d_cols, d_rows = run_sql(tables_dir, sql)
    assert s_cols == d_cols
    s = sorted((_norm(r) for r in s_rows), key=repr)
    d = sorted((_norm(r) for r in d_rows), key=repr)
    assert len(s) == len(d)
    assert s == d
