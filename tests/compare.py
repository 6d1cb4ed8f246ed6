"""Helpers to compare Spark results with DuckDB reference queries."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

INPUT_TABLES = ("card_txns", "cardholders", "category_list", "staged_exports", "txn_corrections")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=sort_key)


def assert_same(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(norm(x) for x in r) for r in got_rows]
    exp = [tuple(norm(x) for x in r) for r in expected]
    if not ordered:
        got, exp = sorted(got, key=sort_key), sorted(exp, key=sort_key)
    if got != exp:
        missing = [r for r in exp if r not in set(got)][:5]
        extra = [r for r in got if r not in set(exp)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; missing {missing}; unexpected {extra}")
