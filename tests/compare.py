"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "brands", "stores", "staffs", "products", "holidays", "customers",
    "store_orders", "order_lines", "order_refunds", "clock_entries",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_rows(spark_df, sql: str, tables_dir: str) -> tuple[bool, str]:
    cols, expected = duck(sql, tables_dir)
    got_df = spark_df.select(*cols)
    got = [tuple(_norm(v) for v in r) for r in got_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if sorted(got, key=_key) == sorted(exp, key=_key):
        return True, f"{len(got)} rows"
    gs, es = set(got), set(exp)
    only_g = sorted(gs - es, key=_key)[:5]
    only_e = sorted(es - gs, key=_key)[:5]
    return False, (f"spark {len(got)} rows, duckdb {len(exp)} rows; cols {cols}\n"
                   f"only spark: {only_g}\nonly duckdb: {only_e}")
