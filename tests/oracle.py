"""Run reference SQL on DuckDB over Parquet tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

TABLES = ["table_catalog", "query_history", "table_storage", "audit_scenarios"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def compare(spark_df, folder: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(folder, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    e, g = normalise(expected), normalise([tuple(r) for r in got])
    if ordered:
        assert g == e
    else:
        ce, cg = Counter(e), Counter(g)
        missing, extra = ce - cg, cg - ce
        assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
