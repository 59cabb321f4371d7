"""Run the package's reference SQL in DuckDB and compare with Spark results."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

RAW = ["user_extracts", "exchange_txns", "rate_candles", "candle_pages", "pair_listings"]

#: Columns that hold the time of the run, which no two engines can agree on.
RUN_TIME_COLUMNS = {"loaded_at"}


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def bag(cols, data, skip=RUN_TIME_COLUMNS):
    keep = [i for i, c in enumerate(cols) if c not in skip]
    return Counter(tuple(norm(row[i]) for i in keep) for row in data)


def spark_bag(df, skip=RUN_TIME_COLUMNS):
    cols = df.columns
    return bag(cols, [tuple(r) for r in df.collect()], skip), [c for c in cols if c not in skip]
