"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["atm_feed", "feed_lines", "wh_location", "wh_atm", "wh_card_type", "atm_refills", "atm_cassettes"]


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    cols, expected = rows_of_sql(con, sql)
    assert list(df.columns) == cols, (list(df.columns), cols)
    got = rows_of_spark(df)
    if ordered:
        assert got == expected, _diff(got, expected)
    else:
        assert Counter(got) == Counter(expected), _diff(got, expected)


def _diff(got, expected) -> str:
    g, e = Counter(got), Counter(expected)
    extra = list((g - e).elements())[:5]
    missing = list((e - g).elements())[:5]
    return f"{len(got)} rows vs {len(expected)} expected; extra {extra}; missing {missing}"
