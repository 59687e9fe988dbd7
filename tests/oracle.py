"""Run DuckDB SQL over a folder of raw tables and compare results with Spark DataFrames."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(folder: str, sql: str, steps: str | None = None) -> tuple[list[str], list[tuple]]:
    """Columns and rows of ``sql`` over the tables in ``folder`` and, if given, those in ``steps``."""
    con = duckdb.connect()
    for path in [file for place in (folder, steps) if place for file in glob.glob(os.path.join(place, "*.parquet"))]:
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}{'/*.parquet' * os.path.isdir(path)}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, folder: str, sql: str, steps: str | None = None) -> None:
    cols, expected = duck(folder, sql, steps)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    got = [tuple(r) for r in df.collect()]
    got_bag, exp_bag = bag(got), bag(expected)
    if got_bag != exp_bag:
        missing = list((exp_bag - got_bag).items())[:5]
        extra = list((got_bag - exp_bag).items())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected;\n missing {missing}\n extra {extra}"
        )
