"""Comparing a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import duckdb

from civicsift.sources.tables import RAW_COLUMNS

TABLES = list(RAW_COLUMNS)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _split(row: tuple) -> tuple[tuple, tuple]:
    """(exact part, float part) of a normalised row."""
    exact = tuple(None if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _group(rows) -> dict:
    groups: dict = defaultdict(list)
    for r in rows:
        exact, floats = _split(tuple(_norm(v) for v in r))
        groups[exact].append(floats)
    return {k: sorted(v) for k, v in groups.items()}


def _close(a: tuple, b: tuple, rel: float) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=rel, abs_tol=rel) for x, y in zip(a, b))


def assert_same_rows(spark_df, folder: str, sql: str, rel: float = 1e-9) -> None:
    """Same columns and the same multiset of rows; doubles compare with a
    relative tolerance, everything else exactly."""
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = _group([tuple(r) for r in spark_df.collect()])
    want = _group(expected)
    missing = [k for k in want if k not in got]
    extra = [k for k in got if k not in want]
    assert not missing and not extra, f"missing {missing[:3]}; unexpected {extra[:3]}"
    bad = [k for k in want if len(want[k]) != len(got[k]) or
           not all(_close(a, b, rel) for a, b in zip(want[k], got[k]))]
    assert not bad, f"{len(bad)} groups differ, e.g. {[(k, want[k][:2], got[k][:2]) for k in bad[:2]]}"
