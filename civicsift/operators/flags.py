"""Quality flags: each adds one label column and never drops a row.
The first matching branch wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsift.functions.dates import month_gap


def flag_range(
    df: DataFrame,
    col: str,
    lo,
    hi,
    out: str,
    labels: Sequence[str] = ("Valid", "Missing", "Invalid"),
    raw: str | None = None,
) -> DataFrame:
    """``labels[0]`` inside [lo, hi]; ``labels[1]`` when ``raw`` (or ``col``) is
    NULL; otherwise ``labels[2]``."""
    missing_from = F.col(raw) if raw else F.col(col)
    flag = (
        F.when(F.col(col).between(lo, hi), F.lit(labels[0]))
        .when(missing_from.isNull(), F.lit(labels[1]))
        .otherwise(F.lit(labels[2]))
    )
    return df.withColumn(out, flag)


def flag_composition(
    df: DataFrame,
    parts: Sequence[str],
    total,
    out: str,
    labels: Sequence[str] = ("Incomplete Data", "Bad Survey Input", "Good"),
) -> DataFrame:
    """Shares must all be present and sum to exactly ``total``."""
    any_null = None
    s = None
    for p in parts:
        any_null = F.col(p).isNull() if any_null is None else (any_null | F.col(p).isNull())
        s = F.col(p) if s is None else s + F.col(p)
    flag = (
        F.when(any_null, F.lit(labels[0]))
        .when(s != F.lit(total), F.lit(labels[1]))
        .otherwise(F.lit(labels[2]))
    )
    return df.withColumn(out, flag)


def flag_duration_gap(
    df: DataFrame, start: str, end: str, months: str, ok: int = 1, review: int = 3
) -> DataFrame:
    """Compare stated months with the month gap between two dates.

    Adds ``duration_diff`` and ``duration_diff_flag``.
    """
    s, e = F.col(start), F.col(end)
    diff = F.abs(F.col(months) - month_gap(s, e))
    flag = (
        F.when(s.isNull() | e.isNull(), F.lit("Missing Date"))
        .when(e < s, F.lit("Impossible Date"))
        .when(diff <= ok, F.lit("Acceptable"))
        .when(diff.between(ok + 1, review), F.lit("Review Recommended"))
        .otherwise(F.lit("Date Error"))
    )
    return df.withColumns({"duration_diff": diff.cast("int"), "duration_diff_flag": flag})


def flag_rules(df: DataFrame, rules: Sequence[tuple[Column, str]], default: str, out: str) -> DataFrame:
    """Label each row with the first rule it breaks, else ``default``.
    A rule whose condition is NULL is not broken."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(out, expr.otherwise(F.lit(default)) if expr is not None else F.lit(default))
