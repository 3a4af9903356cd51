"""Audit operators: return the offending rows, never change the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def audit_whitespace(df: DataFrame, key: str, col: str, side: str = "both") -> DataFrame:
    """Rows whose ``col`` carries U+0020 padding, with trimmed values and lengths.

    ``side="leading"`` only finds leading spaces; ``"both"`` finds either side.
    """
    c = F.col(col)
    trimmed = F.trim(c)
    if side == "leading":
        padded = F.ltrim(c) != c
    elif side == "both":
        padded = trimmed != c
    else:
        raise ValueError("side must be 'leading' or 'both'")
    return df.filter(c.isNotNull() & padded).select(
        F.trim(F.col(key)).alias(key),
        trimmed.alias(col),
        F.length(c).alias("raw_length"),
        F.length(trimmed).alias("trimmed_length"),
        (F.length(c) - F.length(trimmed)).alias("spaces_removed"),
    )


def find_violations(df: DataFrame, key: str, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per (row, broken rule) in a single scan: ``key`` and ``rule``.

    A rule whose predicate is NULL is not broken.  The rule names of each row
    are collected into an array and exploded, so all rules share one pass.
    """
    names = F.array(*[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules])
    broken = F.filter(names, lambda x: x.isNotNull())
    return df.select(F.col(key), F.explode(broken).alias("rule"))
