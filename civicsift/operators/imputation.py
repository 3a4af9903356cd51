"""Imputation and derived-column operators.

The fills read observed values only and are written as one projection, so no
filled value feeds another fill of the same row.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _first_branch(branches: list[tuple[Column, Column]]) -> tuple[Column, Column]:
    """Value of the first branch whose inputs are present, and whether one applied."""
    expr = None
    applied = None
    for cond, value in branches:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        applied = cond if applied is None else (applied | cond)
    return expr, applied


def budget_candidates(b: Column, a: Column, v: Column, p: Column) -> dict[str, tuple[Column, Column]]:
    """Candidates for budget B, actual A, variance V and utilisation P.

    The identities are V = A - B and P = 100 * A / B.  Each candidate takes the
    first formula whose two inputs are non-NULL; a zero divisor makes that
    candidate NULL without trying the next formula.  Money rounds to 2 places
    and utilisation to 1, half away from zero.
    """
    hundred = F.lit(Decimal(100))

    def nn(*cols: Column) -> Column:
        out = cols[0].isNotNull()
        for c in cols[1:]:
            out = out & c.isNotNull()
        return out

    def div(n: Column, d: Column, scale: int) -> Column:
        return F.round(F.try_divide(n, d), scale)

    return {
        "budget": _first_branch([
            (nn(a, v), a - v),
            (nn(a, p), div(hundred * a, p, 2)),
            (nn(v, p), div(hundred * v, p - hundred, 2)),
        ]),
        "actual": _first_branch([
            (nn(b, v), b + v),
            (nn(b, p), div(b * p, hundred, 2)),
            (nn(p, v), div(p * v, p - hundred, 2)),
        ]),
        "variance": _first_branch([
            (nn(a, b), a - b),
            (nn(a, p), div(a * (p - hundred), p, 2)),
            (nn(b, p), div(b * (p - hundred), hundred, 2)),
        ]),
        "pct": _first_branch([
            (nn(a, b), div(hundred * a, b, 1)),
            (nn(v, b), F.round(F.try_divide(hundred * v, b) + hundred, 1)),
            (nn(a, v), div(hundred * a, a - v, 1)),
        ]),
    }


def impute_budget_identity(
    df: DataFrame,
    budget: str,
    actual: str,
    variance: str,
    pct: str,
    keep_candidates: bool = False,
) -> DataFrame:
    """Fill each of four linked measures from two of the others; observed values win.

    With ``keep_candidates=True`` the column ``_actual_candidate`` keeps the
    recomputed actual (the candidate when a formula applied, else the observed
    value), which per-resident figures divide.
    """
    b, a, v, p = (F.col(c) for c in (budget, actual, variance, pct))
    cand = budget_candidates(b, a, v, p)
    out = {
        budget: F.coalesce(b, cand["budget"][0]).try_cast("decimal(18,2)"),
        actual: F.coalesce(a, cand["actual"][0]).try_cast("decimal(18,2)"),
        variance: F.coalesce(v, cand["variance"][0]).try_cast("decimal(18,2)"),
        pct: F.coalesce(p, cand["pct"][0]).try_cast("decimal(10,1)"),
    }
    if keep_candidates:
        value, applied = cand["actual"]
        out["_actual_candidate"] = F.when(applied, value).otherwise(a)
    return df.withColumns(out)


def impute_weighted_score(
    df: DataFrame,
    target: str,
    weights: Mapping[str, Decimal | float | int],
    divisor: Decimal | int = 100,
    scale: int = 3,
    result_type: str = "decimal(10,3)",
) -> DataFrame:
    """Fill a missing score with a weighted sum of shares divided by ``divisor``.

    Zero weights are kept in the sum, so a NULL share still makes the fill
    NULL.  Observed and filled values are both rounded half away from zero.
    """
    total = None
    for col, w in weights.items():
        term = F.lit(Decimal(str(w))) * F.col(col)
        total = term if total is None else total + term
    filled = total / F.lit(Decimal(divisor))
    return df.withColumn(target, F.round(F.coalesce(F.col(target), filled), scale).try_cast(result_type))


def reconcile_durations(df: DataFrame, planned: str, actual: str, delay: str) -> DataFrame:
    """actual = planned + delay when both exist, delay = actual - planned when both
    exist, both from the input row; planned is never filled."""
    p, a, d = F.col(planned), F.col(actual), F.col(delay)
    return df.withColumns({
        actual: F.when(p.isNotNull() & d.isNotNull(), F.try_add(p, d)).otherwise(a),
        delay: F.when(a.isNotNull() & p.isNotNull(), F.try_subtract(a, p)).otherwise(d),
    })


def derive_end_dates(df: DataFrame, start: str, months: Mapping[str, str]) -> DataFrame:
    """``{output: months column}``: start date plus months, clamped to month end.

    NULL where the date would fall outside the years 1 to 9999.
    """
    def end(m: Column) -> Column:
        month = F.year(start).cast("long") * 12 + F.month(start) - 1 + m
        return F.when(month.between(12, 9999 * 12 + 11), F.add_months(F.col(start), m))

    return df.withColumns({out: end(F.col(m)) for out, m in months.items()})
