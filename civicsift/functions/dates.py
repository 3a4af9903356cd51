"""Mixed-style date text.

A value is read by the first accepted style that yields a real calendar date.
Each style is a shape check (one or two digit day and month, four digit year,
three letter month name) followed by Spark's strict ``try_to_date``, which
rejects impossible dates such as 31/02/2021.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date styles in priority order: (style number, text shape, Spark pattern).
# Day-first deliberately precedes month-first.
DATE_STYLES = [
    (1, r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", "yyyy-M-d"),
    (2, r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "d/M/yyyy"),
    (3, r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy"),
    (4, r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}\z", "MMM d, yyyy"),
    (5, r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}\z", "d MMM yyyy"),
]


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _style_reads(c: Column) -> list[tuple[int, Column]]:
    t = F.trim(c)
    return [
        (num, F.when(t.rlike(shape), F.try_to_date(t, pattern)))
        for num, shape, pattern in DATE_STYLES
    ]


def read_date(c: Column | str) -> Column:
    """The date rule: first accepted style that gives a real date, else NULL."""
    return F.coalesce(*[read for _, read in _style_reads(_as_col(c))])


def date_style(c: Column | str) -> Column:
    """Number of the style that reads the value; 0 if unreadable, NULL if NULL."""
    c = _as_col(c)
    expr = F.when(c.isNull(), F.lit(None).cast("int"))
    for num, read in _style_reads(c):
        expr = expr.when(read.isNotNull(), F.lit(num))
    return expr.otherwise(F.lit(0))


def month_gap(start: Column | str, end: Column | str) -> Column:
    """Month boundaries crossed between two dates: 31 Jan to 1 Feb is 1."""
    s, e = _as_col(start), _as_col(end)
    return (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)
