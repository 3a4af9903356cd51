"""Column cleaning operators: select and rename, trim, cast, strip separators,
read dates, canonicalise labels and override listed values.

Each operator is a lazy ``DataFrame -> DataFrame`` function meant to be chained
with ``df.transform``; all work is built-in expressions inside one projection,
so Catalyst collapses a chain of them into a single codegen stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsift.functions.dates import read_date
from civicsift.functions.numbers import decimal_read, whole_number
from civicsift.functions.text import region_rule, status_rule


def conform_columns(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select, order and rename: ``{output_name: source column or expression}``."""
    return df.select(
        *[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in mapping.items()]
    )


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove U+0020 padding from the named columns only."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def _typed_read(c: Column, type_name: str) -> Column:
    t = type_name.strip().lower()
    if t == "int":
        return whole_number(c)
    if t.startswith("decimal("):
        precision, scale = (int(x) for x in t[len("decimal(") : -1].split(","))
        return decimal_read(c, precision, scale)
    if t.startswith("varchar("):
        return F.substring(c, 1, int(t[len("varchar(") : -1]))
    if t == "date":
        return read_date(c)
    raise ValueError(f"unsupported type {type_name}")


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Safe casts: ``int``, ``decimal(p,s)``, ``varchar(n)`` (truncation) or ``date``.

    Junk and overflow give NULL instead of failing the job.
    """
    return df.withColumns({c: _typed_read(F.col(c), t) for c, t in types.items()})


def clean_numbers(df: DataFrame, types: Mapping[str, str], strip: str = ",") -> DataFrame:
    """Delete every character of ``strip`` (e.g. ``"£,"``), then cast safely.

    Decimals are read as money is: padding around the number is allowed.
    """
    def read(c: Column, t: str) -> Column:
        return _typed_read(F.trim(c) if t.startswith("decimal") else c, t)

    return df.withColumns({c: read(F.translate(F.col(c), strip, ""), t) for c, t in types.items()})


def normalize_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Read mixed-style date text; the first accepted style wins, else NULL."""
    return df.withColumns({c: read_date(F.col(c)) for c in cols})


def canonicalize_labels(
    df: DataFrame, col: str, aliases: Mapping[str, str] | None = None, kind: str = "region"
) -> DataFrame:
    """Map spellings to one label ignoring case; unknown values pass through trimmed.

    ``kind`` selects the built-in region or status table; ``aliases`` (lower-case
    spelling to label) replaces it with a table of the caller's own.
    """
    if aliases is not None:
        t = F.trim(F.col(col))
        lookup = F.create_map(*[F.lit(x) for pair in aliases.items() for x in pair])
        expr = F.coalesce(F.try_element_at(lookup, F.lower(t)), t)
    elif kind == "region":
        expr = region_rule(col)
    elif kind == "status":
        expr = status_rule(col)
    else:
        raise ValueError(f"unknown label kind {kind}")
    return df.withColumn(col, expr)


def override_values(df: DataFrame, col: str, fixes: Mapping[str, str]) -> DataFrame:
    """Replace whole values equal to a key (ignoring case and trailing spaces);
    every other value, padding included, is left untouched."""
    expr = F.col(col)
    key = F.lower(F.rtrim(F.col(col)))
    chain = None
    for wrong, right in fixes.items():
        cond = key == F.lit(wrong.lower().rstrip(" "))
        chain = F.when(cond, F.lit(right)) if chain is None else chain.when(cond, F.lit(right))
    return df.withColumn(col, expr if chain is None else chain.otherwise(expr))
