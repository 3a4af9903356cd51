"""Safe numeric reads of raw text.

Spark's own string casts are more lenient than the published rules (they
accept tabs, exponents and bare fractions such as ``.5``), so each read first
checks the text against the exact accepted shape and only then casts.  Casts
use ``try_cast``: overflow gives NULL instead of failing the job, and decimal
casts round half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number: optional sign and digits, U+0020 padding allowed.
WHOLE_NUMBER_SHAPE = r"^ *[+-]?[0-9]+ *\z"
# Decimal: optional sign, digits, optional fraction; no padding.
DECIMAL_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Money after removing the currency sign and separators: padding allowed.
MONEY_SHAPE = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str) -> Column:
    """Integer read: padded, signed digits within int range, else NULL."""
    c = _as_col(c)
    return F.when(c.rlike(WHOLE_NUMBER_SHAPE), F.trim(c).try_cast("int"))


def whole_number_no_commas(c: Column | str) -> Column:
    """Integer read after deleting every thousands separator."""
    return whole_number(F.regexp_replace(_as_col(c), ",", ""))


def decimal_read(c: Column | str, precision: int, scale: int) -> Column:
    """Decimal read rounded half away from zero; NULL if it needs more digits."""
    c = _as_col(c)
    return F.when(c.rlike(DECIMAL_SHAPE), c.try_cast(f"decimal({precision},{scale})"))


def plain_money_read(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Money read without removing anything, so '£' or ',' give NULL."""
    c = _as_col(c)
    return F.when(c.rlike(MONEY_SHAPE), F.trim(c).try_cast(f"decimal({precision},{scale})"))


def money_read(c: Column | str) -> Column:
    """Money rule: delete every '£' and ',' then read a decimal(18,2)."""
    return plain_money_read(F.translate(_as_col(c), "£,", ""))
