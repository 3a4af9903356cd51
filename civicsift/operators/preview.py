"""Preview: the first ``n`` rows in a stable order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 10, order_by: Sequence[Column] | None = None) -> DataFrame:
    """``n`` rows; with ``order_by`` the first ``n`` in that order.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps only ``n``
    rows, so no full sort of the table happens.
    """
    if order_by is None:
        order_by = [F.asc_nulls_last(c) for c in df.columns]
    return df.orderBy(*order_by).limit(n)
