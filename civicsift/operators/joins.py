"""Join operators: lookups, orphans and foreign-key flags.

All joins are equi-joins.  Spark mostly chooses broadcast-hash or sort-merge by
size; with adaptive execution on, a sort-merge join splits a partition that
a hot key overloads.  ``spread_left_join`` spreads every key by itself, for
lookups from tables or streams in which one key may hold much of the rows.

Joins against the keys of a parent table ask for sort-merge: Spark judges a few
columns of a compressed file far too small, keeps to the broadcast it planned, and
the driver would then hold every key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_orphans(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose key matches no parent key; NULL keys are orphans.

    A left anti join never multiplies rows, whatever the parent repeats.
    """
    keys = parent.select(F.col(parent_key).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    return child.join(keys.hint("merge"), child_key == F.col("_parent_key"), "left_anti")


def flag_foreign_key(
    child: DataFrame,
    child_key: Column,
    parent: DataFrame,
    parent_key: str,
    out: str,
    labels: tuple[str, str] = ("Valid", "Invalid - Broken FK"),
) -> DataFrame:
    """Mark every child row as linked or broken, without multiplying rows.

    The parent side is reduced to its distinct keys before the join.
    """
    keys = (
        parent.select(F.col(parent_key).alias("_fk"))
        .filter(F.col("_fk").isNotNull())
        .distinct()
        .withColumn("_fk_found", F.lit(True))
    )
    joined = child.join(keys.hint("merge"), child_key == F.col("_fk"), "left")
    return joined.withColumn(
        out, F.when(F.col("_fk_found").isNull(), F.lit(labels[1])).otherwise(F.lit(labels[0]))
    ).drop("_fk", "_fk_found")


# Tasks that the rows of one key are spread over in a lookup.
LOOKUP_SPREAD = 16


def spread_left_join(
    fact: DataFrame, dim: DataFrame, fact_key: Column, dim_key: str, row_id: Column, spread: int = LOOKUP_SPREAD
) -> DataFrame:
    """Left join in which the rows of every key go to ``spread`` tasks.

    A fact row joins on its key and on a hash of its ``row_id``, and every row of
    ``dim`` is repeated for each value of that hash.  No key has to be known as
    hot, and the same plan serves tables and streams of any size.  The result
    equals a plain left join; keep ``dim`` narrow, as it grows ``spread`` times.

    Both sides are shuffled: Spark judges the repeated ``dim`` by the size it had
    before, and would gather millions of rows in the driver to broadcast them.
    """
    part = F.pmod(F.xxhash64(row_id), F.lit(spread))
    repeated = dim.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))))
    return fact.join(repeated.hint("merge"), (fact_key == F.col(dim_key)) & (part == F.col("_part")), "left").drop("_part")


def impute_ratio_from_lookup(
    df: DataFrame,
    dim: DataFrame,
    df_key: Column,
    dim_key: str,
    target: str,
    numerator: Column,
    denominator: str,
    row_id: Column,
    scale: int = 2,
    result_type: str = "decimal(10,2)",
) -> DataFrame:
    """Left join to ``dim`` and fill a missing ``target`` with
    round(numerator / dim.denominator, scale).  Unmatched rows are kept; each
    matching ``dim`` row gives one output row.  ``row_id`` spreads the rows of a
    hot key, so it should differ between them."""
    lookup = dim.select(F.col(dim_key).alias("_lk"), F.col(denominator).alias("_den"))
    joined = spread_left_join(df, lookup, df_key, "_lk", row_id)
    fill = F.round(F.try_divide(numerator, F.col("_den")), scale)
    return joined.withColumn(
        target, F.coalesce(F.col(target), fill.try_cast(result_type)).try_cast(result_type)
    ).drop("_lk", "_den")
