"""Key operators: repeated keys, ranked duplicates, keep-best deduplication and
exact repeated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_duplicate_keys(df: DataFrame, keys: Sequence[Column | str], name: str = "occurrences") -> DataFrame:
    """Keys seen on more than one row, with their row count.  NULL keys form one
    group.  The count is a partial-then-final hash aggregate, so a hot key only
    moves one partial count per map task."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) > 1)


def dedupe_keep_best(df: DataFrame, key: Column, order_by: Sequence[Column]) -> DataFrame:
    """Keep one whole row per key: the first by ``order_by``.

    Filtering ``row_number() == 1`` lets Spark plan a partial window group
    limit before the shuffle, so every map task sends at most one row per key
    and a hot key cannot overload the reducer.
    """
    w = Window.partitionBy(key).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def rank_in_order(df: DataFrame, key: str, order_by: Sequence[Column], rank_col: str = "rn") -> DataFrame:
    """1-based position of every row within its key under ``order_by``.

    A global ``orderBy(key, *order_by)`` range-partitions the rows, which
    splits a hot key over several tasks instead of sorting it in one.  The
    sorted rows are checkpointed; each gets its position inside its sorted
    partition, per-(key, partition) counts (one small row each) give every
    partition the number of the key's rows in earlier partitions, and the
    rank is that offset plus the position within the partition.
    """
    from civicsift.sources.catalog import checkpoint_root

    checkpoint_root(df.sparkSession)
    sorted_rows = df.orderBy(F.col(key).asc_nulls_last(), *order_by)
    with_pos = sorted_rows.select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    ).checkpoint()
    runs = with_pos.groupBy(key, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(key, "_pid", "_first",
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    joined = with_pos.join(offsets, [key, "_pid"])
    rank = F.col("_before") + (F.col("_mid") - F.col("_first")) + 1
    return joined.withColumn(rank_col, rank.cast("int")).drop("_pid", "_mid", "_first", "_before")


def rank_duplicates(df: DataFrame, key: str, order_by: Sequence[Column], rank_col: str = "rn") -> DataFrame:
    """Every row of each repeated non-NULL key, with its 1-based position in
    ``order_by``.  Repeated keys come from a partial-then-final count and a
    semi join; the ranking never sorts a whole key in one task."""
    present = df.filter(F.col(key).isNotNull())
    repeated = present.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(key)
    rows = present.join(repeated, key, "left_semi")
    return rank_in_order(rows, key, order_by, rank_col).select(*df.columns, rank_col)


def exact_duplicate_summary(df: DataFrame) -> DataFrame:
    """rows, distinct rows, repeated rows and repeated groups of a table.

    Rows compare on every column, NULL equal to NULL (grouping semantics).
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_rows"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_groups"),
    ).select(
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint"),
        F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.col("repeated_groups").cast("bigint"),
    )


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are copies.

    ``dropDuplicates`` keeps any one copy; since the copies are equal, the
    result does not depend on which.  It plans as a partial-then-final
    aggregate, so a key with many copies sends one row per map task, and
    columns that later steps do not use are pruned before the shuffle.
    """
    return df.dropDuplicates([key])


def smallest_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key when rows sharing the key may differ: the smallest row
    (all columns compared, NULL first), so the choice is deterministic."""
    others = [c for c in df.columns if c != key]
    if not others:
        return df.select(key).distinct()
    best = df.groupBy(key).agg(F.min(F.struct(*others)).alias("_row"))
    return best.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)
