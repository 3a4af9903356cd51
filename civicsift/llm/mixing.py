"""Mixing the sources of a corpus to target weights.

Each source gets a share of the wanted size by its weight, but never more than
``max_epochs`` passes over what it holds; what a source cannot take goes to the
others by weight.  Sources are repeated as a whole as often as their target
allows, and a seeded sample of their documents makes up the rest.

The rounds of clamping and sharing out end at one water level: the size per
unit of weight that every source below its cap receives.  With sources in order
of cap per weight the level follows from running sums, so any number of
rounds is one pass over a table with a row per source.

The sample takes documents in the order of a seeded hash until the wanted size
is reached.  A histogram of the hash gives the bucket where that happens and
only the documents of that bucket are ordered, so no source is ever sorted and
the taken size misses its target by at most half a document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicsift.llm.storage import run_folder, stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 10


def word_count(text: Column) -> Column:
    """Number of words between white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sampling_key(seed: int, *columns: Column) -> Column:
    """A seeded number of 63 bits that orders the rows at random."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Target size of each source.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in
    code-point order, null last, take the weights in turn.  Targets sum to
    ``share`` of all sizes, or to all caps if those hold less.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.select(
        "source",
        "source_size",
        F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1).alias("weight"),
        (F.col("source_size") * F.lit(float(max_epochs))).alias("cap"),
    )
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    levelled = weighed.select("*", level.alias("level"), F.row_number().over(filling).alias("place"))
    below_cap = F.when(F.col("cap") / F.col("weight") > F.col("level"), F.col("level"))
    water = F.min_by(below_cap, F.when(below_cap.isNotNull(), F.col("place"))).over(everything)
    return levelled.select("source", "source_size", "weight", "cap", water.alias("water")).select(
        "source",
        "source_size",
        F.coalesce(F.least("cap", F.col("weight") * F.col("water")), F.col("cap")).alias("target"),
    )


def plan_mix(
    sized: DataFrame, weights: Sequence[float], share: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """How often to take the documents of each source.

    ``sized`` has the columns ``source``, ``size`` and ``key`` (see
    ``sampling_key``).  Returns per source: its size, its target, the number of
    ``whole`` passes, and ``last_key``: documents whose key is not above it are
    taken once more (null: none).  A source without words gets no pass.
    """
    folder = run_folder(sized.sparkSession, "mix")
    shift = 63 - BUCKET_BITS
    buckets = stored(
        sized.groupBy("source", F.shiftright("key", shift).alias("bucket")).agg(F.sum("size").alias("bucket_size")),
        f"{folder}/buckets",
    )
    sizes = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_epochs).select(
        "*",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("whole"),
    ).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    targets = stored(targets, f"{folder}/targets")
    running = Window.partitionBy("source").orderBy("bucket")
    filled = buckets.select("source", "bucket", "bucket_size", F.sum("bucket_size").over(running).alias("up_to"))
    cut = filled.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).where(
        (F.col("rest") > 0) & (F.col("up_to") >= F.col("rest")) & (F.col("up_to") - F.col("bucket_size") < F.col("rest"))
    ).select("of", "bucket", (F.col("rest") - F.col("up_to") + F.col("bucket_size")).alias("missing"))
    cut = stored(cut, f"{folder}/cuts")
    inside = sized.join(
        cut, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("key", shift) == F.col("bucket"))
    )
    taken = Window.partitionBy("of").orderBy("key")
    last = (
        inside.select("of", "bucket", "missing", "key", (F.sum("size").over(taken) - F.col("size") / 2).alias("middle"))
        .groupBy("of", "bucket")
        .agg(F.max(F.when(F.col("middle") <= F.col("missing"), F.col("key"))).alias("within"))
        .select("of", F.coalesce("within", F.shiftleft("bucket", shift) - 1).alias("last_key"))
    )
    plan = targets.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
    return stored(plan.select("source", "source_size", "target", "whole", "last_key"), f"{folder}/plan")


def copies_to_take(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix takes the row) to ``sized``."""
    renamed = plan.withColumnRenamed("source", "of")
    more = F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
    return sized.join(renamed, F.col("source").eqNullSafe(F.col("of"))).select(
        *sized.columns, "source_size", "target", (F.col("whole") + more).cast("int").alias("copies")
    )


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2.0, seed: int = 17
) -> DataFrame:
    """The rows of ``docs``, each repeated as often as the mix takes it.

    Needs the columns ``doc_id``, ``source`` and ``text``; other columns pass
    through, whatever their names.  Null sources form a source of their own,
    rows that are equal in id and text are taken equally often, and an empty
    table gives an empty one.
    """
    row = docs.select(
        F.struct("*").alias("row"),
        docs["source"].alias("source"),
        word_count(docs["text"]).alias("size"),
        sampling_key(seed, docs["doc_id"], docs["text"]).alias("key"),
    )
    narrow = stored(row.select("source", "size", "key"), run_folder(docs.sparkSession, "mix-sizes"))
    taken = copies_to_take(row, plan_mix(narrow, weights, share, max_epochs))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
