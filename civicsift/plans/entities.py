"""Entity resolution over the council register: linked records to the
transitive closure, and near-duplicate names within a region.

Neither job compares all pairs inside a group.  Clusters link every record
to a shared block (normalised name and canonical region) and propagate the
smallest id through the id-block membership table until nothing changes.
Near duplicates are found through shared deletion variants (a pair within
two edits shares a string reachable by at most two deletions from each),
and only those candidate pairs are scored with an edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsift.functions.text import normalised_name, region_rule
from civicsift.sources.catalog import checkpoint_root

# Largest edit distance reported as a likely misspelling.
NEAR_DUPLICATE_DISTANCE = 2


def council_entity_clusters(raw: DataFrame) -> DataFrame:
    """Connected components of council ids linked by a shared normalised name
    within the same canonical region."""
    spark = raw.sparkSession
    checkpoint_root(spark)
    rows = raw.select(
        F.trim("council_id").alias("id"),
        normalised_name("council_name").alias("_name"),
        region_rule("region_name").alias("_region"),
    ).filter(F.col("id").isNotNull())
    nodes = rows.select("id").distinct()
    member = rows.filter(F.col("_name").isNotNull() & F.col("_region").isNotNull()).select(
        "id", F.concat_ws("\u0001", "_region", "_name").alias("block")
    ).distinct().checkpoint()
    labels = nodes.withColumn("label", F.col("id")).checkpoint()
    rounds = 0
    while True:
        block_label = member.join(labels, "id").groupBy("block").agg(F.min("label").alias("blabel"))
        proposed = member.join(block_label, "block").groupBy("id").agg(F.min("blabel").alias("plabel"))
        updated = labels.join(proposed, "id", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("plabel"), F.col("label"))).alias("label"),
            (F.col("plabel") < F.col("label")).alias("_changed"),
        )
        rounds += 1
        # Each round's labels are checkpointed to the shared checkpoint folder,
        # which cuts the growing join lineage and survives executor loss.
        updated = updated.checkpoint()
        changed = updated.filter(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("council_id"), F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )


def deletion_variants(s: Column, depth: int = NEAR_DUPLICATE_DISTANCE) -> Column:
    """The string itself and every string obtained by deleting up to ``depth``
    characters (code points)."""
    def drop_one(arr: Column) -> Column:
        return F.flatten(F.transform(arr, lambda v: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(v), F.lit(1))),
            lambda i: F.concat(F.substring(v, F.lit(1), i - 1), F.substring(v, i + 1, F.lit(1 << 30))),
        )))
    variants = F.array(s)
    level = F.array(s)
    for _ in range(depth):
        level = F.array_distinct(drop_one(level))
        variants = F.array_union(variants, level)
    return variants


def council_name_near_duplicates(councils: DataFrame, max_distance: int = NEAR_DUPLICATE_DISTANCE) -> DataFrame:
    """Pairs of different normalised council names in one region within
    ``max_distance`` edits.

    Names sharing a deletion variant are candidates.  The candidate join runs
    on 64-bit hashes of (region, variant) and on name ids rather than on the
    strings, which keeps the shuffle narrow; a hash collision can only add a
    candidate, which the exact edit-distance check then drops, so no pair is
    lost.  Both sides of it are shuffled: Spark judges the variants by the size
    of the names, of which each has hundreds, and would broadcast them.
    """
    names = councils.select(
        F.col("region_name"), normalised_name("council_name").alias("name")
    ).filter(F.col("region_name").isNotNull() & F.col("name").isNotNull()).distinct() \
        .withColumn("name_id", F.xxhash64("region_name", "name"))
    keyed = names.select(
        "name_id",
        F.explode(F.transform(deletion_variants(F.col("name"), max_distance),
                              lambda v: F.xxhash64(F.col("region_name"), v))).alias("key"),
    )
    a = keyed.select("key", F.col("name_id").alias("id_a"))
    b = keyed.select("key", F.col("name_id").alias("id_b"))
    candidates = a.join(b.hint("merge"), "key").filter(F.col("id_a") < F.col("id_b")).select("id_a", "id_b").distinct()
    left = names.select(F.col("name_id").alias("id_a"), F.col("region_name"), F.col("name").alias("_a"))
    right = names.select(F.col("name_id").alias("id_b"), F.col("region_name").alias("_rb"), F.col("name").alias("_b"))
    pairs = candidates.join(left, "id_a").join(right, "id_b").filter(F.col("region_name") == F.col("_rb"))
    scored = pairs.select(
        "region_name",
        F.least("_a", "_b").alias("name_a"),
        F.greatest("_a", "_b").alias("name_b"),
        F.levenshtein("_a", "_b", max_distance).alias("distance"),
    )
    return scored.filter(F.col("distance").between(1, max_distance)).select(
        "region_name", "name_a", "name_b", F.col("distance").cast("int")
    )
