"""Repairing council links and gaps from what other rows and tables say.

Both jobs accept a value only if all sources agree on a single one, never
change a value that is there, and keep a note of what they did.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsift.functions.numbers import whole_number_no_commas
from civicsift.functions.text import normalised_name, region_rule
from civicsift.operators.joins import find_orphans, spread_left_join

LINK_COLUMNS = ["council_id", "council_name", "region_name"]


def single_values(rows: DataFrame, key: Column, value: Column, key_name: str, value_name: str) -> DataFrame:
    """The keys that hold exactly one distinct non-NULL value, with that value."""
    found = rows.select(key.alias(key_name), value.alias("_value")).where(F.col(key_name).isNotNull())
    ends = found.groupBy(key_name).agg(F.min("_value").alias(value_name), F.max("_value").alias("_other"))
    return ends.where(F.col(value_name) == F.col("_other")).drop("_other")


# ---------------------------------------------------------------- links

def link_values(child: DataFrame) -> DataFrame:
    """The council id of each row without padding, its normalised council name and its canonical region."""
    return child.select(
        F.trim("council_id").alias("council_id"),
        normalised_name("council_name").alias("council_name"),
        region_rule("region_name").alias("region_name"),
    )


def broken_links(child: DataFrame, councils: DataFrame) -> DataFrame:
    """Each different link that leads to no council, how many rows carry it, how many
    councils have its name and region, and the council's id if there is only one.

    Rows are counted per link before any join, so an id on many rows is one row here.
    The councils are shuffled, not broadcast, as their number grows with the register.
    """
    links = link_values(child).groupBy(*LINK_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    broken = find_orphans(links, F.col("council_id"), councils, "council_id")
    candidates = councils.groupBy(
        normalised_name("council_name").alias("_name"), region_rule("region_name").alias("_region")
    ).agg(F.count_distinct("council_id").alias("candidates"), F.min("council_id").alias("_only"))
    named = broken.join(
        candidates.hint("merge"), (F.col("council_name") == F.col("_name")) & (F.col("region_name") == F.col("_region")), "left"
    )
    return named.select(
        *LINK_COLUMNS, "rows", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("_only")).alias("repaired_council_id"),
    )


def relink(clean_child: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of a clean child table with repaired council ids, and the id they came
    with in ``original_council_id``.  ``links`` are the table's :func:`broken_links`."""
    repairs = links.where(F.col("repaired_council_id").isNotNull()).select(
        F.struct(*LINK_COLUMNS).alias("_link"), "repaired_council_id"
    )
    own_link = F.struct(
        F.col("council_id"), normalised_name("council_name").alias("council_name"), F.col("region_name")
    )
    joined = spread_left_join(clean_child, repairs, own_link, "_link", F.struct(*clean_child.columns))
    return joined.select(
        *[F.coalesce("repaired_council_id", "council_id").alias(c) if c == "council_id" else F.col(c)
          for c in clean_child.columns],
        F.col("council_id").alias("original_council_id"),
    )


def repair_report(links: Mapping[str, DataFrame]) -> DataFrame:
    """The broken links of all child tables."""
    frames = [df.select(F.lit(table).alias("source_table"), "*") for table, df in links.items()]
    return functools.reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------- gaps

def recover_council_gaps(councils: DataFrame, raw_councils: DataFrame, regions: DataFrame, deprivation: DataFrame) -> DataFrame:
    """The clean council register with NULLs filled where one other source settles the value.

    ``region_id`` and ``region_name`` come from the region list, ``population_2021``
    from all raw rows of the council, the surviving one or not, and
    ``deprivation_band`` from the deprivation table.  ``recovered`` names the columns
    that were filled.
    """
    listed_id, listed_name = F.trim("region_id"), region_rule("region_name")
    population = whole_number_no_commas("population_2021")
    sources = [
        single_values(regions, listed_name, listed_id, "_named", "_region_id"),
        single_values(regions, listed_id, listed_name, "_numbered", "_region_name"),
        single_values(raw_councils, F.trim("council_id"), population, "_counted", "_population_2021"),
        single_values(deprivation, F.col("council_id"), F.col("deprivation_band"), "_banded", "_deprivation_band"),
    ]
    own_keys = [region_rule("region_name"), F.col("region_id"), F.col("council_id"), F.col("council_id")]
    joined = councils
    for source, own_key in zip(sources, own_keys):
        joined = joined.join(source, own_key == F.col(source.columns[0]), "left")
    filled = ["region_id", "region_name", "population_2021", "deprivation_band"]
    notes = [F.when(F.col(c).isNull() & F.col(f"_{c}").isNotNull(), c) for c in filled]
    return joined.select(
        "council_id", *[F.coalesce(c, f"_{c}").alias(c) for c in filled], F.concat_ws(",", *notes).alias("recovered")
    )
