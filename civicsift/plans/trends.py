"""Trend and concentration reports over the clean tables.

Each report reduces the large table to one row per council and year first
(partial aggregation), so the windows that compare years or rank councils
only ever hold a few rows per council or per region and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicsift.plans.reports import council_profile

# Share of a region's councils, by spend, whose share of the region's spend is reported.
TOP_COUNCIL_SHARE = 0.1


def council_spend_concentration(spending: DataFrame, councils: DataFrame,
                                top_share: float = TOP_COUNCIL_SHARE) -> DataFrame:
    """Per (region, year): the share of actual spend held by the top tenth of
    councils (at least one), ranked by their actual spend.

    Spending is one row per spend id; the council's region comes from the
    register (smallest non-NULL region of the id).  Councils with no actual
    spend in the year are left out; ties in spend are broken by council id.
    """
    per_council = spending.filter(
        F.col("council_id").isNotNull() & F.col("spend_year").isNotNull() & F.col("actual_spend_GBP").isNotNull()
    ).groupBy("council_id", "spend_year").agg(F.sum("actual_spend_GBP").alias("actual"))
    regions = council_profile(councils).filter(F.col("region_name").isNotNull()).select("council_id", "region_name")
    rows = per_council.join(regions, "council_id")
    group = Window.partitionBy("region_name", "spend_year")
    ranked = rows.withColumn("_rank", F.row_number().over(group.orderBy(F.desc("actual"), F.asc("council_id")))) \
        .withColumn("_n", F.count(F.lit(1)).over(group))
    top = F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(top_share)))
    out = ranked.groupBy("region_name", "spend_year").agg(
        F.first("_n").alias("councils"),
        F.sum(F.when(F.col("_rank") <= top, F.col("actual"))).alias("_top"),
        F.sum("actual").alias("total_actual"),
        F.max(top).alias("top_councils"),
    )
    return out.select(
        "region_name", "spend_year", F.col("councils").cast("bigint"), F.col("top_councils").cast("bigint"),
        F.col("total_actual").cast("decimal(28,2)"),
        F.when(F.col("total_actual") != 0, F.col("_top").cast("double") / F.col("total_actual").cast("double"))
        .alias("top_share"),
    )


def deprivation_band_drift(deprivation: DataFrame) -> DataFrame:
    """Councils whose band or overall score changes from one reference year
    to the next year they report.

    Per (council, year) the band is the smallest non-NULL band and the score
    the largest non-NULL score.  One row per council and year that has an
    earlier reported year with a different band or score.
    """
    per_year = deprivation.filter(F.col("council_id").isNotNull() & F.col("reference_year").isNotNull()) \
        .groupBy("council_id", "reference_year").agg(
            F.min("deprivation_band").alias("band"), F.max("overall_imd_score").alias("score"))
    w = Window.partitionBy("council_id").orderBy("reference_year")
    prev = per_year.select(
        "council_id", "reference_year", "band", "score",
        F.lag("reference_year").over(w).alias("previous_year"),
        F.lag("band").over(w).alias("previous_band"),
        F.lag("score").over(w).alias("previous_score"),
    )
    changed = F.col("previous_year").isNotNull() & (
        ~F.col("band").eqNullSafe(F.col("previous_band")) | ~F.col("score").eqNullSafe(F.col("previous_score"))
    )
    return prev.filter(changed).select(
        "council_id", "previous_year", "reference_year", "previous_band", "band", "previous_score", "score",
        (F.col("score") - F.col("previous_score")).cast("decimal(6,2)").alias("score_change"),
    )


def road_condition_trend(roads: DataFrame) -> DataFrame:
    """Per council and survey year: mean condition score and backlog per km,
    with the change against the council's previous surveyed year."""
    both = F.col("maintenance_backlog_GBP").isNotNull() & F.col("total_road_length_km").isNotNull()
    per_year = roads.filter(F.col("council_id").isNotNull() & F.col("survey_year").isNotNull()).groupBy(
        "council_id", "survey_year"
    ).agg(
        F.count(F.lit(1)).alias("surveys"),
        F.avg(F.col("avg_condition_score").cast("double")).alias("mean_score"),
        F.sum(F.when(both, F.col("maintenance_backlog_GBP"))).alias("_bl"),
        F.sum(F.when(both, F.col("total_road_length_km"))).alias("_len"),
    ).withColumn(
        "backlog_per_km",
        F.when(F.col("_len") != 0, F.col("_bl").cast("double") / F.col("_len").cast("double")),
    )
    w = Window.partitionBy("council_id").orderBy("survey_year")
    return per_year.select(
        "council_id", "survey_year", F.col("surveys").cast("bigint"), "mean_score", "backlog_per_km",
        F.lag("survey_year").over(w).cast("int").alias("previous_year"),
        (F.col("mean_score") - F.lag("mean_score").over(w)).alias("score_change"),
        (F.col("backlog_per_km") - F.lag("backlog_per_km").over(w)).alias("backlog_per_km_change"),
    )
