"""Analysis reports over the clean tables: regional spending per resident,
spending by deprivation, budget variance, year-over-year change, funding mix,
within-region inequality, road condition and backlog, project delay and cost.

Inputs are the clean tables with one row per record id (copies removed).
Large fact tables are aggregated per council (or per group) before they meet
any other table, so joins only ever see compact per-key aggregates and a hot
council is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicsift.operators.imputation import impute_budget_identity
from civicsift.operators.keys import one_row_per_key
from civicsift.plans.clean import type_spending


def _dbl(c: Column) -> Column:
    return c.cast("double")


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is NULL or 0."""
    return F.when(den != 0, _dbl(num) / _dbl(den))


def _sum0(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0))


# ---------------------------------------------------------------- inputs

def spending_measures(raw_spending: DataFrame) -> DataFrame:
    """Clean spending without the per-resident lookup, one row per spend id.

    Raw rows sharing a spend id are copies, so they are reduced to one before
    typing; the recovered budget, actual, variance and utilisation equal
    those of the clean spending table.
    """
    once = one_row_per_key(raw_spending, "column1")
    return impute_budget_identity(
        type_spending(once), "budget_GBP", "actual_spend_GBP", "variance_GBP", "pct_budget_utilised"
    )


def council_bands(deprivation: DataFrame) -> DataFrame:
    """Smallest non-NULL deprivation band per council id."""
    return deprivation.filter(F.col("council_id").isNotNull()).groupBy("council_id").agg(
        F.min("deprivation_band").alias("deprivation_band")
    )


def council_profile(councils: DataFrame) -> DataFrame:
    """Per council id: largest population, smallest name and region."""
    return councils.filter(F.col("council_id").isNotNull()).groupBy("council_id").agg(
        F.max("population_2021").alias("population"),
        F.min("council_name").alias("council_name"),
        F.min("region_name").alias("region_name"),
    )


# ---------------------------------------------------------------- spending

def region_spend_per_capita(spending: DataFrame, regions: DataFrame) -> DataFrame:
    per_group = spending.filter(F.col("region_name").isNotNull() & F.col("spend_year").isNotNull()) \
        .groupBy("region_name", "spend_year").agg(
            F.count(F.lit(1)).alias("returns"),
            _sum0("budget_GBP").alias("total_budget"),
            _sum0("actual_spend_GBP").alias("total_actual"),
        )
    pop = regions.filter(F.col("region_name").isNotNull()).groupBy("region_name").agg(
        F.when(F.count(F.lit(1)) == 1, F.max("total_population_2021")).alias("population")
    )
    joined = per_group.join(pop, "region_name", "left")
    return joined.select(
        "region_name", "spend_year", F.col("returns").cast("bigint"),
        F.col("total_budget").cast("decimal(28,2)"), F.col("total_actual").cast("decimal(28,2)"),
        F.col("population").cast("int"),
        _ratio(F.col("total_actual"), F.col("population")).alias("actual_per_capita"),
    )


def spend_by_deprivation_band(spending: DataFrame, deprivation: DataFrame) -> DataFrame:
    per_council = spending.filter(F.col("spend_year").isNotNull()).groupBy("council_id", "spend_year").agg(
        F.count(F.lit(1)).alias("returns"),
        F.sum("actual_spend_GBP").alias("actual"),
        F.count(F.when(F.col("variance_GBP") > 0, 1)).alias("over"),
        F.count("variance_GBP").alias("with_variance"),
    )
    banded = per_council.join(council_bands(deprivation), "council_id", "left")
    out = banded.groupBy("deprivation_band", "spend_year").agg(
        F.count("council_id").alias("councils"),
        F.sum("returns").alias("returns"),
        _sum0("actual").alias("total_actual"),
        F.sum("over").alias("overspend_returns"),
        F.sum("with_variance").alias("_with_variance"),
    )
    return out.select(
        "deprivation_band", "spend_year", F.col("councils").cast("bigint"), F.col("returns").cast("bigint"),
        F.col("total_actual").cast("decimal(28,2)"), F.col("overspend_returns").cast("bigint"),
        _ratio(F.col("overspend_returns"), F.col("_with_variance")).alias("overspend_share"),
    )


def budget_variance_by_category(spending: DataFrame) -> DataFrame:
    out = spending.groupBy(F.lower("spend_category").alias("category"), "spend_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("returns"),
        _sum0("budget_GBP").cast("decimal(28,2)").alias("total_budget"),
        _sum0("actual_spend_GBP").cast("decimal(28,2)").alias("total_actual"),
        _sum0("variance_GBP").cast("decimal(28,2)").alias("total_variance"),
        F.avg(_dbl(F.col("pct_budget_utilised"))).alias("mean_utilisation"),
        F.count(F.when(F.col("variance_GBP") > 0, 1)).cast("bigint").alias("over_budget"),
        F.count(F.when(F.col("budget_GBP").isNull() | F.col("actual_spend_GBP").isNull(), 1))
        .cast("bigint").alias("unrecoverable"),
    )
    return out


def council_spend_year_over_year(spending: DataFrame) -> DataFrame:
    per_year = spending.filter(F.col("council_id").isNotNull() & F.col("spend_year").isNotNull()) \
        .groupBy("council_id", "spend_year").agg(_sum0("actual_spend_GBP").cast("decimal(28,2)").alias("actual"))
    previous = per_year.select(
        "council_id", F.try_add(F.col("spend_year"), F.lit(1)).alias("spend_year"), F.col("actual").alias("previous_actual")
    )
    joined = per_year.join(previous, ["council_id", "spend_year"], "left")
    change = (F.col("actual") - F.col("previous_actual")).cast("decimal(29,2)")
    return joined.select(
        "council_id", "spend_year", "actual", "previous_actual", change.alias("change"),
        F.when(F.col("previous_actual") != 0, _dbl(change * 100) / _dbl(F.col("previous_actual")))
        .alias("change_pct"),
    )


def funding_source_mix(spending: DataFrame) -> DataFrame:
    per_source = spending.filter(F.col("actual_spend_GBP").isNotNull()).groupBy(
        "region_name", F.lower("funding_source").alias("funding_source")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("returns"),
          F.sum("actual_spend_GBP").cast("decimal(28,2)").alias("actual"))
    # The window runs over one row per (region, source): a few rows per region.
    total = F.sum("actual").over(Window.partitionBy("region_name"))
    return per_source.select(
        "region_name", "funding_source", "returns", "actual", _ratio(F.col("actual"), total).alias("share")
    )


def council_year_spend(spending: DataFrame, councils: DataFrame) -> DataFrame:
    """Summed actual spend, population and region of every council and year; councils
    without a region or a population above 0 are left out."""
    per_council = spending.filter(
        F.col("council_id").isNotNull() & F.col("spend_year").isNotNull() & F.col("actual_spend_GBP").isNotNull()
    ).groupBy("council_id", "spend_year").agg(F.sum("actual_spend_GBP").alias("actual"))
    profile = council_profile(councils).filter(
        F.col("population").isNotNull() & F.col("region_name").isNotNull() & (F.col("population") > 0)
    )
    return per_council.join(profile, "council_id").select("council_id", "region_name", "spend_year", "actual", "population")


def region_spend_inequality(spending: DataFrame, councils: DataFrame) -> DataFrame:
    x = council_year_spend(spending, councils).select(
        "region_name", "spend_year", (_dbl(F.col("actual")) / _dbl(F.col("population"))).alias("x")
    )
    # Gini from the sorted values: sum_i (2i - n - 1) x_(i) / (n^2 mean).  The window
    # holds one row per council of a region and year.
    w = Window.partitionBy("region_name", "spend_year").orderBy("x")
    ranked = x.withColumn("_i", F.row_number().over(w))
    grouped = ranked.groupBy("region_name", "spend_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mean"),
        F.sum("x").alias("_sum"),
        F.sum(F.col("_i") * 2 * F.col("x")).alias("_weighted"),
        F.max("x").alias("_max"),
        F.min("x").alias("_min"),
    )
    gini = (F.col("_weighted") - (F.col("n") + 1) * F.col("_sum")) / (F.col("n") * F.col("_sum"))
    return grouped.select(
        "region_name", "spend_year", F.col("n").cast("bigint").alias("councils"),
        F.col("mean").alias("mean_per_capita"),
        F.when(F.col("mean") == 0, F.lit(0.0)).otherwise(gini).alias("gini"),
        F.when(F.col("_min") > 0, F.col("_max") / F.col("_min")).alias("max_to_min"),
    )


# ---------------------------------------------------------------- roads

def _backlog_parts(prefix: str = "") -> list[Column]:
    both = F.col("maintenance_backlog_GBP").isNotNull() & F.col("total_road_length_km").isNotNull()
    return [
        F.sum(F.when(both, F.col("maintenance_backlog_GBP"))).alias(f"{prefix}_bl"),
        F.sum(F.when(both, F.col("total_road_length_km"))).alias(f"{prefix}_len"),
        F.count(F.when(both, 1)).alias(f"{prefix}_both"),
    ]


def _per_km(bl: Column, length: Column, both: Column) -> Column:
    return F.when((both > 0) & (length != 0), _dbl(bl) / _dbl(length))


def road_condition_by_region(roads: DataFrame) -> DataFrame:
    out = roads.groupBy("region_name", "survey_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("surveys"),
        F.count(F.when(F.col("survey_quality_flag") == "Good", 1)).cast("bigint").alias("good_surveys"),
        F.avg(_dbl(F.col("avg_condition_score"))).alias("mean_score"),
        F.sum("total_road_length_km").cast("decimal(20,2)").alias("total_length"),
        F.sum("maintenance_backlog_GBP").cast("decimal(28,2)").alias("total_backlog"),
        *_backlog_parts(),
    )
    return out.select(
        "region_name", "survey_year", "surveys", "good_surveys", "mean_score", "total_length",
        "total_backlog", _per_km(F.col("_bl"), F.col("_len"), F.col("_both")).alias("backlog_per_km"),
    )


def road_backlog_by_deprivation_band(roads: DataFrame, deprivation: DataFrame) -> DataFrame:
    per_council = roads.groupBy("council_id", "survey_year").agg(
        F.count(F.lit(1)).alias("surveys"),
        F.sum(_dbl(F.col("avg_condition_score"))).alias("_score_sum"),
        F.count("avg_condition_score").alias("_score_n"),
        *_backlog_parts(),
    )
    banded = per_council.join(council_bands(deprivation), "council_id", "left")
    out = banded.groupBy("deprivation_band", "survey_year").agg(
        F.count("council_id").alias("councils"),
        F.sum("surveys").alias("surveys"),
        F.sum("_score_sum").alias("_score_sum"),
        F.sum("_score_n").alias("_score_n"),
        F.sum("_bl").alias("_bl"), F.sum("_len").alias("_len"), F.sum("_both").alias("_both"),
    )
    return out.select(
        "deprivation_band", "survey_year", F.col("councils").cast("bigint"), F.col("surveys").cast("bigint"),
        F.when(F.col("_score_n") > 0, F.col("_score_sum") / F.col("_score_n")).alias("mean_score"),
        _per_km(F.col("_bl"), F.col("_len"), F.col("_both")).alias("backlog_per_km"),
    )


def top_backlog_councils_per_region(roads: DataFrame, k: int = 5) -> DataFrame:
    per_council = roads.filter(
        F.col("council_id").isNotNull() & F.col("region_name").isNotNull()
        & F.col("maintenance_backlog_GBP").isNotNull()
    ).groupBy("region_name", "council_id").agg(
        F.sum("maintenance_backlog_GBP").cast("decimal(28,2)").alias("total_backlog"),
        F.count(F.lit(1)).cast("bigint").alias("surveys"),
    )
    w = Window.partitionBy("region_name").orderBy(F.desc("total_backlog"), F.asc("council_id"))
    ranked = per_council.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("region_name", F.col("rank").cast("int"), "council_id", "total_backlog", "surveys")


# ---------------------------------------------------------------- projects

def _overrun_pct() -> Column:
    ok = F.col("actual_cost_GBP").isNotNull() & (F.col("budget_GBP") > 0)
    return F.when(ok, _dbl(F.col("actual_cost_GBP") - F.col("budget_GBP")) * 100 / _dbl(F.col("budget_GBP")))


def project_delay_by_contractor(projects: DataFrame) -> DataFrame:
    return projects.groupBy("contractor").agg(
        F.count(F.lit(1)).cast("bigint").alias("projects"),
        F.count("delay_months").cast("bigint").alias("with_delay"),
        F.count(F.when(F.col("delay_months") > 0, 1)).cast("bigint").alias("delayed"),
        F.avg(_dbl(F.col("delay_months"))).alias("mean_delay"),
        F.avg(_overrun_pct()).alias("mean_overrun_pct"),
    )


def project_cost_overrun_by_type(projects: DataFrame) -> DataFrame:
    costed = F.col("budget_GBP").isNotNull() & F.col("actual_cost_GBP").isNotNull()
    out = projects.groupBy(F.lower("project_type").alias("type"), F.year("start_date").alias("start_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("projects"),
        F.count(F.when(costed, 1)).cast("bigint").alias("costed"),
        _sum0(F.when(costed, F.col("budget_GBP"))).cast("decimal(28,2)").alias("total_budget"),
        _sum0(F.when(costed, F.col("actual_cost_GBP"))).cast("decimal(28,2)").alias("total_cost"),
        F.count(F.when(costed & (F.col("actual_cost_GBP") > F.col("budget_GBP")), 1))
        .cast("bigint").alias("over_budget"),
    )
    return out.select(
        "type", F.col("start_year").cast("int"), "projects", "costed", "total_budget", "total_cost",
        F.when(F.col("total_budget") != 0,
               _dbl(F.col("total_cost") - F.col("total_budget")) * 100 / _dbl(F.col("total_budget")))
        .alias("overrun_pct"),
        "over_budget",
    )


def delay_reason_breakdown(projects: DataFrame) -> DataFrame:
    return projects.groupBy("status", "primary_delay_reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("projects"),
        F.avg(_dbl(F.col("delay_months"))).alias("mean_delay"),
        F.max("delay_months").cast("int").alias("max_delay"),
    )


def project_completion_timeliness(projects: DataFrame) -> DataFrame:
    done = projects.filter(
        (F.col("status") == "Completed") & F.col("actual_end_date").isNotNull()
        & F.col("derived_planned_end_date").isNotNull()
    )
    late = F.col("actual_end_date") > F.col("derived_planned_end_date")
    return done.groupBy(F.trunc("derived_planned_end_date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("completed"),
        F.count(F.when(~late, 1)).cast("bigint").alias("on_time"),
        F.count(F.when(late, 1)).cast("bigint").alias("late"),
        F.avg(F.when(late, F.datediff("actual_end_date", "derived_planned_end_date").cast("double")))
        .alias("mean_days_late"),
    )


# ---------------------------------------------------------------- councils

def council_scorecard(
    councils: DataFrame, deprivation: DataFrame, spending: DataFrame, roads: DataFrame, projects: DataFrame
) -> DataFrame:
    """One row per clean council id; every child is aggregated per council id
    first, so each join is between per-council tables and never multiplies."""
    base = council_profile(councils)
    dep = deprivation.filter(F.col("council_id").isNotNull()).groupBy("council_id").agg(
        F.max("overall_imd_score").alias("imd_score"), F.min("deprivation_band").alias("band")
    )
    spend = spending.filter(F.col("council_id").isNotNull()).groupBy("council_id").agg(
        F.sum("actual_spend_GBP").alias("_actual")
    )
    road = roads.filter(F.col("council_id").isNotNull()).groupBy("council_id").agg(
        F.avg(_dbl(F.col("avg_condition_score"))).alias("mean_road_score")
    )
    proj = projects.filter(F.col("council_id").isNotNull()).groupBy("council_id").agg(
        F.count(F.lit(1)).alias("_projects"),
        F.count(F.when(F.col("delay_months") > 0, 1)).alias("_delayed"),
    )
    joined = base.join(dep, "council_id", "left").join(spend, "council_id", "left") \
        .join(road, "council_id", "left").join(proj, "council_id", "left")
    total = F.coalesce(F.col("_actual"), F.lit(0)).cast("decimal(28,2)")
    return joined.select(
        "council_id", "council_name", "region_name", F.col("population").cast("int"),
        F.col("imd_score").cast("decimal(5,2)"), "band", total.alias("total_actual"),
        _ratio(total, F.col("population")).alias("actual_per_capita"),
        "mean_road_score",
        F.coalesce("_projects", F.lit(0)).cast("bigint").alias("projects"),
        F.coalesce("_delayed", F.lit(0)).cast("bigint").alias("delayed_projects"),
    )
