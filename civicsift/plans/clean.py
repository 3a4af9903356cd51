"""The table cleaning plans: raw all-text tables in, typed clean tables out.

Every plan is one lazy DataFrame built from the generic operators.  Plans
that only project (regions, deprivation, roads, staged projects) run as a
single scan-project stage without any shuffle; councils need one window
shuffle, and spending and projects one join each.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.functions.dates import read_date
from civicsift.functions.numbers import (
    decimal_read,
    money_read,
    plain_money_read,
    whole_number,
    whole_number_no_commas,
)
from civicsift.functions.text import region_rule, status_rule
from civicsift.operators.flags import flag_composition, flag_range, flag_rules
from civicsift.operators.imputation import (
    derive_end_dates,
    impute_budget_identity,
    impute_weighted_score,
    reconcile_durations,
)
from civicsift.operators.joins import flag_foreign_key, impute_ratio_from_lookup
from civicsift.operators.keys import dedupe_keep_best

# The single council name the register corrects, and its fixed spelling.
COUNCIL_NAME_FIXES = {"LEICESTER CITY COUNCIL": "Leicester City Council"}

# Weights of the four condition shares in the road condition score.
ROAD_SCORE_WEIGHTS = {
    "pct_good_condition": Decimal("1.0"),
    "pct_satisfactory": Decimal("0.6"),
    "pct_poor": Decimal("0.25"),
    "pct_very_poor": Decimal("0"),
}

ROAD_SHARES = ["pct_good_condition", "pct_satisfactory", "pct_poor", "pct_very_poor"]

DOMAIN_SCORES = [
    "income_deprivation",
    "employment_deprivation",
    "education_skills_and_trainin",
    "health_deprivation_and_disab",
    "crime",
    "barriers_to_housing_and_serv",
    "living_environment",
    "children_and_young_people",
    "older_people",
    "geographic_access_to_service",
]


def clean_region(raw: DataFrame) -> DataFrame:
    """Bounded text and integer counts; one row per raw row."""
    return raw.select(
        F.substring("region_id", 1, 10).alias("region_id"),
        F.substring(F.trim("region_name"), 1, 50).alias("region_name"),
        F.substring("country", 1, 20).alias("country"),
        whole_number_no_commas("total_population_2021").alias("total_population_2021"),
        whole_number_no_commas("area_sq_km").alias("area_sq_km"),
        whole_number("num_local_authorities").alias("num_local_authorities"),
        whole_number_no_commas("gdp_per_capita_GBP").alias("gdp_per_capital_GBP"),
    )


def council_keep_order(raw: DataFrame) -> list:
    """Survivor order among raw rows of one council id: latest year, then
    largest population (both compared as text), then every raw column."""
    return [
        F.desc_nulls_last("year_established"),
        F.desc_nulls_last("population_2021"),
        *[F.asc_nulls_last(c) for c in raw.columns],
    ]


def council_group_key(col: str = "council_id"):
    """Councils group on the raw id without trailing spaces."""
    return F.rtrim(F.col(col))


def type_councils(best: DataFrame) -> DataFrame:
    """Typed council columns from surviving raw rows."""
    name = F.col("council_name")
    fixed = None
    for wrong, right in COUNCIL_NAME_FIXES.items():
        cond = F.lower(F.rtrim(name)) == F.lit(wrong.lower())
        fixed = F.when(cond, F.lit(right)) if fixed is None else fixed.when(cond, F.lit(right))
    return best.select(
        F.trim("council_id").alias("council_id"),
        fixed.otherwise(name).alias("council_name"),
        F.trim("region_id").alias("region_id"),
        region_rule("region_name").alias("region_name"),
        F.trim("country").alias("country"),
        whole_number_no_commas("population_2021").alias("population_2021"),
        decimal_read("area_sq_km", 10, 1).alias("area_sq_km"),
        F.trim("urban_rural_classification").alias("urban_rural_classification"),
        F.col("deprivation_band").alias("deprivation_band"),
        whole_number("imd_rank").alias("imd_rank"),
        whole_number("year_established").alias("year_established"),
    )


def clean_local_authorities(raw: DataFrame) -> DataFrame:
    """One typed row per council id (trailing spaces ignored): the survivor of
    :func:`council_keep_order`, then typed by :func:`type_councils`."""
    best = dedupe_keep_best(raw, council_group_key(), council_keep_order(raw))
    return type_councils(best)


def clean_deprivation_score(raw: DataFrame) -> DataFrame:
    """Typed deprivation scores with flags for the overall score and rank."""
    typed = raw.select(
        F.trim("council_id").alias("council_id"),
        F.trim("council_name").alias("council_name"),
        region_rule("region_name").alias("region_name"),
        whole_number("reference_year").alias("reference_year"),
        decimal_read("overall_imd_score", 5, 2).alias("overall_imd_score"),
        F.col("overall_imd_score").alias("_raw_score"),
        whole_number("overall_imd_rank").alias("overall_imd_rank"),
        F.col("overall_imd_rank").alias("_raw_rank"),
        F.trim("deprivation_band").alias("deprivation_band"),
        decimal_read("income_deprivation", 10, 2).alias("income_deprivation"),
        *[decimal_read(c, 5, 2).alias(c) for c in DOMAIN_SCORES[1:]],
    )
    flagged = flag_range(
        typed, "overall_imd_score", 0, 100, "imd_score_quality_flag", raw="_raw_score"
    )
    flagged = flag_range(flagged, "overall_imd_rank", 1, 100, "imd_rank_quality_flag", raw="_raw_rank")
    return flagged.select(
        "council_id", "council_name", "region_name", "reference_year", "overall_imd_score",
        "imd_score_quality_flag", "overall_imd_rank", "imd_rank_quality_flag",
        "deprivation_band", *DOMAIN_SCORES,
    )


def clean_road_conditions(raw: DataFrame) -> DataFrame:
    """Typed road surveys with a share-composition flag and a filled score."""
    typed = raw.select(
        F.trim("record_id").alias("record_id"),
        F.trim("council_id").alias("council_id"),
        F.trim("council_name").alias("council_name"),
        region_rule("region_name").alias("region_name"),
        whole_number("survey_year").alias("survey_year"),
        F.trim("road_type").alias("road_type"),
        decimal_read("total_road_length_km", 10, 2).alias("total_road_length_km"),
        *[decimal_read(c, 10, 2).alias(c) for c in ROAD_SHARES],
        decimal_read("avg_condition_score", 10, 3).alias("avg_condition_score"),
        plain_money_read("maintenance_backlog_GBP").alias("maintenance_backlog_GBP"),
        read_date("survey_date").alias("survey_date"),
    )
    flagged = flag_composition(typed, ROAD_SHARES, 100, "survey_quality_flag")
    scored = impute_weighted_score(flagged, "avg_condition_score", ROAD_SCORE_WEIGHTS, 100, 3)
    return scored.select(
        "record_id", "council_id", "council_name", "region_name", "survey_year", "road_type",
        "total_road_length_km", *ROAD_SHARES, "survey_quality_flag", "avg_condition_score",
        "maintenance_backlog_GBP", "survey_date",
    )


SPENDING_COLUMNS = [
    "spend_id", "council_id", "council_name", "region_name", "spend_year", "spend_category",
    "budget_GBP", "actual_spend_GBP", "variance_GBP", "pct_budget_utilised",
    "spend_per_capita_GBP", "funding_source",
]


def type_spending(raw: DataFrame) -> DataFrame:
    """Observed spending values, typed but not yet filled."""
    return raw.select(
        F.col("column1").alias("spend_id"),
        F.trim("council_id").alias("council_id"),
        F.trim("council_name").alias("council_name"),
        region_rule("region_name").alias("region_name"),
        whole_number("spend_year").alias("spend_year"),
        F.trim("spend_category").alias("spend_category"),
        money_read("budget_GBP").alias("budget_GBP"),
        money_read("actual_spend_GBP").alias("actual_spend_GBP"),
        decimal_read("variance_GBP", 18, 2).alias("variance_GBP"),
        decimal_read("pct_budget_utilised", 10, 1).alias("pct_budget_utilised"),
        decimal_read("spend_per_capita_GBP", 10, 2).alias("spend_per_capita_GBP"),
        F.trim("funding_source").alias("funding_source"),
    )


def clean_infrastructure_spending(raw: DataFrame, councils: DataFrame) -> DataFrame:
    """Typed spending with the four budget measures recovered from each other
    and per-resident spend filled from the council's population.

    ``councils`` is the clean council register.  The lookup is a left join on
    the trimmed council id: unmatched returns are kept, and a return matching
    several register rows gives one row per match.
    """
    filled = impute_budget_identity(
        type_spending(raw), "budget_GBP", "actual_spend_GBP", "variance_GBP",
        "pct_budget_utilised", keep_candidates=True,
    )
    joined = impute_ratio_from_lookup(
        filled, councils, F.col("council_id"), "council_id", "spend_per_capita_GBP",
        F.col("_actual_candidate"), "population_2021", row_id=F.col("spend_id"),
    )
    return joined.select(*SPENDING_COLUMNS)


STAGED_COLUMNS = [
    "project_id", "council_id", "council_name", "region_name", "project_type", "project_name",
    "start_date", "planned_end_date", "actual_end_date", "budget_GBP", "actual_cost_GBP",
    "cost_variance_GBP", "planned_duration_months", "actual_duration_months", "delay_months",
    "status", "primary_delay_reason", "contractor", "consultant", "pct_complete",
]


def stage_projects(raw: DataFrame) -> DataFrame:
    """Typed project register with actual duration and delay reconciled; the
    shared input of the project checks and the clean register."""
    text = ["project_id", "council_id", "council_name", "project_type", "project_name",
            "status", "primary_delay_reason", "contractor", "consultant"]
    typed = raw.select(
        *[F.trim(c).alias(c) for c in text],
        region_rule("region_name").alias("region_name"),
        *[read_date(c).alias(c) for c in ("start_date", "planned_end_date", "actual_end_date")],
        money_read("budget_GBP").alias("budget_GBP"),
        money_read("actual_cost_GBP").alias("actual_cost_GBP"),
        decimal_read("cost_variance_GBP", 18, 2).alias("cost_variance_GBP"),
        *[whole_number(c).alias(c) for c in
          ("planned_duration_months", "actual_duration_months", "delay_months", "pct_complete")],
    )
    reconciled = reconcile_durations(
        typed, "planned_duration_months", "actual_duration_months", "delay_months"
    )
    return reconciled.select(*STAGED_COLUMNS)


PROJECT_COLUMNS = [
    "project_id", "council_id", "council_fk_flag", "council_name", "region_name",
    "project_type", "project_name", "start_date", "planned_end_date",
    "derived_planned_end_date", "actual_end_date", "derived_actual_end_date", "budget_GBP",
    "actual_cost_GBP", "cost_variance_GBP", "planned_duration_months",
    "actual_duration_months", "delay_months", "status", "status_duration_flag",
    "primary_delay_reason", "contractor", "consultant", "pct_complete", "pct_complete_flag",
]


def status_conflict_rules():
    """Status against end date and duration, tested on the staged status."""
    st = F.lower(F.col("status"))
    return [
        ((st == "planning") & F.col("actual_duration_months").isNotNull(),
         "Invalid - Actual Duration in Planning"),
        ((st == "planning") & F.col("actual_end_date").isNotNull(),
         "Invalid - Actual End date in Planning"),
        ((st == "completed") & F.col("actual_end_date").isNull(), "Incomplete Data Entry"),
    ]


def clean_projects_register(staged: DataFrame, councils: DataFrame) -> DataFrame:
    """Clean register: derived end dates, canonical status and three flags."""
    linked = flag_foreign_key(staged, F.col("council_id"), councils, "council_id", "council_fk_flag")
    derived = derive_end_dates(linked, "start_date", {
        "derived_planned_end_date": "planned_duration_months",
        "derived_actual_end_date": "actual_duration_months",
    })
    flagged = flag_rules(derived, status_conflict_rules(), "Valid", "status_duration_flag")
    flagged = flag_range(flagged, "pct_complete", 0, 100, "pct_complete_flag",
                         labels=("Valid", "Unknown", "Invalid"))
    return flagged.withColumn("status", status_rule("status")).select(*PROJECT_COLUMNS)
