"""Each generic operator applied on its own to the table where the cleaning
plans use it, so a single step can be run, inspected and timed in isolation.

Every function takes a session and the raw-table folder and returns the
step's output over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicsift import operators as op
from civicsift.functions.text import CANONICAL_REGIONS, REGION_ALIASES
from civicsift.plans import clean
from civicsift.plans.checks import PROJECT_RULES
from civicsift.plans.clean import status_conflict_rules
from civicsift.sources.catalog import write_table
from civicsift.sources.tables import read_raw_table


def _raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_raw_table(spark, folder, table)


def write_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean region list as a catalog table and return it."""
    return write_table(clean.clean_region(_raw(spark, folder, "regions")), "region")


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select, order and rename the region columns (gdp_per_capita_GBP becomes gdp_per_capital_GBP)."""
    return op.conform_columns(_raw(spark, folder, "regions"), {
        "region_id": "region_id", "region_name": "region_name", "country": "country",
        "total_population_2021": "total_population_2021", "area_sq_km": "area_sq_km",
        "num_local_authorities": "num_local_authorities", "gdp_per_capital_GBP": "gdp_per_capita_GBP",
    })


def trim_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Trim the text columns of the road surveys, leaving the others as typed."""
    return op.trim_columns(_raw(spark, folder, "road_conditions"),
                           ["record_id", "council_id", "council_name", "road_type"])


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Safe casts of the deprivation scores and ranks."""
    types = {"reference_year": "int", "overall_imd_score": "decimal(5,2)", "overall_imd_rank": "int",
             "income_deprivation": "decimal(10,2)"}
    types.update({c: "decimal(5,2)" for c in clean.DOMAIN_SCORES[1:]})
    return op.cast_columns(_raw(spark, folder, "deprivation_score"), types)


def clean_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Strip '£' and ',' from the spending budget and actual, then read them as money."""
    return op.clean_numbers(_raw(spark, folder, "infrastructure_spending"),
                            {"budget_GBP": "decimal(18,2)", "actual_spend_GBP": "decimal(18,2)"}, strip="£,")


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the three mixed-style project date columns."""
    return op.normalize_dates(_raw(spark, folder, "projects_register"),
                              ["start_date", "planned_end_date", "actual_end_date"])


def canonicalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical region names of the council register rows."""
    aliases = {n.lower(): n for n in CANONICAL_REGIONS}
    aliases.update(REGION_ALIASES)
    return op.canonicalize_labels(_raw(spark, folder, "local_authorities"), "region_name", aliases)


def override_values(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the council name fix to every raw council row."""
    return op.override_values(_raw(spark, folder, "local_authorities"), "council_name", clean.COUNCIL_NAME_FIXES)


def impute_budget_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Recover budget, actual, variance and utilisation from each other."""
    return op.impute_budget_identity(clean.type_spending(_raw(spark, folder, "infrastructure_spending")),
                                     "budget_GBP", "actual_spend_GBP", "variance_GBP", "pct_budget_utilised")


def impute_weighted_score(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing road condition scores from the condition shares."""
    roads = op.cast_columns(_raw(spark, folder, "road_conditions"),
                            {**{c: "decimal(10,2)" for c in clean.ROAD_SHARES}, "avg_condition_score": "decimal(10,3)"})
    return op.impute_weighted_score(roads, "avg_condition_score", clean.ROAD_SCORE_WEIGHTS, 100, 3)


def reconcile_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute actual duration and delay of every project from each other."""
    typed = op.cast_columns(_raw(spark, folder, "projects_register"), {
        "planned_duration_months": "int", "actual_duration_months": "int", "delay_months": "int"})
    return op.reconcile_durations(typed, "planned_duration_months", "actual_duration_months", "delay_months")


def derive_end_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Derived planned and actual end dates of the staged projects."""
    return op.derive_end_dates(clean.stage_projects(_raw(spark, folder, "projects_register")), "start_date", {
        "derived_planned_end_date": "planned_duration_months",
        "derived_actual_end_date": "actual_duration_months",
    })


def flag_range(spark: SparkSession, folder: str) -> DataFrame:
    """Range flag of the overall deprivation rank (1 to 100); missing means a raw NULL."""
    raw = _raw(spark, folder, "deprivation_score")
    typed = op.cast_columns(raw.withColumn("_rank", F.col("overall_imd_rank")), {"_rank": "int"})
    return op.flag_range(typed, "_rank", 1, 100, "imd_rank_quality_flag", raw="overall_imd_rank").drop("_rank")


def flag_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Flag road surveys whose four shares are incomplete or do not sum to 100."""
    roads = op.cast_columns(_raw(spark, folder, "road_conditions"), {c: "decimal(10,2)" for c in clean.ROAD_SHARES})
    return op.flag_composition(roads, clean.ROAD_SHARES, 100, "survey_quality_flag")


def flag_duration_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Stated planned duration against the month gap of the staged dates."""
    return op.flag_duration_gap(clean.stage_projects(_raw(spark, folder, "projects_register")),
                                "start_date", "planned_end_date", "planned_duration_months")


def flag_rules(spark: SparkSession, folder: str) -> DataFrame:
    """First status conflict of each staged project, else Valid."""
    return op.flag_rules(clean.stage_projects(_raw(spark, folder, "projects_register")),
                         status_conflict_rules(), "Valid", "status_duration_flag")


def audit_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Council names with leading spaces: the narrow audit that misses trailing ones."""
    return op.audit_whitespace(_raw(spark, folder, "local_authorities"), "council_id", "council_name", side="leading")


def find_violations(spark: SparkSession, folder: str) -> DataFrame:
    """All five project rules over the staged register in one scan."""
    staged = clean.stage_projects(_raw(spark, folder, "projects_register"))
    return op.find_violations(staged, "project_id", [(name, pred()) for name, pred in PROJECT_RULES])


def impute_ratio_from_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-resident spend filled from the council register population."""
    councils = clean.clean_local_authorities(_raw(spark, folder, "local_authorities"))
    spending = clean.type_spending(_raw(spark, folder, "infrastructure_spending"))
    return op.impute_ratio_from_lookup(spending, councils, F.col("council_id"), "council_id",
                                       "spend_per_capita_GBP", F.col("actual_spend_GBP"), "population_2021",
                                       row_id=F.col("spend_id"))


def find_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Staged projects whose council is not in the clean register."""
    councils = clean.clean_local_authorities(_raw(spark, folder, "local_authorities"))
    staged = clean.stage_projects(_raw(spark, folder, "projects_register"))
    return op.find_orphans(staged, F.col("council_id"), councils, "council_id")


def flag_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Mark every staged project as linked to a clean council or broken."""
    councils = clean.clean_local_authorities(_raw(spark, folder, "local_authorities"))
    staged = clean.stage_projects(_raw(spark, folder, "projects_register"))
    return op.flag_foreign_key(staged, F.col("council_id"), councils, "council_id", "council_fk_flag")


def find_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw council ids seen on more than one row."""
    return op.find_duplicate_keys(_raw(spark, folder, "local_authorities"), ["council_id"])


def rank_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row of a repeated council id, ranked in survivor order."""
    raw = _raw(spark, folder, "local_authorities")
    return op.rank_duplicates(raw, "council_id", clean.council_keep_order(raw))


def dedupe_keep_best(spark: SparkSession, folder: str) -> DataFrame:
    """The surviving raw row of each council id (trailing spaces ignored)."""
    raw = _raw(spark, folder, "local_authorities")
    return op.dedupe_keep_best(raw, clean.council_group_key(), clean.council_keep_order(raw))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten raw council rows in a stable order."""
    return op.preview(_raw(spark, folder, "local_authorities"), 10)

