"""Raw input tables and their expected layout.

Raw council returns are all nullable text; only the update feed carries typed
columns.  Reading with the expected schema (instead of inferring one) keeps
every value exactly as typed and lets the Parquet reader prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Expected raw columns per table, in table order.
RAW_COLUMNS: dict[str, list[str]] = {
    "regions": [
        "region_id", "region_name", "country", "total_population_2021", "area_sq_km",
        "num_local_authorities", "gdp_per_capita_GBP",
    ],
    "local_authorities": [
        "council_id", "council_name", "region_id", "region_name", "country",
        "population_2021", "area_sq_km", "urban_rural_classification",
        "deprivation_band", "imd_rank", "year_established",
    ],
    "infrastructure_spending": [
        "column1", "council_id", "council_name", "region_name", "spend_year",
        "spend_category", "budget_GBP", "actual_spend_GBP", "variance_GBP",
        "spend_per_capita_GBP", "pct_budget_utilised", "funding_source",
    ],
    "road_conditions": [
        "record_id", "council_id", "council_name", "region_name", "survey_year",
        "road_type", "total_road_length_km", "pct_good_condition", "pct_satisfactory",
        "pct_poor", "pct_very_poor", "avg_condition_score", "maintenance_backlog_GBP",
        "survey_date",
    ],
    "deprivation_score": [
        "council_id", "council_name", "region_name", "reference_year",
        "overall_imd_score", "overall_imd_rank", "deprivation_band",
        "income_deprivation", "employment_deprivation", "education_skills_and_trainin",
        "health_deprivation_and_disab", "crime", "barriers_to_housing_and_serv",
        "living_environment", "children_and_young_people", "older_people",
        "geographic_access_to_service",
    ],
    "projects_register": [
        "project_id", "council_id", "council_name", "region_name", "project_type",
        "project_name", "start_date", "planned_end_date", "actual_end_date",
        "budget_GBP", "actual_cost_GBP", "cost_variance_GBP", "planned_duration_months",
        "actual_duration_months", "delay_months", "status", "primary_delay_reason",
        "contractor", "consultant", "pct_complete",
    ],
    "project_updates": [
        "update_id", "project_id", "status", "pct_complete", "actual_cost_GBP",
        "actual_end_date", "source", "note", "reported_at", "received_at",
    ],
}

# Columns that are not text; everything else is a nullable string.
RAW_TYPES: dict[str, dict[str, T.DataType]] = {
    "project_updates": {
        "update_id": T.LongType(),
        "reported_at": T.TimestampType(),
        "received_at": T.TimestampType(),
    },
}

# The six council tables that arrive as all-text exports.
TEXT_TABLES = [
    "regions", "local_authorities", "infrastructure_spending", "road_conditions",
    "deprivation_score", "projects_register",
]


def raw_schema(table: str) -> T.StructType:
    """Expected schema of a raw table: text except the feed's typed columns."""
    typed = RAW_TYPES.get(table, {})
    return T.StructType(
        [T.StructField(c, typed.get(c, T.StringType()), True) for c in RAW_COLUMNS[table]]
    )


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_raw_table(spark: SparkSession, folder: str, table: str, check: bool = False) -> DataFrame:
    """Read one raw table from ``folder/<table>.parquet`` with its expected schema.

    With ``check=True`` the stored schema is validated first and the read
    fails if any column is missing, unexpected or of another type.
    """
    path = table_path(folder, table)
    if check:
        from civicsift.plans.profiling import schema_problems

        problems = schema_problems(table, spark.read.parquet(path).schema)
        if problems:
            raise ValueError(f"raw table {table} does not match its expected schema: {problems}")
    return spark.read.schema(raw_schema(table)).parquet(path)
