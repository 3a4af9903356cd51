"""Physical plan checks: projection-only plans do not shuffle, no Python
evaluation appears, deduplication limits each key before the shuffle, and
scans read only the needed columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicsift import jobs
from civicsift.operators.joins import find_orphans, flag_foreign_key, spread_left_join
from civicsift.plans import clean, entities, linkage
from civicsift.sources.tables import read_raw_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,table,plan", [
    ("regions", "regions", clean.clean_region),
    ("roads", "road_conditions", clean.clean_road_conditions),
    ("deprivation", "deprivation_score", clean.clean_deprivation_score),
    ("staged", "projects_register", clean.stage_projects),
])
def test_projection_plans_do_not_shuffle(spark, sf001, name, table, plan):
    text = _plan(plan(read_raw_table(spark, sf001, table)))
    assert "Exchange" not in text


def test_dedupe_limits_each_key_before_the_shuffle(spark, sf001):
    councils = clean.clean_local_authorities(read_raw_table(spark, sf001, "local_authorities"))
    text = councils._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


LAZY_JOBS = [
    "clean_road_conditions", "project_rule_violations", "project_quality_review", "council_scorecard",
    "region_spend_inequality", "spend_variance_outliers", "cast_failure_report", "money_format_mix",
    "council_name_near_duplicates", "stratified_audit_sample", "deprivation_rank_check",
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, sf001, name):
    fn = getattr(jobs, name)
    df = fn(spark, sf001) if name != "clean_road_conditions" else clean.clean_road_conditions(
        read_raw_table(spark, sf001, "road_conditions"))
    text = _plan(df)
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = _plan(jobs.project_pct_out_of_range(spark, sf001))
    schema_line = [line for line in text.splitlines() if "ReadSchema" in line][0]
    read = schema_line.split("ReadSchema: struct<")[1]
    assert "project_id" in read and "pct_complete" in read and "budget_GBP" not in read


def test_a_repeated_lookup_table_is_not_broadcast(spark):
    fact = spark.range(100).select("id", F.col("id").cast("string").alias("k"))
    joined = spread_left_join(fact, spark.range(10).select(F.col("id").cast("string").alias("dk")), F.col("k"), "dk", F.col("id"))
    text = _plan(joined)
    assert "SortMergeJoin" in text and "Broadcast" not in text


def test_the_keys_of_a_parent_table_are_not_broadcast(spark):
    child, parent = spark.range(100).select(F.col("id").alias("fk")), spark.range(10).select(F.col("id").alias("pk"))
    for joined in (find_orphans(child, F.col("fk"), parent, "pk"), flag_foreign_key(child, F.col("fk"), parent, "pk", "f")):
        text = _plan(joined)
        assert "SortMergeJoin" in text and "Broadcast" not in text


def test_councils_are_not_broadcast_to_repair_links(spark):
    # Made-up councils.
    rows = spark.sql("SELECT * FROM VALUES ('LA1', 'Glenwy Council', 'London') AS t(council_id, council_name, region_name)")
    text = _plan(linkage.broken_links(rows, rows))
    assert text.count("SortMergeJoin") >= 2 and "Broadcast" not in text


def test_name_variants_are_not_broadcast(spark):
    # Made-up council names.
    councils = spark.sql("SELECT * FROM VALUES ('London', 'Glenwy Council'), ('London', 'Glenwyy Council') AS t(region_name, council_name)")
    assert "SortMergeJoin [key" in _plan(entities.council_name_near_duplicates(councils))
