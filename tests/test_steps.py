"""Each operator step agrees with the full job that composes it."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicsift import jobs, steps
from civicsift.plans import clean


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dedupe_step_types_to_register(spark, sf001):
    assert _rows(clean.type_councils(steps.dedupe_keep_best(spark, sf001))) == _rows(jobs._councils(spark, sf001))


def test_violation_step_equals_rule_report(spark, sf001):
    assert _rows(steps.find_violations(spark, sf001)) == _rows(jobs.project_rule_violations(spark, sf001))


def test_orphan_step_equals_broken_flags(spark, sf001):
    orphans = steps.find_orphans(spark, sf001).select("project_id")
    broken = steps.flag_foreign_key(spark, sf001).filter(F.col("council_fk_flag") == "Invalid - Broken FK")
    assert _rows(orphans) == _rows(broken.select("project_id"))
    assert _rows(orphans) == _rows(jobs.project_council_orphans(spark, sf001).select("project_id"))


def test_flag_steps_equal_clean_outputs(spark, sf001):
    roads = jobs._roads(spark, sf001)
    assert steps.flag_composition(spark, sf001).count() == clean.clean_road_conditions(
        jobs.raw(spark, sf001, "road_conditions")).count()
    gap = steps.flag_duration_gap(spark, sf001).select("project_id", "duration_diff_flag")
    assert _rows(gap) == _rows(jobs.project_duration_gap(spark, sf001).select("project_id", "duration_diff_flag"))
    assert roads.count() > 0


def test_duplicate_steps_equal_reports(spark, sf001):
    assert _rows(steps.find_duplicate_keys(spark, sf001)) == _rows(jobs.council_duplicate_keys(spark, sf001))
    assert _rows(steps.rank_duplicates(spark, sf001).drop("rn")) == _rows(
        jobs.council_duplicate_rows_ranked(spark, sf001).drop("rn"))
