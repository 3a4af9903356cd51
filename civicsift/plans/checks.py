"""Project register checks over the staged register.

All five business rules are plain predicates on a staged row, so every
check is a filter or a labelled projection of one scan.  The review job
evaluates all seven checks as columns of the same rows and aggregates once,
so the staged result is computed a single time for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsift.operators.audits import find_violations
from civicsift.operators.flags import flag_duration_gap
from civicsift.operators.joins import find_orphans


def _lower_status() -> Column:
    return F.lower(F.col("status"))


# Predicates of the five project rules, over staged columns.  NULL means unknown
# and is never a violation.
def end_before_start() -> Column:
    return F.col("planned_end_date") < F.col("start_date")


def planning_with_end_date() -> Column:
    return (_lower_status() == "planning") & F.col("actual_end_date").isNotNull()


def planning_with_progress() -> Column:
    return (_lower_status() == "planning") & (F.col("pct_complete") > 0)


def pct_out_of_range() -> Column:
    return (F.col("pct_complete") < 0) | (F.col("pct_complete") > 100)


def completed_missing_fields() -> Column:
    # The planned duration is tested although the reconciled actual one is shown.
    return (_lower_status() == "completed") & (
        F.col("actual_end_date").isNull() | F.col("planned_duration_months").isNull()
    )


PROJECT_RULES = [
    ("end_before_start", end_before_start),
    ("planning_with_end_date", planning_with_end_date),
    ("planning_with_progress", planning_with_progress),
    ("pct_out_of_range", pct_out_of_range),
    ("completed_missing_fields", completed_missing_fields),
]

DURATION_GAP_BAD = ["Impossible Date", "Review Recommended", "Date Error"]


def project_end_before_start(staged: DataFrame) -> DataFrame:
    return staged.filter(end_before_start()).select("project_id", "start_date", "planned_end_date")


def project_planning_with_end_date(staged: DataFrame) -> DataFrame:
    return staged.filter(planning_with_end_date()).select("project_id", "actual_end_date", "status")


def project_planning_with_progress(staged: DataFrame) -> DataFrame:
    return staged.filter(planning_with_progress()).select("project_id", "pct_complete", "status")


def project_pct_out_of_range(staged: DataFrame) -> DataFrame:
    return staged.filter(pct_out_of_range()).select("project_id", "pct_complete")


def project_completed_missing_fields(staged: DataFrame) -> DataFrame:
    return staged.filter(completed_missing_fields()).select(
        "project_id", "actual_end_date", "actual_duration_months", "status"
    )


def project_rule_violations(staged: DataFrame) -> DataFrame:
    """One row per (staged row, broken rule), all five rules in one scan."""
    return find_violations(staged, "project_id", [(name, pred()) for name, pred in PROJECT_RULES])


def project_duration_gap(staged: DataFrame) -> DataFrame:
    gap = flag_duration_gap(staged, "start_date", "planned_end_date", "planned_duration_months")
    return gap.select("project_id", "start_date", "planned_end_date", "duration_diff", "duration_diff_flag")


def project_council_orphans(staged: DataFrame, councils: DataFrame) -> DataFrame:
    """Staged rows whose council id matches no clean council (NULL ids included)."""
    return find_orphans(staged, F.col("council_id"), councils, "council_id").select(
        "project_id", "council_id", "council_name"
    )


def project_quality_review(staged: DataFrame, councils: DataFrame) -> DataFrame:
    """Rows and distinct projects flagged by each of the seven checks.

    The orphan check is a left join of the staged rows to the distinct clean
    council ids; every other check is a predicate on the same joined rows.
    Each row emits one marker (for the total) plus one entry per broken rule;
    a single grouped aggregate then counts rows and distinct projects per
    rule, so the staged rows are scanned once and only violations are
    expanded.  The at most eight result rows are folded into the fixed list
    of seven rules so that rules nobody breaks still report zero.
    """
    keys = (
        councils.select(F.col("council_id").alias("_fk")).filter(F.col("_fk").isNotNull())
        .distinct().withColumn("_found", F.lit(True))
    )
    rows = staged.join(keys, F.col("council_id") == F.col("_fk"), "left")
    gap = flag_duration_gap(rows, "start_date", "planned_end_date", "planned_duration_months")
    checks = [(name, F.coalesce(pred(), F.lit(False))) for name, pred in PROJECT_RULES]
    checks.append(("duration_gap", F.col("duration_diff_flag").isin(*DURATION_GAP_BAD)))
    checks.append(("orphan_council", F.col("_found").isNull()))
    marker = "__all_rows__"
    entries = F.array(F.lit(marker), *[F.when(cond, F.lit(name)) for name, cond in checks])
    exploded = gap.select(
        F.col("project_id"), F.explode(F.filter(entries, lambda x: x.isNotNull())).alias("rule")
    )
    per_rule = exploded.groupBy("rule").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("rule") != marker, F.col("project_id"))).alias("projects"),
    )
    folded = per_rule.agg(
        F.map_from_entries(F.collect_list(F.struct("rule", F.struct("rows", "projects")))).alias("m")
    )
    names = F.array(*[F.lit(name) for name, _ in checks])
    total = F.coalesce(F.try_element_at(F.col("m"), F.lit(marker))["rows"], F.lit(0))
    return (
        folded.select("m", F.posexplode(names).alias("_pos", "rule"))
        .select(
            "rule",
            F.coalesce(F.try_element_at(F.col("m"), F.col("rule"))["rows"], F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.try_element_at(F.col("m"), F.col("rule"))["projects"], F.lit(0)).cast("bigint").alias("projects"),
            F.when(total > 0, F.coalesce(F.try_element_at(F.col("m"), F.col("rule"))["rows"], F.lit(0)) / total)
            .cast("double").alias("share"),
        )
    )


def quarantine_reason() -> Column:
    return (
        F.when(F.col("council_fk_flag") == "Invalid - Broken FK", F.lit("broken_council"))
        .when(F.col("pct_complete_flag") == "Invalid", F.lit("invalid_progress"))
        .when(F.col("start_date").isNull(), F.lit("missing_start"))
    )


def split_quarantine(register: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows with a ``reason`` column)."""
    tagged = register.withColumn("reason", quarantine_reason())
    accepted = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.filter(F.col("reason").isNotNull())
    return accepted, quarantined
