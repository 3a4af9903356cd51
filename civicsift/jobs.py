"""Runnable jobs: each takes a SparkSession and the folder holding the raw
tables (``<folder>/<table>.parquet``) and returns the job's result DataFrame.

Jobs that publish a clean table write it into the ``clean`` namespace and
return the written table, so callers read stored rows rather than
recomputing the plan.  Report jobs return lazy DataFrames.
"""

from __future__ import annotations

import functools
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicsift.operators.keys import one_row_per_key
from civicsift.plans import (
    checks,
    consistency,
    crosscheck,
    entities,
    inequality,
    learn,
    linkage,
    profiling,
    publish,
    reports,
    statistics,
    trends,
    updates,
)
from civicsift.plans import clean as plans
from civicsift.sources import csv
from civicsift.sources.catalog import (
    checkpoint_root,
    output_root,
    register_location,
    new_location,
    table_location,
    write_table,
)
from civicsift.sources.parts import bucket
from civicsift.sources.tables import TEXT_TABLES, read_raw_table, table_path
from civicsift.streaming import feed, ingest

FEED_TABLE = "project_updates"


def raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table of ``folder``; fails if its columns are not the expected ones."""
    return read_raw_table(spark, folder, table, check=True)


# ---------------------------------------------------------------- clean tables

def clean_region(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the typed region list (bounded text, integer counts)."""
    return write_table(plans.clean_region(raw(spark, folder, "regions")), "region")


def clean_local_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the council register: one survivor per id, typed and canonicalised."""
    councils = plans.clean_local_authorities(raw(spark, folder, "local_authorities"))
    return write_table(councils, "local_authorities")


def clean_deprivation_score(spark: SparkSession, folder: str) -> DataFrame:
    """Publish typed deprivation scores with score and rank quality flags."""
    return write_table(
        plans.clean_deprivation_score(raw(spark, folder, "deprivation_score")), "deprivation_score"
    )


def clean_road_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish typed road surveys with a share check and a filled condition score."""
    return write_table(plans.clean_road_conditions(raw(spark, folder, "road_conditions")), "road_conditions")


def clean_infrastructure_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Publish spending with recovered budget measures and per-resident spend (writes councils first)."""
    councils = clean_local_authorities(spark, folder)
    spending = plans.clean_infrastructure_spending(raw(spark, folder, "infrastructure_spending"), councils)
    return write_table(spending, "infrastructure_spending")


def stage_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Typed project register with reconciled durations, the input of the project checks."""
    return plans.stage_projects(raw(spark, folder, "projects_register"))


def clean_projects_register(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the project register with derived end dates, canonical status and flags."""
    councils = clean_local_authorities(spark, folder)
    staged = plans.stage_projects(raw(spark, folder, "projects_register")).persist()
    try:
        return write_table(plans.clean_projects_register(staged, councils), "projects_register")
    finally:
        staged.unpersist()


def _tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {t: raw(spark, folder, t) for t in names}


def _councils(spark: SparkSession, folder: str) -> DataFrame:
    """The clean council register as a lazy plan (for reports that do not publish it)."""
    return plans.clean_local_authorities(raw(spark, folder, "local_authorities"))


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return plans.stage_projects(raw(spark, folder, "projects_register"))


def _spending(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spending_measures(raw(spark, folder, "infrastructure_spending"))


def _roads(spark: SparkSession, folder: str) -> DataFrame:
    return one_row_per_key(plans.clean_road_conditions(raw(spark, folder, "road_conditions")), "record_id")


def _deprivation(spark: SparkSession, folder: str) -> DataFrame:
    return plans.clean_deprivation_score(raw(spark, folder, "deprivation_score"))


def _projects(spark: SparkSession, folder: str) -> DataFrame:
    register = plans.clean_projects_register(_staged(spark, folder), _councils(spark, folder))
    return one_row_per_key(register, "project_id")


# ---------------------------------------------------------------- council audits

def preview_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten rows of every raw table but the councils, cell by cell."""
    shown = [t for t in TEXT_TABLES if t != "local_authorities"]
    return functools.reduce(DataFrame.unionByName, [profiling.preview_cells(t, raw(spark, folder, t)) for t in shown])


def preview_raw_councils(spark: SparkSession, folder: str) -> DataFrame:
    """First ten raw council rows in a stable order."""
    return profiling.preview_raw_councils(raw(spark, folder, "local_authorities"))


def council_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw council ids on more than one row, with counts."""
    return profiling.council_duplicate_keys(raw(spark, folder, "local_authorities"))


def council_duplicate_rows_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row of a repeated council id, ranked in survivor order."""
    return profiling.council_duplicate_rows_ranked(raw(spark, folder, "local_authorities"))


def council_name_padding_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Council names with surrounding spaces, trimmed, with their lengths."""
    return profiling.council_name_padding_audit(raw(spark, folder, "local_authorities"), side="both")


def spending_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Spend ids on more than one row."""
    return profiling.spending_duplicate_ids(raw(spark, folder, "infrastructure_spending"))


def road_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed road survey ids on more than one row."""
    return profiling.road_duplicate_records(raw(spark, folder, "road_conditions"))


def deprivation_duplicate_councils(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed council ids with several deprivation rows, and how many differ."""
    return profiling.deprivation_duplicate_councils(raw(spark, folder, "deprivation_score"))


def project_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed project ids on several register rows, and how many differ."""
    return profiling.project_duplicate_ids(raw(spark, folder, "projects_register"))


# ---------------------------------------------------------------- value profiles

def region_alias_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every raw region spelling per table, with its canonical region."""
    return profiling.region_alias_report(_tables(spark, folder, profiling.REGION_TABLES))


def date_format_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which accepted date style reads each raw date value, per date column."""
    return profiling.date_format_mix(_tables(spark, folder, profiling.DATE_COLUMNS))


def money_format_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Money cells per column that are NULL, plain, readable after stripping, or unreadable."""
    return profiling.money_format_mix(_tables(spark, folder, profiling.MONEY_COLUMNS))


def status_label_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw project status spelling, its canonical status and row count."""
    return profiling.status_label_report(raw(spark, folder, "projects_register"))


def cast_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw values the cleaning cannot convert to their declared type."""
    return profiling.cast_failure_report(_tables(spark, folder, profiling.CONVERSIONS))


def whitespace_audit_all_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Leading, trailing and other padding counts for every raw text column."""
    return profiling.whitespace_audit_all_columns(_tables(spark, folder, TEXT_TABLES))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULL cells and blank text per column of all seven raw tables."""
    return profiling.null_profile(_tables(spark, folder, profiling.PROFILE_TABLES))


def raw_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Expected against stored columns and types of every raw table."""
    schemas = {t: spark.read.parquet(table_path(folder, t)).schema for t in profiling.PROFILE_TABLES}
    return profiling.raw_schema_check(spark, schemas)


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows per raw table."""
    return profiling.exact_duplicate_rows(_tables(spark, folder, profiling.PROFILE_TABLES))


def flag_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts of every quality flag the cleaning produces."""
    staged = _staged(spark, folder)
    register = plans.clean_projects_register(staged, _councils(spark, folder))
    gap = checks.project_duration_gap(staged)
    return (
        profiling.flag_counts(_deprivation(spark, folder), "deprivation_score",
                              ["imd_score_quality_flag", "imd_rank_quality_flag"])
        .unionByName(profiling.flag_counts(
            plans.clean_road_conditions(raw(spark, folder, "road_conditions")), "road_conditions",
            ["survey_quality_flag"]))
        .unionByName(profiling.flag_counts(
            register, "projects_register", ["council_fk_flag", "status_duration_flag", "pct_complete_flag"]))
        .unionByName(profiling.flag_counts(gap, "projects_register", ["duration_diff_flag"]))
    )


# ---------------------------------------------------------------- project checks

def project_end_before_start(spark: SparkSession, folder: str) -> DataFrame:
    """Staged projects planned to end before they start."""
    return checks.project_end_before_start(_staged(spark, folder))


def project_planning_with_end_date(spark: SparkSession, folder: str) -> DataFrame:
    """Staged projects still in planning that already have an actual end date."""
    return checks.project_planning_with_end_date(_staged(spark, folder))


def project_planning_with_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Staged projects still in planning that already report progress."""
    return checks.project_planning_with_progress(_staged(spark, folder))


def project_pct_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Staged projects whose percent complete is below 0 or above 100."""
    return checks.project_pct_out_of_range(_staged(spark, folder))


def project_completed_missing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Completed projects without an actual end date or a planned duration."""
    return checks.project_completed_missing_fields(_staged(spark, folder))


def project_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every broken business rule per staged project row, all rules in one scan."""
    return checks.project_rule_violations(_staged(spark, folder))


def project_duration_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Planned duration against the month gap of start and planned end, labelled."""
    return checks.project_duration_gap(_staged(spark, folder))


def project_council_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Staged projects whose council is not in the clean register."""
    return checks.project_council_orphans(_staged(spark, folder), _councils(spark, folder))


def project_quality_review(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, projects and share flagged by each of the seven project checks."""
    return checks.project_quality_review(_staged(spark, folder), _councils(spark, folder))


# ---------------------------------------------------------------- cross-table checks

def cross_table_region_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose canonical region disagrees with the council register."""
    return crosscheck.cross_table_region_mismatch(
        _tables(spark, folder, crosscheck.CHILD_TABLES), _councils(spark, folder))


def cross_table_council_names(spark: SparkSession, folder: str) -> DataFrame:
    """Child council names that disagree with the clean register."""
    return crosscheck.cross_table_council_names(
        _tables(spark, folder, crosscheck.CHILD_TABLES), _councils(spark, folder))


def council_fk_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per child table: rows, NULL ids, orphan rows and ids, and the hot id's rows."""
    return crosscheck.council_fk_coverage(
        _tables(spark, folder, crosscheck.CHILD_TABLES), _councils(spark, folder))


def council_region_id_check(spark: SparkSession, folder: str) -> DataFrame:
    """Councils whose region id or region name disagrees with the region list."""
    regions = plans.clean_region(raw(spark, folder, "regions"))
    return crosscheck.council_region_id_check(_councils(spark, folder), regions)


def region_population_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stated region population and council count against the clean register."""
    regions = plans.clean_region(raw(spark, folder, "regions"))
    return crosscheck.region_population_reconciliation(regions, _councils(spark, folder))


def repair_council_links(spark: SparkSession, folder: str) -> DataFrame:
    """Reattach child rows with a missing or unknown council id to the council that their name and region identify.

    Writes each child table with repaired ids as ``clean.<table>_relinked`` and reports the broken links.
    """
    councils = clean_local_authorities(spark, folder)
    children = _tables(spark, folder, crosscheck.CHILD_TABLES)
    cleaned = {
        "infrastructure_spending": plans.clean_infrastructure_spending(children["infrastructure_spending"], councils),
        "road_conditions": plans.clean_road_conditions(children["road_conditions"]),
        "deprivation_score": plans.clean_deprivation_score(children["deprivation_score"]),
        "projects_register": plans.clean_projects_register(plans.stage_projects(children["projects_register"]), councils),
    }
    links = {t: write_table(linkage.broken_links(df, councils), f"{t}_broken_links") for t, df in children.items()}
    for table, df in cleaned.items():
        write_table(linkage.relink(df, links[table]), f"{table}_relinked")
    return linkage.repair_report(links)


def recover_council_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The council register with gaps filled from repeated rows, the region list and the deprivation table."""
    return linkage.recover_council_gaps(
        _councils(spark, folder), raw(spark, folder, "local_authorities"),
        plans.clean_region(raw(spark, folder, "regions")), _deprivation(spark, folder),
    )


# ---------------------------------------------------------------- analysis reports

def regional_inequality_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's inequality in spend per resident, between regions and within them."""
    return inequality.regional_decomposition(
        reports.council_year_spend(_spending(spark, folder), _councils(spark, folder)))


def spend_inequality_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How far deprivation, rurality, population and region explain spend per resident."""
    councils = _councils(spark, folder)
    spend = reports.council_year_spend(_spending(spark, folder), councils)
    return inequality.spend_inequality_drivers(spend, councils, _deprivation(spark, folder))


def region_spend_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """Spending and spend per resident by region and year."""
    regions = plans.clean_region(raw(spark, folder, "regions"))
    return reports.region_spend_per_capita(_spending(spark, folder), regions)


def spend_by_deprivation_band(spark: SparkSession, folder: str) -> DataFrame:
    """Spending and overspend by council deprivation band and year."""
    return reports.spend_by_deprivation_band(_spending(spark, folder), _deprivation(spark, folder))


def budget_variance_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Budget, actual and variance totals by spending category and year."""
    return reports.budget_variance_by_category(_spending(spark, folder))


def council_spend_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each council's actual spend per year with the change on the year before."""
    return reports.council_spend_year_over_year(_spending(spark, folder))


def funding_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's actual spend split by funding source."""
    return reports.funding_source_mix(_spending(spark, folder))


def region_spend_inequality(spark: SparkSession, folder: str) -> DataFrame:
    """Gini coefficient of per-resident spend between councils by region and year."""
    return reports.region_spend_inequality(_spending(spark, folder), _councils(spark, folder))


def road_condition_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Road condition, survey quality and backlog by region and survey year."""
    return reports.road_condition_by_region(_roads(spark, folder))


def road_backlog_by_deprivation_band(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog per km and condition score by council deprivation band."""
    return reports.road_backlog_by_deprivation_band(_roads(spark, folder), _deprivation(spark, folder))


def top_backlog_councils_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """The five councils with the largest road backlog in each region."""
    return reports.top_backlog_councils_per_region(_roads(spark, folder))


def project_delay_by_contractor(spark: SparkSession, folder: str) -> DataFrame:
    """Delay frequency, mean delay and cost overrun per contractor."""
    return reports.project_delay_by_contractor(_projects(spark, folder))


def project_cost_overrun_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Budget against actual cost by project type and start year."""
    return reports.project_cost_overrun_by_type(_projects(spark, folder))


def delay_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Projects and delay by canonical status and stated delay reason."""
    return reports.delay_reason_breakdown(_projects(spark, folder))


def project_completion_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly completed projects finishing on time or late."""
    return reports.project_completion_timeliness(_projects(spark, folder))


def council_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per council across population, deprivation, spend, roads and projects."""
    return reports.council_scorecard(
        _councils(spark, folder), _deprivation(spark, folder), _spending(spark, folder),
        _roads(spark, folder), _projects(spark, folder),
    )


# ---------------------------------------------------------------- statistics

def deprivation_rank_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stated deprivation ranks against ranks recomputed from the scores."""
    return statistics.deprivation_rank_check(_deprivation(spark, folder))


def deprivation_domain_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of deprivation domain scores."""
    return statistics.deprivation_domain_correlation(_deprivation(spark, folder))


def spend_variance_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Returns whose utilisation is a robust outlier within their category."""
    return statistics.spend_variance_outliers(_spending(spark, folder))


def approx_distinct_councils(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct council ids per table."""
    names = ["local_authorities"] + crosscheck.CHILD_TABLES
    return statistics.approx_distinct_councils(_tables(spark, folder, names), names)


def approx_backlog_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch median, 90th and 99th percentile backlog per region."""
    return statistics.approx_backlog_quantiles(_roads(spark, folder))


def approx_top_contractors(spark: SparkSession, folder: str) -> DataFrame:
    """Contractors holding at least one percent of the projects."""
    return statistics.approx_top_contractors(raw(spark, folder, "projects_register"))


def stratified_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible one-percent sample of spending returns per region."""
    return statistics.stratified_audit_sample(raw(spark, folder, "infrastructure_spending"), seed=17)


# ---------------------------------------------------------------- consistency

def spend_identity_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Returns whose recovered measures break the budget identities."""
    return consistency.spend_identity_consistency(_spending(spark, folder))


def imputation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Observed, filled and still-missing counts per spending measure."""
    return consistency.imputation_coverage(raw(spark, folder, "infrastructure_spending"), _councils(spark, folder))


def survey_share_repair_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far bad surveys' shares miss 100 and their rescaled score."""
    return consistency.survey_share_repair_report(_roads(spark, folder))


# ---------------------------------------------------------------- update feed

def project_update_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """How late progress updates arrive, per submission channel."""
    return updates.project_update_lateness(raw(spark, folder, "project_updates"))


def project_update_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between reported project statuses, per project type."""
    return updates.status_transitions(raw(spark, folder, "project_updates"), _staged(spark, folder))


def project_status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Projects by their last reported status at the end of every month."""
    return updates.status_by_month(raw(spark, folder, FEED_TABLE))


def project_update_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting sessions per project from the update feed read as a stream."""
    sink, checkpoint = _stream_paths(spark, "project_update_activity_days", folder)
    stream = feed.read_feed_stream(spark, stream_path(folder, FEED_TABLE))
    month = F.trunc("_day", "month")
    days = feed.run_to_completion(feed.activity_days_stream(stream), ["project_id", "_day"], month, sink, checkpoint)
    return updates.sessions_from_days(days)


def stream_path(folder: str, table: str) -> str:
    """A pattern that a file stream accepts for a table stored as one file or as a folder of files."""
    return f"{folder.rstrip('/')}/{{{table}.parquet}}"


def _source_key(folder: str) -> str:
    """Short stable key of an input folder, so stream progress and sinks of
    different inputs never mix."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def _stream_paths(spark: SparkSession, job: str, folder: str) -> tuple[str, str]:
    key = _source_key(folder)
    return f"{output_root(spark, 'streams')}/{job}/{key}", f"{checkpoint_root(spark)}/{job}/{key}"


def stream_project_updates_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reported state of every project from the update feed stream."""
    sink, checkpoint = _stream_paths(spark, "project_updates_latest", folder)
    stream = feed.read_feed_stream(spark, stream_path(folder, FEED_TABLE))
    return feed.run_to_completion(feed.latest_state_stream(stream), ["project_id"], bucket("project_id"), sink, checkpoint)


def project_update_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and late updates per reporting day from the feed stream."""
    sink, checkpoint = _stream_paths(spark, "project_update_daily_counts", folder)
    stream = feed.read_feed_stream(spark, stream_path(folder, FEED_TABLE))
    days = feed.run_to_completion(feed.project_days_stream(stream), ["day", "project_id"], F.col("day"), sink, checkpoint)
    return feed.daily_counts(days)


def stream_spend_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean newly arriving raw spending files into an append-only table."""
    raw(spark, folder, "infrastructure_spending")  # fails if the files do not have the expected columns
    sink, checkpoint = _stream_paths(spark, "spend_ingest", folder)
    councils = clean_local_authorities(spark, folder)
    stream = ingest.read_spending_stream(spark, stream_path(folder, "infrastructure_spending"))
    ingest.ingest_spending(stream, councils, sink, checkpoint)
    return register_location(spark, "infrastructure_spending_ingested", sink)


def merge_project_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the update feed into the clean project register, field by field.

    The merged register is kept between calls, and a call rewrites only what its updates change.
    """
    register = plans.clean_projects_register(_staged(spark, folder), _councils(spark, folder))
    root = f"{table_location(spark, 'clean', 'merged_projects')}/{_source_key(folder)}"
    publish.merge_updates(register, raw(spark, folder, FEED_TABLE), root)
    return publish.merged_projects(spark, register, root)


# ---------------------------------------------------------------- publishing

def quarantine_invalid_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Publish accepted projects and quarantine invalid ones with a reason."""
    register = plans.clean_projects_register(_staged(spark, folder), clean_local_authorities(spark, folder))
    quarantined = publish.publish_quarantine(register)
    return quarantined.select("project_id", "council_id", "reason")


def build_clean_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all six raw tables in dependency order and report row counts."""
    sources = list(publish.RAW_SOURCE.values())
    stored = {t: spark.read.parquet(table_path(folder, t)).schema for t in sources}
    return publish.build_clean_schema(spark, {t: read_raw_table(spark, folder, t) for t in sources}, stored)


def publish_spending_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Publish clean spending partitioned by spend year and count each partition."""
    spending = clean_infrastructure_spending(spark, folder)
    path = new_location(spark, "clean", "infrastructure_spending_by_year")
    publish.publish_spending_by_year(spending, path)
    return publish.spending_partition_counts(spark, path)


def export_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the six clean tables as CSV, verify the round trip, and make them the current export."""
    build_clean_schema(spark, folder)
    tables = {t: spark.table(f"clean.{t}") for t in publish.CLEAN_TABLE_ORDER}
    export = csv.publish_csv_export(tables, f"{output_root(spark, 'exports')}/{uuid.uuid4().hex}")
    return export.select("table_name", "rows_written", "round_trip_mismatches")


# ---------------------------------------------------------------- entities and models

def council_entity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Council ids linked by shared names within a region, to the transitive closure."""
    return entities.council_entity_clusters(raw(spark, folder, "local_authorities"))


def council_name_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Council names within two edits of each other in the same region."""
    return entities.council_name_near_duplicates(_councils(spark, folder))


def deprivation_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """k-means deprivation profiles of the councils' domain scores."""
    return learn.deprivation_profile_clusters(_deprivation(spark, folder))


def predict_project_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted delay for projects whose register delay is missing."""
    return learn.predict_project_delay(_projects(spark, folder), _deprivation(spark, folder))


def impute_domain_scores_learned(spark: SparkSession, folder: str) -> DataFrame:
    """Learned fills for missing deprivation domain scores."""
    return learn.impute_domain_scores_learned(_deprivation(spark, folder))


# ---------------------------------------------------------------- trends

def council_spend_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of regional spend held by the top tenth of councils."""
    return trends.council_spend_concentration(_spending(spark, folder), _councils(spark, folder))


def deprivation_band_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Councils whose band or score changes between reported years."""
    return trends.deprivation_band_drift(_deprivation(spark, folder))


def road_condition_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change in a council's road condition and backlog per km."""
    return trends.road_condition_trend(_roads(spark, folder))
