"""Batch reports over the project update feed.

The feed holds redelivered exact copies, so every report first keeps one row
per update id.  Sessions are built from per-(project, day) aggregates: the
feed covers a fixed time span, so a project has a bounded number of active
days however many updates it receives, and the session window never holds a
hot project's raw updates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicsift.functions.dates import read_date
from civicsift.functions.numbers import money_read, whole_number
from civicsift.functions.text import status_rule
from civicsift.operators.keys import one_row_per_key

# Hours after reporting beyond which an update counts as late.
LATE_AFTER_HOURS = 48
# Gap between two updates that starts a new reporting session.
SESSION_GAP_DAYS = 30
MICROS_PER_HOUR = 3_600_000_000


def distinct_updates(feed: DataFrame) -> DataFrame:
    """One row per update id (redelivered copies removed), project id trimmed."""
    return one_row_per_key(feed, "update_id").withColumn("project_id", F.trim("project_id"))


def utc_day(c: str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(c)) / 86400).cast("int"))


def lag_hours() -> Column:
    return (F.unix_micros("received_at") - F.unix_micros("reported_at")).cast("double") / MICROS_PER_HOUR


def update_values(prefix: str = "") -> list[Column]:
    """Typed values carried by an update."""
    return [
        status_rule(f"{prefix}status").alias("status"),
        whole_number(f"{prefix}pct_complete").alias("pct_complete"),
        money_read(f"{prefix}actual_cost_GBP").alias("actual_cost_GBP"),
        read_date(f"{prefix}actual_end_date").alias("actual_end_date"),
    ]


def project_update_lateness(feed: DataFrame) -> DataFrame:
    rows = distinct_updates(feed).withColumn("_lag", lag_hours())
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("updates"),
        F.count(F.when(F.col("_lag") > LATE_AFTER_HOURS, 1)).cast("bigint").alias("late_updates"),
        F.avg("_lag").alias("mean_lag_hours"),
        F.max("_lag").alias("max_lag_hours"),
    ).withColumn("late_share", F.col("late_updates") / F.col("updates"))


def activity_days(updates: DataFrame) -> DataFrame:
    """Per (project, UTC day): first and last report time and number of updates."""
    return updates.groupBy("project_id", utc_day("reported_at").alias("_day")).agg(
        F.min("reported_at").alias("_first"), F.max("reported_at").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )


def sessions_from_days(days: DataFrame, gap_days: int = SESSION_GAP_DAYS) -> DataFrame:
    """Sessions from per-(project, day) activity: a gap of more than
    ``gap_days`` days between consecutive updates starts a new session.

    Updates within one day are never more than a day apart, so the gaps that
    matter all lie between consecutive active days.
    """
    w = Window.partitionBy("project_id").orderBy("_first")
    gap = F.unix_micros("_first") - F.unix_micros("_prev_last")
    starts = days.withColumn("_prev_last", F.lag("_last").over(w)).withColumn(
        "_new", F.when(F.col("_prev_last").isNull() | (gap > gap_days * 24 * MICROS_PER_HOUR), 1).otherwise(0)
    ).withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("project_id", "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_n").cast("bigint").alias("updates"),
    ).drop("_session")


def project_update_activity_sessions(feed: DataFrame, gap_days: int = SESSION_GAP_DAYS) -> DataFrame:
    """Reporting sessions per project from the whole feed (batch)."""
    return sessions_from_days(activity_days(distinct_updates(feed)), gap_days)


def latest_update_state(updates: DataFrame) -> DataFrame:
    """Latest state per project from distinct updates: the update with the
    greatest reported_at, ties by greatest update_id, as one max-of-struct
    aggregate (partial before the shuffle)."""
    latest = updates.groupBy("project_id").agg(
        F.max(F.struct("reported_at", "update_id", "received_at", "status", "pct_complete",
                       "actual_cost_GBP", "actual_end_date")).alias("_l"),
        F.count(F.lit(1)).alias("updates"),
    )
    return latest.select(
        "project_id", F.col("_l.update_id").alias("update_id"), F.col("_l.reported_at").alias("reported_at"),
        F.col("_l.received_at").alias("received_at"),
        *update_values("_l."),
        F.col("updates").cast("bigint"),
    )


def daily_counts(updates: DataFrame) -> DataFrame:
    """Per reporting day: on-time updates, late updates, projects with on-time updates."""
    late = lag_hours() > LATE_AFTER_HOURS
    return updates.groupBy(utc_day("reported_at").alias("day")).agg(
        F.count(F.when(~late, 1)).cast("bigint").alias("accepted"),
        F.count(F.when(late, 1)).cast("bigint").alias("late_dropped"),
        F.count_distinct(F.when(~late, F.col("project_id"))).cast("bigint").alias("projects"),
    )


def reported_statuses(feed: DataFrame, name: str) -> DataFrame:
    """The canonical status of every update that gives one, redelivered updates once."""
    return distinct_updates(feed).select(
        "project_id", "reported_at", "update_id", status_rule("status").alias(name)
    ).where(F.col(name).isNotNull())


def status_transitions(feed: DataFrame, projects: DataFrame) -> DataFrame:
    """How often projects of each type move from one reported status to another.

    Updates without a status are skipped, and redelivered ones count once.
    ``projects`` is the staged register, which gives each project's type.
    """
    reported = reported_statuses(feed, "to_status")
    in_order = Window.partitionBy("project_id").orderBy("reported_at", "update_id")
    moves = reported.withColumn("from_status", F.lag("to_status").over(in_order)).where(
        F.col("from_status") != F.col("to_status")
    ).groupBy("project_id", "from_status", "to_status").agg(F.count(F.lit(1)).alias("n"))
    types = projects.groupBy("project_id").agg(F.min(F.lower("project_type")).alias("type"))
    return moves.join(types, "project_id", "left").groupBy("type", "from_status", "to_status").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("projects")
    )


def status_by_month(feed: DataFrame) -> DataFrame:
    """How many projects have each status at the end of every month, and how many of them are new to it.

    A project keeps its last reported status until it reports another one.  Only
    those changes are counted: a project adds one to its new status in the month it
    enters it and takes one from the old.  Running sums over the months then give the
    counts, also for months without updates, and no project is repeated per month.
    """
    month = F.trunc(utc_day("reported_at"), "month")
    at_end = reported_statuses(feed, "status").groupBy("project_id", month.alias("month")).agg(
        F.max_by("status", F.struct("reported_at", "update_id")).alias("status")
    )
    before = F.lag("status").over(Window.partitionBy("project_id").orderBy("month"))
    changes = at_end.withColumn("before", before).where(~F.col("status").eqNullSafe(F.col("before")))
    steps = changes.select("month", F.explode(F.array(
        F.struct("status", F.lit(1).alias("change"), F.lit(1).alias("entered")),
        F.struct(F.col("before").alias("status"), F.lit(-1).alias("change"), F.lit(0).alias("entered")),
    )).alias("step")).select("month", "step.*").where(F.col("status").isNotNull())
    monthly = steps.groupBy("status", "month").agg(F.sum("change").alias("change"), F.sum("entered").alias("entered"))

    in_order = Window.partitionBy("status").orderBy("month")
    last_month = at_end.agg(F.max("month")).scalar()
    held = monthly.select(
        "status", "month", "entered",
        F.sum("change").over(in_order).alias("projects"),
        F.coalesce(F.add_months(F.lead("month").over(in_order), -1), last_month).alias("until"),
    ).where("projects > 0")
    months = held.withColumn("shown", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    return months.select(
        F.col("shown").alias("month"), "status", "projects",
        F.when(F.col("shown") == F.col("month"), F.col("entered")).otherwise(0).cast("long").alias("entered"),
    )
