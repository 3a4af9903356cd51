"""Streaming jobs over the project update feed.

The feed is read as a file stream with its declared schema.  Redelivered
copies are removed with a streaming ``dropDuplicates`` on ``update_id``
whose state lives in the checkpoint, so a restarted stream neither loses
nor double-counts an update.  Each micro-batch yields only the results it
changed, and they replace their predecessors in a table of parts; so the
parts it does not touch keep their files, and replaying a batch after a
failure writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicsift.plans.updates import LATE_AFTER_HOURS, activity_days, lag_hours, update_values, utc_day
from civicsift.sources.parts import read_parts, upsert_parts
from civicsift.sources.tables import raw_schema


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The update feed as a stream of Parquet files in ``folder``."""
    reader = spark.readStream.schema(raw_schema("project_updates")).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def run_to_completion(result: DataFrame, keys: Sequence[str], part: Column, sink: str, checkpoint: str) -> DataFrame:
    """Process everything available now, stop, and return all results so far.

    ``sink`` is a table of parts with one row for each of ``keys``; progress stays in ``checkpoint``.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_parts(batch, keys, part, sink)

    query = (
        result.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_parts(result.sparkSession, sink, result.schema)


def latest_state_stream(feed: DataFrame) -> DataFrame:
    """Latest reported state per trimmed project id, as a streaming aggregate."""
    unique = feed.dropDuplicates(["update_id"]).withColumn("project_id", F.trim("project_id"))
    latest = unique.groupBy("project_id").agg(
        F.max(F.struct("reported_at", "update_id", "received_at", "status", "pct_complete",
                       "actual_cost_GBP", "actual_end_date")).alias("_l"),
        F.count(F.lit(1)).alias("updates"),
    )
    return latest.select(
        "project_id", F.col("_l.update_id").alias("update_id"), F.col("_l.reported_at").alias("reported_at"),
        F.col("_l.received_at").alias("received_at"), *update_values("_l."),
        F.col("updates").cast("bigint"),
    )


def project_days_stream(feed: DataFrame) -> DataFrame:
    """Per UTC reporting day and (trimmed) project: on-time and late updates.

    An update is late when it arrives more than the lateness limit after it was
    reported.  One row per project keeps the state of a busy day small.
    """
    late = lag_hours() > LATE_AFTER_HOURS
    return feed.dropDuplicates(["update_id"]).groupBy(
        utc_day("reported_at").alias("day"), F.trim("project_id").alias("project_id")
    ).agg(
        F.count(F.when(~late, 1)).alias("accepted"), F.count(F.when(late, 1)).alias("late_dropped")
    )


def daily_counts(project_days: DataFrame) -> DataFrame:
    """Per day: on-time updates, late updates, and projects with on-time updates."""
    return project_days.groupBy("day").agg(
        F.sum("accepted").alias("accepted"), F.sum("late_dropped").alias("late_dropped"),
        F.count(F.when(F.col("accepted") > 0, F.col("project_id"))).alias("projects"),
    )


def activity_days_stream(feed: DataFrame) -> DataFrame:
    """Per (trimmed project, UTC day) first and last report and update count,
    kept as streaming state.  The feed spans a fixed period, so this state is
    bounded by projects times days however many updates arrive."""
    unique = feed.dropDuplicates(["update_id"]).withColumn("project_id", F.trim("project_id"))
    return activity_days(unique)
