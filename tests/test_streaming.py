"""Streaming jobs: restarts over a feed that arrives in several files neither
lose nor double-count rows, and the final state equals the batch answer."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from civicsift.plans.updates import daily_counts, distinct_updates, latest_update_state
from civicsift.sources.parts import bucket, current_parts
from civicsift.sources.tables import raw_schema, read_raw_table
from civicsift.streaming import feed


def _split_into_files(df, folder: str, parts: int, key: str) -> list[str]:
    """Write ``df`` as ``parts`` Parquet folders by a hash of ``key``."""
    paths = []
    for i in range(parts):
        path = f"{folder}/part_{i}"
        df.filter(F.pmod(F.xxhash64(key), F.lit(parts)) == i).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_latest_state_survives_restarts(spark, sf001):
    updates = read_raw_table(spark, sf001, "project_updates")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging, source = f"{scratch}/staging", f"{scratch}/source"
    parts = _split_into_files(updates, staging, 4, "update_id")

    def latest(stream):
        return feed.run_to_completion(feed.latest_state_stream(stream), ["project_id"], bucket("project_id"),
                                      f"{scratch}/sink", f"{scratch}/checkpoint")

    for step in (parts[:2], parts[2:]):
        for p in step:
            spark.read.parquet(p).write.mode("append").parquet(source)
        stream = feed.read_feed_stream(spark, source, max_files_per_trigger=1)
        latest(stream)
    # A run with no new files must leave the result unchanged.
    stream = feed.read_feed_stream(spark, source)
    assert _rows(latest(stream)) == _rows(latest_update_state(distinct_updates(updates)))


def test_daily_counts_survive_restarts(spark, sf001):
    updates = read_raw_table(spark, sf001, "project_updates")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = _split_into_files(updates, f"{scratch}/staging", 3, "update_id")
    source, sink, checkpoint = f"{scratch}/source", f"{scratch}/sink", f"{scratch}/checkpoint"
    for p in parts:
        spark.read.parquet(p).write.mode("append").parquet(source)
        stream = feed.read_feed_stream(spark, source)
        days = feed.run_to_completion(feed.project_days_stream(stream), ["day", "project_id"], F.col("day"), sink, checkpoint)
    assert _rows(feed.daily_counts(days)) == _rows(daily_counts(distinct_updates(updates)))


def test_activity_days_stream_gives_batch_sessions(spark, sf001):
    from civicsift.plans.updates import project_update_activity_sessions, sessions_from_days

    updates = read_raw_table(spark, sf001, "project_updates")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = _split_into_files(updates, f"{scratch}/staging", 3, "update_id")
    source, sink, checkpoint = f"{scratch}/source", f"{scratch}/sink", f"{scratch}/checkpoint"
    for p in parts:
        spark.read.parquet(p).write.mode("append").parquet(source)
        stream = feed.read_feed_stream(spark, source)
        days = feed.run_to_completion(feed.activity_days_stream(stream), ["project_id", "_day"], F.trunc("_day", "month"), sink, checkpoint)
    got = sessions_from_days(days)
    assert _rows(got) == _rows(project_update_activity_sessions(updates))


def test_sessions_split_after_more_than_thirty_days(spark):
    import datetime as dt

    from civicsift.plans.updates import project_update_activity_sessions

    t0 = dt.datetime(2023, 1, 1, 12, 0, 0)
    # Made-up updates: exactly 30 days stays in the session, 30 days and 1 second does not.
    rows = [(1, " P1", t0), (2, "P1", t0 + dt.timedelta(days=30)), (3, "P1", t0 + dt.timedelta(days=60, seconds=1)),
            (3, "P1", t0 + dt.timedelta(days=60, seconds=1)), (4, "P2", t0)]
    df = spark.createDataFrame(rows, "update_id bigint, project_id string, reported_at timestamp") \
        .withColumn("received_at", F.col("reported_at"))
    got = sorted((r.project_id, r.session_start, r.updates) for r in project_update_activity_sessions(df).collect())
    assert got == [("P1", t0, 2), ("P1", t0 + dt.timedelta(days=60, seconds=1), 1), ("P2", t0, 1)]


def test_closed_days_keep_their_files_until_a_late_update(spark, tmp_path):
    import datetime as dt

    def arrive(*rows):
        # Made-up updates: id, project, day of January on which it was reported, and hours until it arrived.
        found = [(i, p, "Ongoing", None, None, None, "api", None, t := dt.datetime(2024, 1, day), t + dt.timedelta(hours=lag))
                 for i, p, day, lag in rows]
        spark.createDataFrame(found, raw_schema("project_updates")).write.mode("append").parquet(f"{tmp_path}/feed")
        days = feed.run_to_completion(
            feed.project_days_stream(feed.read_feed_stream(spark, f"{tmp_path}/feed")), ["day", "project_id"], F.col("day"),
            f"{tmp_path}/sink", f"{tmp_path}/progress")
        counts = {r.day.day: (r.accepted, r.late_dropped, r.projects) for r in feed.daily_counts(days).collect()}
        return counts, current_parts(spark, f"{tmp_path}/sink")

    _, first = arrive((1, "P1", 1, 1), (2, " P1", 1, 2), (3, "P2", 2, 48))
    counts, second = arrive((4, "P1", 3, 1), (3, "P2", 2, 48))
    assert counts == {1: (2, 0, 1), 2: (1, 0, 1), 3: (1, 0, 1)}
    assert {d: second[d] for d in first} == first
    counts, third = arrive((5, "P3", 1, 500))
    assert counts[1] == (2, 1, 1)
    assert {d for d in third if third[d] != second[d]} == {"2024-01-01"}
