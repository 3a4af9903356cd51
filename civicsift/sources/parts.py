"""Tables made of parts, in which a change rewrites only the parts it touches.

A part is a day, or a hash bucket of ids.  A change writes the parts it touches to
one new folder, and then appends one file to a log that says which folder holds a
part since which version.  So readers see all of a change or nothing and keep the
version they started with, and a run that stops half-way leaves the table as it
was.  The rows of a part that has moved on are skipped in its old folder.  Once the
parts are spread over many folders, the next change brings all of them together.

One job may write a table at a time.  Folders that the log no longer names stay
until someone deletes them.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 64
MOST_FOLDERS = 32
LOG_SCHEMA = "version long, part string, folder string"


def bucket(*keys: Column | str) -> Column:
    """The part of a row in a table whose parts are hash buckets."""
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))


def _log(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def current_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder that holds each part of the table at ``root``; empty if it has never been written."""
    latest = _log(spark, root).groupBy("part").agg(F.max_by("folder", "version").alias("folder"))
    return {r.part: r.folder for r in latest.collect()}


def read_parts(spark: SparkSession, root: str, schema: T.StructType, parts: Sequence[str] | None = None) -> DataFrame:
    """The rows of the table at ``root`` as it is now, or of some of its parts."""
    folders = {p: f for p, f in current_parts(spark, root).items() if parts is None or p in parts}
    if not folders:
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, *(T.StructField(c, T.StringType()) for c in ("_part", "_folder"))])
    rows = spark.read.schema(stored).parquet(*[f"{root}/{f}" for f in sorted(set(folders.values()))])
    current = spark.createDataFrame(sorted(folders.items()), "_part string, _folder string")
    return rows.join(current, ["_part", "_folder"], "left_semi").select(*schema.names)


def upsert_parts(changes: DataFrame, keys: Sequence[str], part: Column, root: str, removed: str | None = None) -> list[str]:
    """Put ``changes`` in the place of the rows that share their ``keys`` in the table at ``root``.

    ``part`` says which part a row belongs to and must follow from its keys.  Rows in
    which the column ``removed`` is true only take the old ones away; that column is
    not stored.  Keys may hold NULLs, and no two changes may share their keys.  Returns the parts that were rewritten;
    their number is that of days or buckets, not of rows.
    """
    spark = changes.sparkSession
    schema = T.StructType([f for f in changes.schema.fields if f.name != removed])
    folder = uuid.uuid4().hex
    part = F.coalesce(part.cast("string"), F.lit("none"))
    gone = F.col(removed) if removed else F.lit(False)
    changes.select(*schema.names, part.alias("_part"), gone.alias("_gone")).write.parquet(f"{root}/changes/{folder}")
    staged = spark.read.parquet(f"{root}/changes/{folder}")
    touched = {r[0] for r in staged.select("_part").distinct().collect()}
    if not touched:
        return []
    held = current_parts(spark, root)
    if len(set(held.values())) >= MOST_FOLDERS:
        touched |= set(held)

    replaced = staged.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    same_keys = functools.reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys])
    kept = read_parts(spark, root, schema, sorted(touched)).join(replaced, same_keys, "left_anti").withColumn("_part", part)
    rows = kept.unionByName(staged.where(~F.col("_gone")).drop("_gone")).withColumn("_folder", F.lit(folder))
    rows.repartition("_part").sortWithinPartitions("_part").write.parquet(f"{root}/{folder}")

    version = (_log(spark, root).agg(F.max("version")).first()[0] or 0) + 1
    entries = spark.createDataFrame([(version, p, folder) for p in sorted(touched)], LOG_SCHEMA)
    entries.coalesce(1).write.mode("append").parquet(f"{root}/log")
    return sorted(touched)
