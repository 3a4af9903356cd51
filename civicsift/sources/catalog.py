"""Writing clean tables into a catalog namespace.

Tables are written as Parquet at an explicit location under the session's
warehouse directory, the shared storage a cluster names in
``spark.sql.warehouse.dir``.  Each write has a folder of its own below the
table's location, so a job stopped part-way can simply be run again: no table
keeps rows of an older or half-finished run.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

# Jobs of one session may publish at the same time; each changes the catalog alone.
_CATALOG_CHANGES = threading.Lock()


def table_location(spark: SparkSession, namespace: str, name: str) -> str:
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/{namespace}.db/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster configures.

    Streaming jobs keep their progress below it, and ``DataFrame.checkpoint``
    writes there.  A local session that names no checkpoint folder gets one below
    the warehouse directory; on a cluster that is an error, since only its owner
    knows which storage all machines share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = None
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is not None and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_location(spark: SparkSession, namespace: str, name: str) -> str:
    """A folder for one new version of a table; no other write uses it."""
    return f"{table_location(spark, namespace, name)}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str, namespace: str = "clean") -> DataFrame:
    """Publish ``df`` as table ``namespace.name`` and return the written version.

    Every write goes to a folder of its own, and the catalog is pointed at it
    once it is complete.  Jobs that still read an older version keep its files,
    and a failed write leaves the last good version in place.  The returned rows
    are those of this write, whatever is published later.  Old versions stay
    until someone deletes their folders.
    """
    location = new_location(df.sparkSession, namespace, name)
    df.write.parquet(location)
    return register_location(df.sparkSession, name, location, namespace)


def output_root(spark: SparkSession, kind: str) -> str:
    """A folder for job outputs of one kind (exports, stream sinks) under the warehouse."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_{kind}"


def register_location(spark: SparkSession, name: str, location: str, namespace: str = "clean") -> DataFrame:
    """Point table ``namespace.name`` at complete Parquet files, and return those files' rows."""
    rows = spark.read.parquet(location)
    qualified = f"{namespace}.{name}"
    with _CATALOG_CHANGES:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        if spark.catalog.tableExists(qualified) and spark.table(qualified).schema == rows.schema:
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            spark.catalog.createTable(qualified, path=location, source="parquet", schema=rows.schema)
        spark.catalog.refreshTable(qualified)
    return rows


def read_written(spark: SparkSession, name: str, namespace: str = "clean") -> DataFrame:
    """Read a table that an earlier step wrote."""
    return spark.table(f"{namespace}.{name}")
