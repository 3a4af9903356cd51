"""Intermediate tables and binary files of the corpus operators.

Everything an operator writes goes below one new folder per run in the shared
checkpoint folder, so any executor can read what another one wrote and a lost
executor costs only its own tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from civicsift.sources.catalog import checkpoint_root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run, below the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet at ``path`` and read back.

    This cuts the lineage, and tells the planner the exact size of the table,
    so a small one is joined by broadcast and a large one is not.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path behind a folder's URI, for use inside tasks."""
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, stem: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file that no other attempt of the same task can write.

    A task that is run again writes a file of its own; only the files that the
    index of a finished write names are part of the result.
    """
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)
    name = f"{stem}-{uuid.uuid4().hex}{suffix}"
    return name, files.open_output_stream(f"{path}/{name}", compression=None)


def byte_slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each,
    so that memory follows the longest text and not the number of rows.

    After each batch the memory that Arrow keeps for later is given back, as the
    worker processes of an executor live on between tasks.
    """
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, n in enumerate(lengths):
        if held and held + n > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(n)
    if start < batch.num_rows:
        yield batch.slice(start)
    pa.default_memory_pool().release_unused()
