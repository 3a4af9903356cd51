"""Exact search for the largest inner products.

Vectors are cut into blocks in order of descending length.  All queries first
meet the block of the longest vectors, which gives each query a score that its
k best must reach.  A later block is then passed over for a query as soon as the
product of the lengths cannot reach that score (Cauchy-Schwarz), and within a
block most vectors are settled on a few leading coordinates: an orthogonal
rotation, the singular vectors of a sample, moves most of the length there, and
the product of what remains of both vectors bounds the rest of the score.
Only vectors that pass both bounds are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicsift.llm.storage import run_folder, stored

BLOCK_ROWS = 4096
SAMPLE_ROWS = 4096
BLOCK_SCHEMA = "longest double, ids binary, vectors binary, floors binary"
HIT_SCHEMA = "query_id long, vec_id long, score long"


def whole_numbers(embedding: Column, scale: int = 1024) -> Column:
    """Each component x as floor(scale * x)."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def usable(embedding: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return embedding.isNotNull() & ~F.coalesce(F.exists(embedding, bad), F.lit(True))


def rotation_of(vectors: DataFrame, width: int) -> np.ndarray:
    """Singular vectors of at most ``SAMPLE_ROWS`` vectors, strongest first.

    The sample decides only how early a vector is settled, never the result.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toPandas()
    rows = np.zeros((max(len(sample), 1), width))
    for i, v in enumerate(sample["vector"]):
        rows[i, : len(v)] = v
    return np.linalg.svd(rows.T @ rows)[0]


def to_blocks(vectors: DataFrame, width: int, parts: int) -> DataFrame:
    """Pack vectors into rows of at most ``BLOCK_ROWS``, in order of descending length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def block() -> pa.RecordBatch:
            ids, vectors, lengths, floors = zip(*held)
            matrix = np.zeros((len(ids), width), dtype=np.int32)
            for i, v in enumerate(vectors):
                matrix[i, : len(v)] = v
            return pa.RecordBatch.from_pydict({
                "longest": [lengths[0]], "ids": [np.array(ids, dtype=np.int64).tobytes()],
                "vectors": [matrix.tobytes()], "floors": [np.array(floors, dtype=float).tobytes()],
            })

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "vector", "length", "floor"))):
                held.append(row)
                if len(held) == BLOCK_ROWS:
                    yield block()
                    held = []
        if held:
            yield block()

    ordered = vectors.repartitionByRange(parts, F.desc("length")).sortWithinPartitions(F.desc("length"), "vec_id")
    return ordered.select("vec_id", "vector", "length", "floor").mapInArrow(pack, BLOCK_SCHEMA)


def best_of_block(
    query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
    rotation: np.ndarray, k: int, lead: int, step: int = 512,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector id, score) of every vector that may be among a query's ``k`` best.

    ``vectors`` come longest first; ``floors`` holds the score each query must reach.
    """
    turned_q, turned_v = queries @ rotation, vectors @ rotation
    length_q, length_v = np.linalg.norm(turned_q, axis=1), np.linalg.norm(turned_v, axis=1)
    rest_q, rest_v = np.linalg.norm(turned_q[:, lead:], axis=1), np.linalg.norm(turned_v[:, lead:], axis=1)
    floors, found = floors.astype(float).copy(), []
    best = np.full((len(queries), k), -np.inf)
    for a in range(0, len(vectors), step):
        b = a + step
        slack = 1 + 1e-9 * length_q * length_v[a]  # what rounding may have taken off
        alive = np.flatnonzero(length_q * length_v[a] + slack >= floors)
        if not len(alive):
            break
        bound = turned_q[alive, :lead] @ turned_v[a:b, :lead].T + np.outer(rest_q[alive], rest_v[a:b])
        q, v = np.nonzero(bound + slack[alive, None] >= floors[alive, None])
        q, v = alive[q], v + a
        other = query_ids[q] != ids[v]
        q, v = q[other], v[other]
        score = np.concatenate([
            np.einsum("ij,ij->i", queries[q[i : i + 65536]], vectors[v[i : i + 65536]]) for i in range(0, len(q), 65536)
        ] or [np.zeros(0, dtype=np.int64)])
        found.append((q, ids[v], score))
        order = np.lexsort((-score, q))
        rows, first, counts = np.unique(q[order], return_index=True, return_counts=True)
        for row, start, count in zip(rows, first, np.minimum(counts, k)):
            merged = np.append(best[row], score[order[start : start + count]])
            best[row] = np.sort(merged)[::-1][:k]
        floors = np.maximum(floors, best[:, k - 1])
    if not found:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
    q, v, score = (np.concatenate(x) for x in zip(*found))
    keep = score >= floors[q]
    return q[keep], v[keep], score[keep]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, lead: int = 16) -> DataFrame:
    """The ``k`` largest inner products of every query with all other vectors.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers below
    2^31 whose products fit a long; other columns are left out.  ``is_query``
    picks the queries.  Shorter vectors count as padded with zeros.  Of rows
    that share an id the one with the smallest vector counts, and rows without
    an id or a vector take no part.  Equal scores go to the smaller id, a query
    never meets itself, and with fewer than ``k`` candidates all are returned.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    folder = run_folder(vectors.sparkSession, "search")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
    known = known.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    known = stored(known.select("vec_id", "vector", length.alias("length"), F.lit(-float("inf")).alias("floor")), f"{folder}/vectors")
    shape = known.agg(F.max(F.size("vector")).alias("width"), F.count(F.lit(1)).alias("rows")).first()
    width = max(shape["width"] or 1, 1)
    parts = -(-max(shape["rows"], 1) // BLOCK_ROWS)
    rotation = rotation_of(known, width)
    blocks = stored(to_blocks(known, width, parts), f"{folder}/blocks")
    longest = F.struct("longest", "ids")
    top = blocks.agg(F.max(longest)).first()[0]
    is_top = longest == F.struct(
        F.lit(top["longest"] if top else None).cast("double").alias("longest"),
        F.lit(bytes(top["ids"]) if top else None).cast("binary").alias("ids"),
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = lambda data: np.frombuffer(data, np.int32).reshape(-1, width).astype(np.int64)
        for batch in batches:
            for row in batch.itertuples():
                query_ids = np.frombuffer(row.query_ids, np.int64)
                q, v, score = best_of_block(
                    query_ids, whole(row.queries), np.frombuffer(row.query_floors), np.frombuffer(row.ids, np.int64),
                    whole(row.vectors), rotation, k, min(lead, width),
                )
                yield pd.DataFrame({"query_id": query_ids[q], "vec_id": v, "score": score})

    def meet(queries: DataFrame, some: DataFrame) -> DataFrame:
        """Every block of queries meets every block of vectors once: it is
        repeated for each group of blocks, and the group is the join key."""
        asked = to_blocks(queries, width, parts).select(
            F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("floors").alias("query_floors"),
            F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("group"),
        )
        grouped = some.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))
        return grouped.join(asked, "group").drop("group", "longest", "floors").mapInPandas(search, HIT_SCHEMA)

    def best(hits: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    asked = known.where(is_query)
    first = stored(best(meet(asked, blocks.where(is_top))).drop("rank"), f"{folder}/first")
    floors = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n"))
    floors = floors.where(F.col("n") == k).select(F.col("query_id").alias("vec_id"), "least")
    raised = asked.join(floors, "vec_id", "left").withColumn("floor", F.coalesce(F.col("least").cast("double"), F.col("floor")))
    rest = meet(raised.drop("least"), blocks.where(~is_top))
    return best(first.unionByName(rest)).select("query_id", "rank", "vec_id", "score")
