"""Near-duplicate documents by weighted shingles.

A document is the weighted set of its five-word shingles: the number of times a
shingle occurs times its inverse document frequency.  Improved consistent
weighted sampling draws ``SAMPLES`` shingles such that two documents draw the
same one with the probability of their weighted Jaccard similarity.  Documents
that agree on all samples of a band are candidates, and the similarity of
candidates is then computed exactly.

Documents with equal weighted sets form one node from the start.  In each band
the nodes are first compared with the one that shares most bands with others.
Bands that still hold several classes are then dealt into cells of bounded size,
and a task compares the classes of its cell with one another.  So no group is
expanded into rows for all of its pairs, and no link between two classes is lost.

Document frequencies are kept per hashed shingle in a table of fixed size.  Rare
shingles share a counter, so only shingles found in more than about one document
in 1,000 lose weight; the table can be sent to every task at any size of the corpus.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.llm.repeats import bit_table, in_table
from civicsift.llm.storage import byte_slices, new_file, open_folder, run_folder, stored
from civicsift.llm.words import letter_words, mixed, ngram_hashes
from civicsift.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 16, 4
SAMPLES = BANDS * BAND_ROWS
FREQUENCY_BITS = 18
CELL_ROWS = 256

# Random variates of the sampling scheme, picked by the hash of a shingle.
_DRAW_BITS = 16
_random = np.random.default_rng(5)
_R = _random.gamma(2, 1, 1 << _DRAW_BITS).astype(np.float32)
_LOG_C = np.log(_random.gamma(2, 1, 1 << _DRAW_BITS)).astype(np.float32)
_BETA = _random.random(1 << _DRAW_BITS).astype(np.float32)
_FACTORS = _random.integers(1 << 62, 1 << 63, SAMPLES, dtype=np.uint64) | np.uint64(1)


def shingle_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different shingles of each text in order of text and hash: (text, hash of 44 bits, count).

    A text of one to four words has one shingle that holds them all.
    """
    words = letter_words(texts)
    hashes, first = ngram_hashes(words, SHINGLE_WORDS)
    owners = words.owners()[first]
    size = np.diff(words.bounds)
    short = np.flatnonzero((size > 0) & (size < SHINGLE_WORDS))
    if len(short):
        whole = [np.bitwise_xor.reduce(words.hashes[a : a + n] * np.arange(1, 2 * n, 2, dtype=np.uint64))
                 for a, n in zip(words.bounds[short], size[short])]
        hashes, owners = np.append(hashes, mixed(np.array(whole, dtype=np.uint64))), np.append(owners, short)
    keys, counts = np.unique((owners.astype(np.uint64) << np.uint64(44)) | (mixed(hashes) >> np.uint64(20)), return_counts=True)
    return (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64((1 << 44) - 1), counts


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every hashed shingle, over all documents."""
    fields = pa.schema([("shingle", pa.int32()), ("documents", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                shingles = shingle_counts(part.column("text"))[1] >> np.uint64(44 - FREQUENCY_BITS)
                found += np.bincount(shingles.astype(np.int64), minlength=len(found))
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(found[seen])], schema=fields)

    counted = docs.select("text").mapInArrow(count, "shingle int, documents long")
    sums = counted.groupBy("shingle").agg(F.sum("documents").alias("documents")).toArrow()
    frequency = np.ones(1 << FREQUENCY_BITS)
    frequency[sums.column("shingle").to_numpy()] = sums.column("documents").to_numpy()
    return np.log1p(docs.count() / frequency).astype(np.float32)


def weigh(shingles: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The weight of each shingle in its text."""
    return counts.astype(np.float32) * idf[(shingles >> np.uint64(44 - FREQUENCY_BITS)).astype(np.int64)]


def weighted_shingles(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, weight) in order of text and shingle."""
    owners, shingles, counts = shingle_counts(texts)
    return owners, shingles, weigh(shingles, counts, idf)


def signatures(owners: np.ndarray, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The consistent weighted samples of each text that has shingles: one row per text."""
    first = np.flatnonzero(np.append(True, owners[1:] != owners[:-1])) if len(owners) else np.zeros(0, dtype=np.int64)
    out = np.zeros((len(first), SAMPLES), dtype=np.uint32)
    if len(first):
        log_weight, spread = np.log(weights).astype(np.float32), mixed(shingles)
        for k, factor in enumerate(_FACTORS):
            draw = ((spread * factor) >> np.uint64(64 - _DRAW_BITS)).astype(np.int64)
            r, beta = _R[draw], _BETA[draw]
            step = np.floor(log_weight / r + beta)
            out[:, k] = np.minimum.reduceat(_LOG_C[draw] - r * (step - beta + 1), first).view(np.uint32)
    return out


def sketch(docs: DataFrame, folder: str, idf: Broadcast) -> DataFrame:
    """Per document: a hash of its text, a hash of its weighted set (null without words), its band hashes,
    and where its shingles lie in the files below ``folder``.

    The shingles are stored here once, while the text is at hand.  So no later step moves
    texts, and rows that ask for a comparison carry places alone.  32 bits of a shingle's
    hash are enough to compare two documents, and also give its frequency.  Repeated
    shingles are stored repeatedly.
    """
    long = pa.int64()
    fields = pa.schema([
        ("doc_id", long), ("text_hash", long), ("node", long), ("bands", pa.list_(long)),
        ("file", pa.string()), ("offset", long), ("size", long),
    ])

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = out = None
        offset = 0
        for batch in batches:
            for part in byte_slices(batch, "text"):
                if out is None:
                    name, out = new_file(folder, "sets", ".bin")
                owners, shingles, counts = shingle_counts(part.column("text"))
                cuts = np.append(0, np.cumsum(counts))[np.searchsorted(owners, np.arange(part.num_rows + 1))]
                out.write(np.repeat((shingles >> np.uint64(12)).astype("<u4"), counts).tobytes())
                weights = weigh(shingles, counts, idf.value)
                rows = np.unique(owners)
                samples = signatures(owners, shingles, weights).astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
                band = np.arange(BANDS, dtype=np.uint64)[None, :] * np.ones((len(rows), 1), dtype=np.uint64)
                for k in range(BAND_ROWS):
                    band = mixed(band * np.uint64(0x9E3779B97F4A7C15) + samples[:, :, k])
                first = np.searchsorted(owners, rows)
                content = np.add.reduceat(mixed(shingles + (weights.view(np.uint32).astype(np.uint64) << np.uint64(44))), first) if len(rows) else shingles
                count = np.zeros(part.num_rows, dtype=np.int64)
                count[rows] = BANDS
                node = np.zeros(part.num_rows, dtype=np.int64)
                node[rows] = content.view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("text_hash"), pa.array(node, mask=count == 0),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)), pa.int32()), pa.array(band.ravel().view(np.int64))),
                    pa.array([name] * part.num_rows, pa.string()), pa.array(offset + 4 * cuts[:-1]), pa.array(4 * np.diff(cuts)),
                ], schema=fields)
                offset += int(4 * cuts[-1])
        if out is not None:
            out.close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(draw, "doc_id long, text_hash long, node long, bands array<long>, file string, offset long, size long")


def maybe_shared(members: DataFrame, shared: DataFrame) -> DataFrame:
    """The rows of ``members`` whose band may be one of ``shared``, and few others.

    Most bands belong to one node alone.  A table of bits of fixed size drops them before
    a join has to shuffle them.
    """
    bits = members.sparkSession.sparkContext.broadcast(bit_table(shared.select(F.col("band").alias("core"))))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_table(bits.value, batch.column("band").to_numpy())))

    return members.select("node", "band").mapInArrow(find, "node long, band long")


class ShingleSets:
    """Reads stored sets inside a task."""

    def __init__(self, folder: str, idf: np.ndarray):
        self.files, self.path = open_folder(folder)
        self.idf = idf
        self.opened: dict[str, pa.NativeFile] = {}

    def read(self, file: str, offset: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The shingles of a set in order, and their weights."""
        if file not in self.opened:
            self.opened[file] = self.files.open_input_file(f"{self.path}/{file}")
        self.opened[file].seek(offset)
        every = np.frombuffer(self.opened[file].read(size), "<u4")
        first = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
        hashes, counts = every[first], np.diff(np.append(first, len(every)))
        return hashes, counts.astype(np.float32) * self.idf[hashes >> np.uint32(32 - FREQUENCY_BITS)]


def similarities(one: tuple[np.ndarray, np.ndarray], many: tuple[np.ndarray, np.ndarray], starts: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of a set with several others, which lie behind one another from ``starts`` on."""
    (held, weights), (others, other_weights) = one, many
    place = np.minimum(np.searchsorted(held, others), len(held) - 1)
    shared = np.add.reduceat(np.where(held[place] == others, np.minimum(weights[place], other_weights), 0), starts, dtype=float)
    return shared / (weights.sum(dtype=float) + np.add.reduceat(other_weights, starts, dtype=float) - shared)


def similar_pairs(pairs: DataFrame, sets: DataFrame, folder: str, idf: Broadcast) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes that are at least ``SIMILARITY`` alike.

    Pairs are dealt out by ``a``, so a node that many others are compared with is no
    burden for one task; within a task it is read once.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored_sets, held, other = ShingleSets(folder, idf.value), None, None
        for batch in batches:
            alike = []
            for row in batch.to_pylist():
                if held != row["b"]:
                    held, other = row["b"], stored_sets.read(*row["place_b"].values())
                alike.append(similarities(stored_sets.read(*row["place_a"].values()), other, np.zeros(1, np.int64))[0] >= SIMILARITY)
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    place = lambda n: sets.select(F.col("node").alias(n), F.struct("file", "offset", "size").alias(f"place_{n}"))
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = pairs.join(place("b"), "b").join(place("a"), "a").repartition(tasks, "a").sortWithinPartitions("b")
    return placed.select("a", "b", "place_a", "place_b").mapInArrow(compare, "a long, b long")


def cells(placed: DataFrame, folder: str) -> DataFrame:
    """Deal the bands that still hold several classes into cells of bounded size.

    ``placed`` has ``band``, ``node`` and ``component``.  Members outside a band's
    largest class (``asks``) are to be compared with all members (``answers``).  Both
    are cut into parts of about ``CELL_ROWS``, and each pair of parts is a cell.
    """
    classes = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    bands = classes.groupBy("band").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"))
    parts = lambda n: F.ceil(n / CELL_ROWS).cast("int")
    mixed_bands = stored(bands.where(F.col("main.n") < F.col("n")).select(
        "band", F.col("main.component").alias("main"), parts(F.col("n") - F.col("main.n")).alias("rows"), parts(F.col("n")).alias("columns")
    ), f"{folder}/mixed-bands")
    members = placed.join(mixed_bands, "band")
    part = lambda count: F.pmod(F.xxhash64("node"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    asking = members.where(F.col("component") != F.col("main")).select(
        "band", "node", "component", part("rows").alias("row"), every("columns").alias("column"), F.lit(True).alias("asks"), F.lit(False).alias("answers")
    )
    answering = members.select(
        "band", "node", "component", every("rows").alias("row"), part("columns").alias("column"), F.lit(False).alias("asks"), F.lit(True).alias("answers")
    )
    both = asking.union(answering).groupBy("band", "row", "column", "node", "component")
    return both.agg(F.bool_or("asks").alias("asks"), F.bool_or("answers").alias("answers"))


def similar_in_cells(dealt: DataFrame, sets: DataFrame, folder: str, idf: Broadcast) -> DataFrame:
    """Pairs of nodes of different classes in one cell that are at least ``SIMILARITY`` alike.

    Only such pairs become rows; the others are compared within the task and forgotten.
    """

    def solve(rows: list[dict], stored_sets: ShingleSets) -> Iterator[tuple[int, int]]:
        answers = [r for r in rows if r["answers"]]
        if not answers:
            return
        packed = [stored_sets.read(r["file"], r["offset"], r["size"]) for r in answers]
        starts = np.append(0, np.cumsum([len(p[0]) for p in packed]))[:-1]
        many = np.concatenate([p[0] for p in packed]), np.concatenate([p[1] for p in packed])
        component = np.array([r["component"] for r in answers])
        for r in rows:
            if r["asks"] and (component != r["component"]).any():
                alike = similarities(stored_sets.read(r["file"], r["offset"], r["size"]), many, starts) >= SIMILARITY
                yield from ((r["node"], answers[i]["node"]) for i in np.flatnonzero(alike & (component != r["component"])))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored_sets = ShingleSets(folder, idf.value)
        rows = (row for batch in batches for start in range(0, batch.num_rows, CELL_ROWS) for row in batch.slice(start, CELL_ROWS).to_pylist())
        for _, cell in itertools.groupby(rows, key=lambda r: (r["band"], r["row"], r["column"])):
            found = list(solve(list(cell), stored_sets))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], names=["a", "b"])

    tasks = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = dealt.join(sets, "node").repartition(tasks, "band", "row", "column").sortWithinPartitions("band", "row", "column")
    return together.mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of every row: ``doc_id``, ``text_hash``, and ``first_id`` and ``first_hash`` of the class's first row.

    Two documents are in one class if a chain of documents at least
    ``SIMILARITY`` alike links them.  Needs ``doc_id`` and ``text``; other
    columns are left out.  Documents without words, null texts among them, are
    classes of their own; rows that share an id are told apart by their text, and an
    empty table gives an empty result.
    """
    folder = run_folder(docs.sparkSession, "near-duplicates")
    idf = docs.sparkSession.sparkContext.broadcast(shingle_weights(docs))
    sketched = stored(sketch(docs, f"{folder}/sets", idf), f"{folder}/sketches")
    groups = sketched.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash", "file", "offset", "size")).alias("first"), F.min("bands").alias("bands")
    )
    nodes = stored(groups, f"{folder}/nodes")
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = stored(members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1), f"{folder}/shared")
    members = maybe_shared(members, shared).join(shared, "band")
    # The text that others were made from shares more bands than its copies do, so it is the best one to compare them with.
    by_node = members.groupBy("node").agg(F.sum("n").alias("company"), F.collect_list("band").alias("bands"))
    members = stored(by_node.select(F.explode("bands").alias("band"), "node", "company"), f"{folder}/ranked")
    heads = stored(members.groupBy("band").agg(F.max(F.struct("company", "node")).alias("head")), f"{folder}/heads")
    members = stored(members.join(heads, "band").select("band", "node", "head"), f"{folder}/headed")
    sets = stored(members.select("node").distinct().join(nodes.select("node", "first.file", "first.offset", "first.size"), "node"), f"{folder}/places")

    # First each node with the best head of its bands, then with its other
    # heads, then whatever shares a band and is still in another class.
    links = None
    labels = members.select("node", F.col("node").alias("component")).distinct()
    for step in ("first-head", "other-heads", "rest"):
        if step == "rest":
            placed = stored(members.join(labels, "node").select("band", "node", "component"), f"{folder}/placed")
            found = similar_in_cells(stored(cells(placed, folder), f"{folder}/cells"), sets, f"{folder}/sets", idf)
        else:
            by_node = members.groupBy(F.col("node").alias("a"))
            pairs = by_node.agg(F.max("head").alias("head")) if step == "first-head" else members.select(F.col("node").alias("a"), "head").distinct()
            label = lambda n: labels.select(F.col("node").alias(n), F.col("component").alias(f"class_{n}"))
            pairs = pairs.select("a", F.col("head.node").alias("b")).join(label("a"), "a").join(label("b"), "b")
            pairs = stored(pairs.where(F.col("class_a") != F.col("class_b")).select("a", "b"), f"{folder}/{step}/pairs")
            found = similar_pairs(pairs, sets, f"{folder}/sets", idf)
        found = stored(found, f"{folder}/{step}/links")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            joined = connected_components(links)
            labels = stored(
                members.select("node").distinct().join(joined, "node", "left").select("node", F.coalesce("component", "node").alias("component")),
                f"{folder}/{step}/labels",
            )

    first = F.struct("first.doc_id", "first.text_hash").alias("first")
    placed = nodes.select("node", first).join(labels, "node", "left").select("node", "first", F.coalesce("component", "node").alias("component"))
    placed = stored(placed, f"{folder}/classes")
    firsts = stored(placed.groupBy("component").agg(F.min("first").alias("first")), f"{folder}/firsts")
    of_node = stored(placed.select("node", "component").join(firsts, "component").select(F.col("node").alias("of"), "first"), f"{folder}/of-node")
    return sketched.join(of_node, F.col("node") == F.col("of"), "left").select(
        "doc_id", "text_hash",
        F.when(F.col("of").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("first_id"),
        F.when(F.col("of").isNull(), F.col("text_hash")).otherwise(F.col("first.text_hash")).alias("first_hash"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The first row of each near-duplicate class, with all its columns.

    The first row is the one with the smallest id; of rows equal in id and text one stays.
    """
    classes = near_duplicate_classes(docs)
    kept = classes.where(F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash")))
    kept = stored(kept.select(F.col("doc_id").alias("id"), "text_hash").distinct(), run_folder(docs.sparkSession, "first-rows"))
    rows = docs.select(F.struct("*").alias("row"), docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(docs["text"]).alias("hash"))
    found = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash")), "left_semi")
    return found.dropDuplicates(["doc_id", "hash"]).select("row.*")
