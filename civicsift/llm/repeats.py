"""Removing text that also stands elsewhere, byte for byte.

A byte goes if any string of ``LENGTH`` bytes that covers it also starts at
another place in the corpus.

Every such string holds one anchor: of its runs of ``CORE`` bytes the one with the
smallest hash, the leftmost if equal.  Equal strings have equal anchors at equal
distances, so only stretches around anchors that occur twice can repeat, and
equal anchors line them up.

The stretches are then sorted by columns, from the last to the first: each round
puts one more symbol in front of every stretch.  The symbols in front of the
sorted suffixes are the collection's Burrows-Wheeler transform; sorting by them,
keeping ties in order, gives the next order, and the common prefixes of
neighbours follow from those of the round before.  A string repeats if its
common prefix with a neighbour reaches ``LENGTH``.  As the stretches are lined up,
suffixes of other columns need not be kept.

Where all stretches around an anchor are equal by hash, every string in them
repeats.  Only the text of the others is sent and sorted, and equal stretches are
sorted once.  An anchor that occurs more than ``GROUP_ROWS`` times has its
stretches sorted in several parts, and their strings are compared across parts by
hash.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.llm.storage import byte_slices, run_folder, stored
from civicsift.llm.words import _BASE, _INVERSE, mixed, text_bytes

LENGTH = 200
CORE = 100
GROUP_ROWS = 4096
FILTER_BITS = 27
SPLIT_BITS = 20
SLICE_BYTES = 2 << 20
_RAW_VALUES = np.random.default_rng(77).integers(1, 1 << 63, 256, dtype=np.uint64)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the hash's base and of its inverse."""
    both = tuple(np.full(size, x, dtype=np.uint64) for x in (_BASE, _INVERSE))
    for x in both:
        x[:1] = 1
        np.cumprod(x, out=x)
    return both


@functools.cache
def slice_powers() -> tuple[np.ndarray, np.ndarray]:
    """The powers that a slice of texts needs, worked out once in each process."""
    return powers(SLICE_BYTES)


class Stretches:
    """The anchors of a batch of texts, with the range of strings that each stands for."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_bytes(texts)
        size = len(self.data)
        if size < LENGTH:
            self.first = self.last = self.anchor = self.core = self.owner = np.zeros(0, dtype=np.int64)
            return
        power, self.unit = (x[:size] for x in (slice_powers() if size <= SLICE_BYTES else powers(size)))
        self.total = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_RAW_VALUES[self.data] * power, out=self.total[1:])
        count = size - CORE + 1
        cores = mixed((self.total[CORE:] - self.total[:count]) * self.unit[:count])
        low = np.uint64((1 << size.bit_length()) - 1)
        least, width, window = (cores & ~low) | np.arange(count, dtype=np.uint64), 1, LENGTH - CORE + 1
        while 2 * width <= window:
            least, width = np.minimum(least[: len(least) - width], least[width:]), 2 * width
        rest = window - width
        least = np.minimum(least[: len(least) - rest], least[rest:])
        # A stretch begins where the anchor changes and where a text does, and ends before the next one or with its text.
        texts_from = self.offsets[:-1][np.diff(self.offsets) >= LENGTH]
        first = np.union1d(np.flatnonzero(least[1:] != least[:-1]) + 1, texts_from)
        owner = np.searchsorted(self.offsets, first, side="right") - 1
        last = np.minimum(np.append(first[1:], len(least)) - 1, self.offsets[owner + 1] - LENGTH)
        whole = first <= last
        self.first, self.last, self.owner = first[whole], last[whole], owner[whole]
        self.anchor = (least[self.first] & low).astype(np.int64)
        self.core = cores[self.anchor].view(np.int64)

    def hash(self, start: np.ndarray, length) -> np.ndarray:
        return mixed((self.total[start + length] - self.total[start]) * self.unit[start])

    def keep(self, chosen: np.ndarray) -> None:
        for name in ("first", "last", "anchor", "owner", "core"):
            setattr(self, name, getattr(self, name)[chosen])

    def key(self) -> np.ndarray:
        """A hash of each stretch's text and of where its anchor lies in it."""
        length = self.last - self.first + LENGTH
        return mixed(self.hash(self.first, length) + ((self.anchor - self.first) * 1024 + length).astype(np.uint64)).view(np.int64)


def bit_table(cores: DataFrame) -> np.ndarray:
    """A bit for the hash of every anchor in ``cores``; its size is fixed."""
    place = F.shiftrightunsigned("core", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(core, {64 - FILTER_BITS}) & 63 as int))")
    words = cores.groupBy(F.shiftright(place, 6).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bits.view(np.uint64)


def in_table(bits: np.ndarray, core: np.ndarray) -> np.ndarray:
    place = core.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def repeated_anchors(texts: DataFrame) -> DataFrame:
    """The hash of every anchor that occurs twice."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", SLICE_BYTES):
                core, n = np.unique(Stretches(part.column("text")).core, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(core, pa.int64()), pa.array(n, pa.int64())], names=["core", "n"])

    counted = texts.select("text").mapInArrow(find, "core long, n long").groupBy("core").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") > 1)


def repeated_places(docs: DataFrame, repeated: Broadcast) -> DataFrame:
    """Where the stretches lie whose anchors may occur twice: their first string, and how many follow it."""
    names = ["core", "key", "doc_id", "text_hash", "first", "more"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", SLICE_BYTES):
                s = Stretches(part.column("text"))
                s.keep(in_table(repeated.value, s.core))
                if len(s.core):
                    owner = pa.array(s.owner)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(s.core), pa.array(s.key()), part.column("doc_id").take(owner), part.column("text_hash").take(owner),
                        pa.array((s.first - s.offsets[s.owner]).astype(np.int32)), pa.array((s.last - s.first).astype(np.int32)),
                    ], names=names)

    return docs.mapInArrow(find, "core long, key long, doc_id long, text_hash long, first int, more int")


def different_stretches(docs: DataFrame, varied: Broadcast, parts: Broadcast) -> DataFrame:
    """The text of the stretches around anchors that have different ones.

    A task sends each text once.  If it meets the stretch again it says so in one
    more row without text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = repeated = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for part in byte_slices(batch, "text", SLICE_BYTES):
                s = Stretches(part.column("text"))
                s.keep(in_table(varied.value, s.core))
                if not len(s.core):
                    continue
                key, one, n = np.unique(s.key(), return_index=True, return_counts=True)
                new, again = ~np.isin(key, sent), n > 1
                again |= ~new
                told = new | (again & ~np.isin(key, repeated))
                sent, repeated = np.union1d(sent, key), np.union1d(repeated, key[again])
                key, one, new, again = key[told], one[told], new[told], again[told]
                raw = s.data.tobytes()
                text = [raw[a : b + LENGTH] if fresh else None for a, b, fresh in zip(s.first[one], s.last[one], new)]
                core = s.core[one]
                split = parts.value[(core.view(np.uint64) >> np.uint64(64 - SPLIT_BITS)).astype(np.int64)]
                columns = core, key, split, key % split, (s.anchor - s.first)[one].astype(np.int32), again
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns), pa.array(text, pa.binary())], names=["core", "key", "parts", "part", "lead", "again", "text"]
                )

    return docs.select("text").mapInArrow(find, "core long, key long, parts long, part long, lead int, again boolean, text binary")


def repeated_starts(texts: list[bytes], leads: np.ndarray) -> np.ndarray:
    """For stretches lined up at their anchors: which strings of ``LENGTH`` bytes also start in another stretch.

    Returns a row per stretch; column ``d`` is the string that starts ``d`` bytes before the anchor.
    """
    before = LENGTH - CORE
    columns = np.zeros((before + LENGTH, len(texts)), dtype=np.uint8)
    for i, (text, lead) in enumerate(zip(texts, leads)):
        columns[before - lead : before - lead + len(text), i] = np.frombuffer(text, dtype=np.uint8)
    order, common = np.arange(len(texts)), np.zeros(len(texts) + 1, dtype=np.int16)
    found = np.zeros((len(texts), before + 1), dtype=bool)
    for column in range(before + LENGTH - 1, -1, -1):
        transform = columns[column][order]  # the symbol in front of each sorted suffix
        step = np.argsort(transform, kind="stable")
        pairs = np.stack([step[:-1] + 1, step[1:] + 1], axis=1).ravel()
        shared = np.minimum.reduceat(common, pairs)[::2] + 1 if len(step) > 1 else common[:0]
        same = transform[step[1:]] == transform[step[:-1]]
        order = order[step]
        common = np.concatenate([[0], np.where(same, np.minimum(shared, LENGTH), 0), [0]]).astype(np.int16)
        if column <= before:
            found[order, before - column] = np.maximum(common[:-1], common[1:]) >= LENGTH
    return found


def sort_stretches(groups: DataFrame) -> DataFrame:
    """The repeated strings of each stretch, as runs of starts; in split groups also hashes of their strings.

    A string already found to repeat is named once, for the group's other parts to find.
    """

    def solve(rows: list[dict]) -> pa.RecordBatch:
        leads = np.array([r["lead"] for r in rows])
        found = repeated_starts([r["text"] for r in rows], leads)
        out = {"core": [], "key": [], "runs": [], "open": []}
        told: set[int] = set()
        for row, lead, repeated in zip(rows, leads, found):
            starts = len(row["text"]) - LENGTH + 1
            flags = np.ones(starts, dtype=bool) if row["again"] else repeated[lead - np.arange(starts)]
            edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
            holes = []
            for start in range(starts) if row["parts"] > 1 else ():
                digest = int.from_bytes(hashlib.blake2b(row["text"][start : start + LENGTH], digest_size=8).digest(), "little", signed=True)
                if not flags[start] or digest not in told:
                    holes.append({"start": start, "digest": digest})
                told.add(digest)
            out["core"].append(row["core"])
            out["key"].append(row["key"])
            out["runs"].append([{"a": int(a), "b": int(b) - 1} for a, b in edges.reshape(-1, 2)])
            out["open"].append(holes)
        run, hole = pa.struct([("a", pa.int32()), ("b", pa.int32())]), pa.struct([("start", pa.int32()), ("digest", pa.int64())])
        kinds = {"core": pa.int64(), "key": pa.int64(), "runs": pa.list_(run), "open": pa.list_(hole)}
        return pa.RecordBatch.from_arrays([pa.array(out[k], t) for k, t in kinds.items()], names=list(kinds))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """One row for each stretch, which several tasks may have sent."""
        held = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if held and (row["core"], row["key"]) == (held["core"], held["key"]):
                held |= {"text": held["text"] or row["text"], "again": True}
            else:
                if held:
                    yield held
                held = row
        if held:
            yield held

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for row in merged(batches):
            if len(held) >= GROUP_ROWS and (row["core"], row["part"]) != (held[-1]["core"], held[-1]["part"]):
                yield solve(held)
                held = []
            held.append(row)
        if held:
            yield solve(held)

    tasks = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = groups.repartition(tasks, "core", "part").sortWithinPartitions("core", "part", "key")
    return together.mapInArrow(sort, "core long, key long, runs array<struct<a int, b int>>, open array<struct<start int, digest long>>")


def parts_of_anchors(anchors: DataFrame) -> np.ndarray:
    """Into how many parts the stretches of an anchor are split, by the first bits of its hash.

    Anchors that share an entry are split alike, which changes no result.
    """
    slot = F.shiftrightunsigned("core", 64 - SPLIT_BITS).cast("int")
    split = anchors.where(F.col("n") > GROUP_ROWS).groupBy(slot.alias("slot")).agg(F.max("n").alias("n")).toArrow()
    parts = np.ones(1 << SPLIT_BITS, dtype=np.int64)
    parts[split.column("slot").to_numpy()] = -(-split.column("n").to_numpy() // GROUP_ROWS)
    return parts


def repeated_spans(docs: DataFrame, folder: str) -> DataFrame:
    """Runs of repeated strings per row of ``docs`` (``doc_id``, ``text_hash``, ``text``): first and last start."""
    send = docs.sparkSession.sparkContext.broadcast
    places = stored(repeated_places(docs, send(bit_table(repeated_anchors(docs)))), f"{folder}/places")
    anchors = places.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("key"), F.max("key").alias("other"))
    anchors = stored(anchors.where(F.col("n") > 1), f"{folder}/anchors")
    varied = anchors.where(F.col("key") != F.col("other"))
    texts = different_stretches(docs, send(bit_table(varied)), send(parts_of_anchors(varied)))
    solved = stored(sort_stretches(texts), f"{folder}/sorted")
    single = solved.select("core", "key", F.explode("open").alias("o")).select("core", "key", "o.*")
    across = single.join(stored(
        single.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("digest"), f"{folder}/across"
    ), "digest").select("core", "key", F.col("start").alias("a"), F.col("start").alias("b"))
    # All stretches of the other anchors are equal, so each of their strings repeats.
    equal = anchors.where(F.col("key") == F.col("other")).select("core", "key", F.lit(0).alias("a"), F.lit(LENGTH).alias("b"))
    runs = solved.select("core", "key", F.inline("runs")).union(across).union(equal)
    return places.join(stored(runs, f"{folder}/runs"), ["core", "key"]).select(
        "doc_id", "text_hash", (F.col("first") + F.col("a")).alias("a"), (F.col("first") + F.least("b", "more")).alias("b")
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without its repeated bytes: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (binary).

    Needs ``doc_id`` and ``text``; other columns are left out.  Null texts count
    as empty, texts shorter than ``LENGTH`` bytes are kept whole, of repeated rows
    none is kept, and an empty table gives an empty result.
    """
    folder = run_folder(docs.sparkSession, "repeats")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text")
    )
    spans = repeated_spans(rows, folder).groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set(F.struct("a", "b"))).alias("spans"))
    spans = stored(spans.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "spans"), f"{folder}/spans")
    found = rows.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                out = []
                for doc_id, text, spans in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                    data = np.frombuffer(text.encode(), dtype=np.uint8)
                    change = np.zeros(len(data) + 1, dtype=np.int64)
                    for span in spans or ():
                        change[span["a"]] += 1
                        change[span["b"] + LENGTH] -= 1
                    gone = np.cumsum(change[:-1]) > 0
                    runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
                    out.append((doc_id, len(data), int(gone.sum()), runs, data[~gone].tobytes()))
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
                )

    return found.select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
