"""Finding benchmark passages in training text, even where words were replaced.

Texts are compared as hashed words.  A fixed mask of span 11 picks some of the
words at each position and ignores the others; the hash of the picked words is
a seed.  Seeds that a document shares with a benchmark item line the two up, and
the overlap is then grown in both directions over matching and replaced words.
Several masks make it likely that one of them misses every replaced word.

The benchmark is taken in blocks of at most ``BLOCK_WORDS`` words, so what a
task holds of it is bounded, and each block is one pass over the documents
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.llm.storage import byte_slices
from civicsift.llm.words import Words, letter_words, mixed

# 1: the word counts, 0: it may be anything.
MASKS = ("11101101", "11011000111", "1010011011")
MIN_WORDS = 13
MIN_MATCH = 0.8
REPLACED_COST = 4  # MIN_MATCH / (1 - MIN_MATCH)
BLOCK_WORDS = 1_000_000
FILTER_BITS = 22

OVERLAP_SCHEMA = "doc_id long, item_id long, first_word long, n_words long, n_equal long"
_OVERLAP_FIELDS = pa.schema([(n.split()[0], pa.int64()) for n in OVERLAP_SCHEMA.split(", ")])


def seeds(words: Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the words that ``mask`` picks at each position, and the positions."""
    count = len(words.hashes) - len(mask) + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    value = np.full(count, len(mask), dtype=np.uint64)
    for k in (k for k, picked in enumerate(mask) if picked == "1"):
        value = (value + words.hashes[k : k + count]) * np.uint64(0x9FB21C651E98DF25)
        value ^= value >> np.uint64(29)
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))[:count]
    place = np.flatnonzero(np.arange(count) + len(mask) <= ends)
    return mixed(value[place]), place


@dataclass
class SeedIndex:
    """The seeds of one block of benchmark items, in order, with a filter in front."""

    item_ids: list
    words: Words
    seeds: np.ndarray
    places: np.ndarray
    seen: np.ndarray

    @classmethod
    def build(cls, item_ids: list, texts: pa.Array) -> SeedIndex:
        words = letter_words(texts)
        found = [seeds(words, mask) for mask in MASKS]
        values, places = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(values)
        seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        seen[values >> np.uint64(64 - FILTER_BITS)] = True
        return cls(item_ids, words, values[order], places[order], seen)

    def hits(self, words: Words) -> np.ndarray:
        """Pairs (shift, item) where a text and an item share a seed; shift is the text's word under the item's first."""
        found = []
        for mask in MASKS:
            values, places = seeds(words, mask)
            near = np.flatnonzero(self.seen[values >> np.uint64(64 - FILTER_BITS)])
            values, places = values[near], places[near]
            low, high = np.searchsorted(self.seeds, values), np.searchsorted(self.seeds, values, side="right")
            count = high - low
            theirs = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            there = self.places[theirs]
            item = np.searchsorted(self.words.bounds, there, side="right") - 1
            ours = np.repeat(places, count)
            text = np.searchsorted(words.bounds, ours, side="right") - 1
            found.append(np.stack([ours - there + self.words.bounds[item], item, text], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def overlaps(self, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, first word in the text, words, equal words) of every overlap that is long enough."""
        for shift, item, text in self.hits(words).tolist():
            a, b = self.words.bounds[item], self.words.bounds[item + 1]
            first, last = max(shift, words.bounds[text]), min(shift + b - a, words.bounds[text + 1])
            equal = words.hashes[first:last] == self.words.hashes[a + first - shift : a + last - shift]
            start, end = best_run(equal)
            same = int(equal[start:end].sum())
            if same >= min(MIN_WORDS, b - a) and same >= MIN_MATCH * (end - start):
                yield text, item, int(first + start - words.bounds[text]), int(end - start), same


def best_run(equal: np.ndarray) -> tuple[int, int]:
    """The stretch with the most equal words of those in which at least ``MIN_MATCH`` are equal.

    With ``REPLACED_COST`` off for each other word, these are the stretches whose sum is not negative.
    For every end, the first start with a sum no larger than the end's takes in the most words.
    """
    total = np.append(0, np.cumsum(np.where(equal, 1, -REPLACED_COST)))
    start = np.searchsorted(-np.minimum.accumulate(total), -total)
    same = np.append(0, np.cumsum(equal))
    end = int((same - same[start]).argmax())
    first = int(start[end])
    return first + int(equal[first:end].argmax()) if end > first else first, end


def seed_blocks(benchmark: DataFrame) -> Iterator[SeedIndex]:
    """The benchmark's seeds, block by block.  Null texts and texts without words are left out."""
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // (4 * BLOCK_WORDS)) or 1
    for block in range(blocks):
        found = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().toArrow()
        yield SeedIndex.build(found.column("item_id").to_pylist(), pa.concat_arrays(found.column("text").chunks) if found.num_rows else pa.array([], pa.string()))


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every overlap of a document with a benchmark item.

    An overlap has at least ``MIN_WORDS`` equal words (all of a shorter item's)
    and at least ``MIN_MATCH`` of its words are equal.  Needs ``doc_id`` and
    ``text`` in ``docs`` and ``item_id`` and ``text`` in ``benchmark``; other
    columns are left out.  Null and empty texts overlap with nothing, and an
    empty table on either side gives an empty result.
    """
    found = None
    for index in seed_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in byte_slices(batch, "text"):
                    ids = part.column("doc_id").to_pylist()
                    rows = [
                        (ids[text], shared.value.item_ids[item], first, size, same)
                        for text, item, first, size, same in shared.value.overlaps(letter_words(part.column("text")))
                    ]
                    columns = zip(*rows) if rows else [[]] * 5
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_OVERLAP_FIELDS)

        some = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, OVERLAP_SCHEMA)
        found = some if found is None else found.unionByName(some)
    return found


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has no overlap with the benchmark, with all their columns."""
    for index in seed_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in byte_slices(batch, "text"):
                    keep = np.ones(part.num_rows, dtype=bool)
                    keep[[x[0] for x in shared.value.overlaps(letter_words(part.column("text")))]] = False
                    yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
