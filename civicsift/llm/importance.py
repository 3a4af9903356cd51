"""Selecting documents like a set of good ones, by importance resampling.

Two generative models give the probability of a text's hashed n-grams: one of
the target texts, one of all raw text.  A document's importance weight is the
logarithm of their ratio over its worst few words in a row, so a few insults
count however much good prose surrounds them.  Adding Gumbel noise before taking
the largest ``k`` draws ``k`` documents without replacement in proportion to the
weights.

Features are single words, pairs of words and runs of punctuation.  The target
model leans on the raw one where it has seen little, so a rare word counts
neither for nor against a text.

``k`` is the number of documents whose weight lies above the cut that best
separates labelled good documents from labelled bad ones.  The target model
learns from one half of the labels and the cut from the other, as a model
weighs the texts that it has seen too well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsift.llm.storage import byte_slices, run_folder, stored
from civicsift.llm.words import PUNCTUATION, Words, letter_words, mixed, ngram_hashes, split_words

FEATURE_BITS = 20
LEAN = 5.0
# Words, or runs of punctuation, in a row that a document is weighed by.
RUN = 3
# Labelled documents that the target model learns from, at most: the first in order of a hash of their id.
TARGET_SAMPLE = 50_000
# The cut is looked for in this many steps a unit of weight, and so many steps either side of 0.
WEIGHT_STEPS = 16
WEIGHT_RANGE = 500
# Scale of the noise: below 1 it favours large weights more than in proportion.
TEMPERATURE = 0.2


def features(texts: pa.Array) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """For single words, pairs and punctuation: the words, the hashed n-grams, and the word that each starts at."""
    letters, marks = letter_words(texts), split_words(texts, PUNCTUATION)
    for salt, (words, n) in enumerate(((letters, 1), (letters, 2), (marks, 1))):
        hashes, first = ngram_hashes(words, n)
        yield words, (mixed(hashes + np.uint64(salt)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), first


def lowest_run(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The smallest sum of ``RUN`` values in a row within each text, or of all values of a shorter one (none: 0)."""
    total, sizes = np.append(0, np.cumsum(values)), np.diff(bounds)
    start = np.maximum(np.minimum(np.arange(len(values)), np.repeat(bounds[1:], sizes) - RUN), np.repeat(bounds[:-1], sizes))
    sums = total[np.minimum(start + RUN, np.repeat(bounds[1:], sizes))] - total[start]
    lowest = np.zeros(len(sizes))
    if len(values):
        lowest[sizes > 0] = np.minimum.reduceat(sums, bounds[:-1][sizes > 0])
    return lowest


def text_weights(texts: pa.Array, ratios: np.ndarray) -> np.ndarray:
    """The log ratio of each text's worst run of words or of punctuation."""
    (letters, *one), (_, *two), (marks, *three) = features(texts)
    by_word = lambda words, buckets, first: np.bincount(first, ratios[buckets], minlength=len(words.hashes))
    return np.minimum(
        lowest_run(by_word(letters, *one) + by_word(letters, *two), letters.bounds), lowest_run(by_word(marks, *three), marks.bounds)
    )


def log_ratios(docs: DataFrame, target_ids: np.ndarray) -> np.ndarray:
    """Log ratio of target to raw probability of each feature; raw counts cover all documents."""
    targets = docs.sparkSession.sparkContext.broadcast(np.sort(target_ids))
    fields = pa.schema([("feature", pa.int32()), ("raw", pa.int64()), ("target", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(1 << FEATURE_BITS, dtype=np.int64), np.zeros(1 << FEATURE_BITS, dtype=np.int64)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                good = np.isin(part.column("doc_id").fill_null(-1).to_numpy(), targets.value)
                for words, buckets, first in features(part.column("text")):
                    raw += np.bincount(buckets, minlength=len(raw))
                    target += np.bincount(buckets[good[words.owners()[first]]], minlength=len(raw))
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(raw[seen]), pa.array(target[seen])], schema=fields)

    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "feature int, raw long, target long")
    sums = counted.groupBy("feature").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    raw, target = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    place = sums.column("feature").to_numpy()
    raw[place], target[place] = sums.column("raw").to_numpy(), sums.column("target").to_numpy()
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + LEAN) / (expected + LEAN))


def with_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its log importance ``weight``."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    packed = docs.select(F.struct("*").alias("row"), docs["text"].alias("text"), F.lit(0.0).alias("weight"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                weight = text_weights(part.column("text"), shared.value)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(weight)], names=["row", "weight"])

    return packed.mapInArrow(weigh, packed.select("row", "weight").schema)


def gumbel(seed: int, *columns: Column) -> Column:
    """Seeded noise of the standard Gumbel distribution."""
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(unit))


def best_cut(weights: DataFrame, labels: DataFrame) -> float:
    """The weight that separates good from bad labelled documents with the fewest errors."""
    level = F.greatest(F.least(F.floor(F.col("weight") * WEIGHT_STEPS), F.lit(WEIGHT_RANGE)), F.lit(-WEIGHT_RANGE))
    rows = weights.join(labels, "doc_id").groupBy(level.alias("level")).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    ).collect()
    good, bad = np.zeros(2 * WEIGHT_RANGE + 2), np.zeros(2 * WEIGHT_RANGE + 2)
    for r in rows:
        good[r["level"] + WEIGHT_RANGE], bad[r["level"] + WEIGHT_RANGE] = r["good"], r["bad"]
    lost = np.append(0, np.cumsum(good))[:-1]
    let_in = bad.sum() - np.append(0, np.cumsum(bad))[:-1]
    return float(np.argmin(lost + let_in) - WEIGHT_RANGE) / WEIGHT_STEPS


def kth_largest(values: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The ``k``-th largest value, by counting in ever finer bins until few values are left."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while True:
        inside = values.where(F.col(column).between(low, high))
        width = (high - low) / 1000
        if width <= 0 or low + width == low:
            return low
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(999)).alias("bin")
        bins = sorted(inside.groupBy(place).agg(
            F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")
        ).collect(), reverse=True)
        for found in bins:
            if found["n"] >= k:
                break
            k -= found["n"]
        low, high = found["low"], found["high"]
        if found["n"] <= few:
            rest = values.where(F.col(column).between(low, high)).orderBy(F.desc(column)).limit(k)
            return rest.agg(F.min(column)).first()[0]


def resample(docs: DataFrame, labels: DataFrame, seed: int = 23) -> DataFrame:
    """The selected rows of ``docs``, as ``row`` with their ``weight`` and ``key`` (weight plus noise).

    ``docs`` needs ``doc_id`` and ``text``; other columns pass through.  ``labels``
    has ``doc_id`` and the boolean ``good``; null labels are left out.  Null and
    empty texts have weight 0.  Rows that are equal in id and text are selected
    together.  Without labels of both kinds every row is selected, and an empty
    table gives an empty one.
    """
    labels = labels.where(F.col("good").isNotNull() & F.col("doc_id").isNotNull())
    for_cut = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2)) == 0
    sample = labels.where(F.col("good") & ~for_cut).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_SAMPLE)
    ratios = log_ratios(docs, sample.toArrow().column("doc_id").to_numpy())
    noise = gumbel(seed, F.col("row.doc_id"), F.col("row.text"))
    weighed = with_weights(docs, ratios).withColumn("key", F.col("weight") + noise * TEMPERATURE)
    scores = stored(
        weighed.select(F.col("row.doc_id").alias("doc_id"), "weight", "key"), run_folder(docs.sparkSession, "importance")
    )
    judged = labels.where(for_cut)
    kinds = {r["good"] for r in judged.select("good").distinct().collect()}
    cut = best_cut(scores, judged) if len(kinds) == 2 else -float("inf")
    k = scores.where(F.col("weight") >= cut).count()
    if not k:
        return weighed.where(F.lit(False))
    return weighed.where(F.col("key") >= F.lit(kth_largest(scores, "key", k)))


def select_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that resampling selects, with all their columns."""
    return resample(docs, labels).select("row.*")
