"""A model of three-word runs in a compact trie, and scoring texts with it.

The first level of the trie holds every word of the training texts with its
count, the second the words that follow it, the third the words that follow such
a pair; runs seen once are kept like all others.  The trie is cut into shards by the leading
bits of the first word's hash.  Each is built by one task and written to a file
that scoring tasks map into memory.

* The pointers from an entry to its followers never fall, so they are stored by
  Elias and Fano: the low bits of each pointer as they are, the high bits as the
  places of ones in a bit string.
* Followers are 32-bit hashes in order within their context's range, and a query
  searches that range alone for its successor.
* Probabilities take one byte each, in equal steps of their logarithm.

Words that make up a large part of all tokens (``common_words``) would fill one
shard, so their pairs are dealt to the shards by the hash of both words.

Smoothing: the counts are discounted by the numbers of runs seen once, twice and
so on in the shard, and what the followers of a context leave over is shared out
by the context that is one word shorter, down to the frequencies of single words
(plus a half each, with room for an unknown word).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsift.llm.storage import byte_slices, new_file, open_folder, run_folder, stored
from civicsift.llm.words import SPACED, mixed, split_words

END = np.uint64(0x5851F42D4C957F2D)
SHARD_TOKENS = 1 << 20  # training tokens to a shard, about
COMMON_TOKENS = 1 << 18  # a word that occurs more often is spread over all shards
COMMON_WORDS = 1 << 16  # but no more words than this are
RUN_TOKENS = 1 << 20  # tokens counted at a time, so that the places of three words fit into 63 bits
SCORED_BYTES = 2 << 20  # of text scored at a time
HASHED_BYTES = 1 << 19  # of text hashed at a time, which takes some 50 times as much memory
CODE_STEP = 0.05  # of log10 probability: 255 steps reach down to 10^-12.7


def held_out(doc_id: Column, folds: int = 5, fold: int = 1) -> Column:
    """Whether a document is kept from training, by the checksum of its id; a null id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text and an end token, and where each text starts."""
    hashes, sizes = [np.zeros(0, dtype=np.uint64)], [np.zeros(1, dtype=np.int64)]
    for part in byte_slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text", HASHED_BYTES):
        words = split_words(part.column("text"), SPACED)
        hashes.append(np.insert(words.hashes, words.bounds[1:], END))
        sizes.append(np.diff(words.bounds) + 1)
    return np.concatenate(hashes), np.cumsum(np.concatenate(sizes))


def count_words(texts: DataFrame) -> DataFrame:
    """How often each ``word`` (as a hash) occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                found, counts = np.unique(token_hashes(part.column("text"))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def low_half(hashes: np.ndarray) -> np.ndarray:
    """The bits of a hash that tell followers apart; the leading ones choose the shard."""
    return hashes.astype(np.uint32)


@dataclass
class CommonWords:
    """The words whose followers are spread over all shards, in order, with their counts,
    and what their followers leave over.  The end token is always among them."""

    words: np.ndarray
    counts: np.ndarray
    left: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word, and whether it is a common one."""
        place = np.minimum(np.searchsorted(self.words, hashes), max(len(self.words) - 1, 0))
        return place, self.words[place] == hashes if len(self.words) else np.zeros(len(hashes), dtype=bool)


def common_words(words: DataFrame, tokens: int) -> CommonWords:
    """At most ``COMMON_WORDS`` words and the end token, whatever the size of the table."""
    least = max(COMMON_TOKENS, tokens // COMMON_WORDS)
    found = words.where((F.col("n") > least) | (F.col("word") == int(END.view(np.int64)))).toArrow()
    hashes = found.column("word").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return CommonWords(hashes[order], found.column("n").to_numpy()[order], np.ones(len(order)))


def home_hashes(first: np.ndarray, second: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """The hash whose leading bits name the shard of a pair: that of the first word, or of both if the first is a common one."""
    return np.where(spread, mixed(first * np.uint64(3) + second), first)


_COUNTED = {"first": "<u8", "pairs": "<u4", "second": "<u4", "runs": "<u4", "third": "<u4", "n": "<u4"}


def counted_runs(hashes: np.ndarray, common: CommonWords, bits: int) -> Iterator[pa.RecordBatch]:
    """Count the runs of three words, with a row for each shard.

    A row lists every first word once with the number of its pairs, every pair's second
    word with the number of its runs, and every run's third word with its count.  A pair
    that ends its text has one run, with no meaning in its third word.
    """
    for start in range(0, len(hashes), RUN_TOKENS):
        part = hashes[start : start + RUN_TOKENS + 2]
        distinct, place = np.unique(part, return_inverse=True)
        lead = np.flatnonzero(part[:RUN_TOKENS] != END)
        if not len(lead):
            continue
        third = np.where(part[lead + 1] == END, 0, np.append(place, 0)[lead + 2])
        key, n = np.unique((place[lead] << 42) | (place[lead + 1] << 21) | third, return_counts=True)
        first, second, third = key >> 42, (key >> 21) & 0x1FFFFF, key & 0x1FFFFF
        home = home_hashes(distinct[first], distinct[second], common.find(distinct)[1][first]) >> np.uint64(64 - bits)
        order = np.argsort(home, kind="stable")
        home, first, second, third, n = home[order], first[order], second[order], third[order], n[order]
        differs = lambda x: np.append(True, x[1:] != x[:-1])
        new_shard = differs(home)
        new_first = new_shard | differs(first)
        new_pair = new_first | differs(second)
        pair = np.cumsum(new_pair) - 1
        values = {
            "first": (distinct[first[new_first]], new_first), "pairs": (np.diff(np.append(pair[new_first], pair[-1] + 1)), new_first),
            "second": (low_half(distinct[second[new_pair]]), new_pair),
            "runs": (np.diff(np.append(np.flatnonzero(new_pair), len(n))), new_pair),
            "third": (low_half(distinct[third]), np.ones(len(n), dtype=bool)), "n": (n, np.ones(len(n), dtype=bool)),
        }
        columns = [pa.array(home[new_shard], pa.int32())]
        for name, kind in _COUNTED.items():
            held, flags = values[name]
            ends = np.append((np.cumsum(flags) - 1)[new_shard], len(held)) * np.dtype(kind).itemsize
            buffers = [None, pa.py_buffer(ends.astype("<i4").tobytes()), pa.py_buffer(held.astype(kind).tobytes())]
            columns.append(pa.Array.from_buffers(pa.binary(), len(ends) - 1, buffers))
        yield pa.RecordBatch.from_arrays(columns, names=["shard", *_COUNTED])


def count_runs(texts: DataFrame, common: CommonWords, bits: int) -> DataFrame:
    """The rows of ``counted_runs`` for all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                yield from counted_runs(token_hashes(part.column("text"))[0], common, bits)

    return texts.select("text").mapInArrow(count, "shard int, " + ", ".join(f"{c} binary" for c in _COUNTED))


def discounts(seen: list[int]) -> list[float]:
    """What to take off counts of 1, 2 and 3 or more, from the numbers of runs seen once to four times."""
    once = seen[0] / max(seen[0] + 2 * seen[1], 1)
    return [min(max(r - (r + 1) * once * seen[r] / max(seen[r - 1], 1), 0.0), r - 0.05) for r in (1, 2, 3)]


def smoothed(counts: np.ndarray, context: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The coded probability of each follower in its context, and the sum of those of each context."""
    off = np.array([0.0, *discounts([int(np.count_nonzero(counts == k)) for k in (1, 2, 3, 4)])])
    share = (counts - off[np.minimum(counts, 3)]) / totals[context]
    codes = np.clip(np.ceil(-np.log10(share) / CODE_STEP), 0, 255).astype(np.uint8)
    return codes, np.bincount(context, decoded(codes), minlength=len(totals))


def decoded(codes: np.ndarray) -> np.ndarray:
    return 10 ** (-CODE_STEP * codes.astype(float))


class Pointers:
    """Numbers that never fall, stored by Elias and Fano, with access to any of them."""

    def __init__(self, low: np.ndarray, bits: np.ndarray, ones: np.ndarray, shift: int):
        self.low, self.bits, self.ones, self.shift = low, bits, ones, shift

    @classmethod
    def pack(cls, values: np.ndarray) -> Pointers:
        shift = 8 if len(values) and values[-1] // len(values) >= 16 else 0
        high = (values >> shift) + np.arange(len(values))
        flags = np.zeros((int(high[-1]) // 64 + 1) * 64 if len(high) else 64, dtype=np.uint8)
        flags[high] = 1
        bits = np.packbits(flags, bitorder="little").view("<u8")
        ones = np.append(0, np.cumsum(np.bitwise_count(bits), dtype=np.int64))[:-1].astype("<u4")
        return cls((values & 0xFF).astype(np.uint8) if shift else np.zeros(0, np.uint8), bits, ones, shift)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """The values at ``index``: finds the one of that number, first its 64-bit word, then its place within."""
        word = np.searchsorted(self.ones, index, side="right") - 1
        rank, held = index - self.ones[word], self.bits[word]
        place = np.zeros(len(index), dtype=np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            part = (held >> place.astype(np.uint64)) & np.uint64((1 << width) - 1)
            count = np.bitwise_count(part).astype(np.int64)
            past = rank >= count
            rank = rank - count * past
            place += width * past
        value = word * 64 + place - index
        return (value << 8) | self.low[index] if self.shift else value


_POINTERS = {"low": "u1", "bits": "<u8", "ones": "<u4", "shift": "<i8"}
_ARRAYS = {
    "words": "<u8", "counts": "<u8", "left": "<f4", **{f"pair_{k}": v for k, v in _POINTERS.items()},
    "seconds": "<u4", "pair_codes": "u1", "pair_left": "u1", **{f"run_{k}": v for k, v in _POINTERS.items()},
    "thirds": "<u4", "run_codes": "u1",
}


class Shard:
    """All levels for the words of one range of hashes."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.pairs, self.runs = (
            Pointers(arrays[f"{x}_low"], arrays[f"{x}_bits"], arrays[f"{x}_ones"], int(arrays[f"{x}_shift"][0])) for x in ("pair", "run")
        )

    @classmethod
    def build(cls, counted: dict[str, np.ndarray], common: CommonWords) -> tuple[Shard, np.ndarray]:
        """The shard of the rows that ``counted_runs`` gives for it, and the sum of the
        probabilities that it holds for each word's followers."""
        half = np.uint64(32)
        words, place = np.unique(counted["first"], return_inverse=True)
        pairs, place = np.unique((np.repeat(place, counted["pairs"]).astype(np.uint64) << half) | counted["second"], return_inverse=True)
        place = np.repeat(place, counted["runs"])
        pair_counts = np.bincount(place, counted["n"]).astype(np.int64)
        goes_on = low_half(pairs)[place] != low_half(END)
        runs, run = np.unique((place[goes_on].astype(np.uint64) << half) | counted["third"][goes_on], return_inverse=True)
        run_counts = np.bincount(run, counted["n"][goes_on], minlength=len(runs)).astype(np.int64)
        lead, before = (pairs >> half).astype(np.int64), (runs >> half).astype(np.int64)
        at, spread = common.find(words)
        totals = np.where(spread, common.counts[at] if len(common.counts) else 0, np.bincount(lead, pair_counts)).astype(np.int64)
        pair_codes, held = smoothed(pair_counts, lead, totals)
        run_codes, pair_held = smoothed(run_counts, before, pair_counts)
        pointers = {
            f"{name}_{k}": getattr(packed, k) if k != "shift" else np.array([packed.shift])
            for name, owner, n in (("pair", lead, len(words)), ("run", before, len(pairs)))
            for packed in [Pointers.pack(np.searchsorted(owner, np.arange(n + 1)))]
            for k in _POINTERS
        }
        return cls({
            "words": words, "counts": totals, "left": 1 - held, "seconds": low_half(pairs), "pair_codes": pair_codes,
            "pair_left": np.clip(np.rint(255 * (1 - pair_held)), 1, 255), "thirds": low_half(runs), "run_codes": run_codes, **pointers,
        }), held

    def write(self, folder: str, number: int) -> str:
        name, out = new_file(folder, f"shard-{number:04d}", ".arrow")
        row = pa.RecordBatch.from_pydict({k: [np.ascontiguousarray(self.arrays[k], kind).tobytes()] for k, kind in _ARRAYS.items()})
        with out, pa.ipc.new_file(out, row.schema) as writer:
            writer.write(row)
        return name

    @classmethod
    def read(cls, folder: str, name: str) -> Shard:
        files, path = open_folder(folder)
        local = isinstance(files, pa.fs.LocalFileSystem)
        source = pa.memory_map(f"{path}/{name}") if local else files.open_input_file(f"{path}/{name}")
        row = pa.ipc.open_file(source).get_batch(0)
        return cls({k: np.frombuffer(row.column(k)[0].as_buffer(), kind) for k, kind in _ARRAYS.items()})

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word, and whether it is here."""
        held = self.arrays["words"]
        place = np.minimum(np.searchsorted(held, words), len(held) - 1)
        return place, held[place] == words

    @staticmethod
    def follow(pointers: Pointers, held: np.ndarray, place: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of ``after`` among the followers of the entry at ``place``, and whether it is there."""
        low, high = pointers[place], pointers[place + 1]
        last = high
        while (open_ := low < high).any():
            middle = (low + high) // 2
            smaller = open_ & (held[np.minimum(middle, len(held) - 1)] < after)
            low, high = np.where(smaller, middle + 1, low), np.where(open_ & ~smaller, middle, high)
        found = low < last
        found[found] = held[low[found]] == after[found]
        return low, found


@dataclass
class Model:
    """Where the shards are (no name: an empty one), and what is known without them."""

    folder: str
    files: list[str]
    tokens: int
    distinct: int
    common: CommonWords

    def shards(self) -> list[Callable[[], Shard] | None]:
        """A way to open each shard.

        Files that can be mapped are opened for each use, so a task holds one shard
        at a time however large the model is; others are read once and kept.
        """
        open_shard = partial(Shard.read, self.folder)
        if not isinstance(open_folder(self.folder)[0], pa.fs.LocalFileSystem):
            open_shard = cache(open_shard)
        return [partial(open_shard, f) if f else None for f in self.files]

    def token_scores(self, hashes: np.ndarray, shards: list[Callable[[], Shard] | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token its count in training, and its log10 probability by itself and behind the two words before it."""
        size = len(hashes)
        at, spread = self.common.find(hashes)
        count = np.where(spread, self.common.counts[at] if len(self.common.counts) else 0, 0)
        after = np.append(hashes[1:], END)
        # By the place of the last word of a pair or run; two more places, as the last tokens have no followers.
        pair, run = np.zeros(size + 2), np.zeros(size + 2)
        pair_left, run_left = np.ones(size + 2), np.ones(size + 2)
        ahead = np.flatnonzero(spread & (hashes != END))
        pair_left[ahead + 1] = self.common.left[at[ahead]]
        home = home_hashes(hashes, after, spread)
        order = np.argsort(home)  # in order of the hash, so that queries walk through a shard
        cuts = np.searchsorted(home[order] >> np.uint64(65 - len(shards).bit_length()), np.arange(len(shards) + 1))
        for open_shard, a, b in zip(shards, cuts, cuts[1:]):
            if open_shard is None or a == b:
                continue
            trie = open_shard()
            place, known = trie.look_up(hashes[order[a:b]])
            i, place = order[a:b][known], place[known]
            own = ~spread[i]
            count[i[own]] = trie.arrays["counts"][place[own]]
            pair_left[i[own] + 1] = trie.arrays["left"][place[own]]
            place, known = trie.follow(trie.pairs, trie.arrays["seconds"], place, low_half(after[i]))
            known &= hashes[i] != END
            i, place = i[known], place[known]
            pair[i + 1] = decoded(trie.arrays["pair_codes"][place])
            on = after[i] != END
            i, place = i[on], place[on]
            run_left[i + 2] = trie.arrays["pair_left"][place] / 255
            place, known = trie.follow(trie.runs, trie.arrays["thirds"], place, low_half(hashes[i + 2]))
            run[i[known] + 2] = decoded(trie.arrays["run_codes"][place[known]])
        single = (count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))
        by_pair = pair[:size] + pair_left[:size] * single
        return count, np.log10(single), np.log10(run[:size] + run_left[:size] * by_pair)


def train(texts: DataFrame, folder: str) -> Model:
    """Build the trie from the column ``text``."""
    words = stored(count_words(texts), f"{folder}/words")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = common_words(words, total[0])
    bits = (total[0] // SHARD_TOKENS).bit_length()

    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        counted = {c: np.frombuffer(b"".join(rows.column(c).to_pylist()), kind) for c, kind in _COUNTED.items()}
        built, held = Shard.build(counted, common)
        words = built.arrays["words"]
        spread = common.find(words)[1]
        number, none = key[0].as_py(), [None] * int(spread.sum())
        return pa.table({
            "shard": pa.array([number, *none], pa.int32()), "file": pa.array([built.write(f"{folder}/trie", number), *none], pa.string()),
            "word": pa.array([None, *words[spread].view(np.int64).tolist()], pa.int64()), "held": pa.array([None, *held[spread].tolist()], pa.float64()),
        })

    made = count_runs(texts, common, bits).groupBy("shard").applyInArrow(build, "shard int, file string, word long, held double")
    made = stored(made, f"{folder}/shards")
    files = {r["shard"]: r["file"] for r in made.where("file IS NOT NULL").select("shard", "file").collect()}
    held = {r["word"]: r["held"] for r in made.where("file IS NULL").groupBy("word").agg(F.sum("held").alias("held")).collect()}
    common.left = np.array([max(1 - held.get(w, 0.0), 1e-6) for w in common.words.view(np.int64).tolist()])
    return Model(f"{folder}/trie", [files.get(k, "") for k in range(1 << bits)], total[0], total[1], common)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``n_tokens``, ``n_known``, ``base_score`` by single words and ``score`` by the model."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = model.shards()
        for batch in batches:
            for part in byte_slices(batch, "text", SCORED_BYTES):
                hashes, bounds = token_hashes(part.column("text"))
                count, single, whole = model.token_scores(hashes, shards)
                total = lambda values: np.add.reduceat(values, bounds[:-1]) if len(values) else np.zeros(0)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(total((count > 0).astype(np.int64)), pa.int64()),
                    pa.array(total(single)), pa.array(total(whole)),
                ], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(weigh, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on the documents that are not held out, and score all of them.

    Needs ``doc_id`` and ``text``; other columns are left out.  Null and empty
    texts consist of the end token alone, rows that share an id each get a
    score, and an empty table gives an empty result.
    """
    folder = run_folder(docs.sparkSession, "language-model")
    model = train(docs.where(~held_out(F.col("doc_id"))), folder)
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
