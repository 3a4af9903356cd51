"""Token ids of a corpus in length-delimited binary record files.

Each record is framed as TFRecord files are: the length of the data (8 bytes),
the masked CRC-32C of the length, the data, and the masked CRC-32C of the data.
The data is the document's id (8 bytes, the smallest long for null) and its
token ids, as little-endian unsigned integers of 2 bytes if the vocabulary
fits and 4 bytes otherwise.

Files hold the documents in ascending order of id, one file per range of ids.
A separate index gives each record's file, offset and length, and the number of
token ids before it in the whole corpus, so a training job can read records in
any shuffled order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicsift.llm.checksums import crc32c, masked
from civicsift.llm.storage import byte_slices, new_file, open_folder, stored

NO_ID = -(1 << 63)
KEPT_WORDS = 600_000
LEARNT_AT_ONCE = 1_000

# Punctuation at the end of a word; such tokenizers never join it with the letters before it.  Only Latin
# letters that stay one letter in lower case: others may end in a mark, which does join punctuation.
WORD_END = r"([0-9A-Za-zÀ-ÖØ-öø-įı-ɏ])([.,!?%$#&*;:]+)(\s|$)"
INDEX_SCHEMA = "doc_id long, shard int, place long, file string, offset long, bytes long, n_tokens long"
_INDEX_FIELDS = pa.schema([
    ("doc_id", pa.int64()), ("shard", pa.int32()), ("place", pa.int64()), ("file", pa.string()),
    ("offset", pa.int64()), ("bytes", pa.int64()), ("n_tokens", pa.int64()),
])
RECORD_SCHEMA = "doc_id long, start long, n_tokens long, ids array<long>"
DIGEST_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


class TextEncoder:
    """Encodes texts with a tokenizer that drops white space and splits words from punctuation.

    Such a tokenizer treats each word on its own, so every
    different piece is encoded once and remembered.  ``KEPT_WORDS`` bounds the
    memory; once it is reached the pieces are forgotten and learnt anew.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.wide = self.tokenizer.get_vocab_size() > 1 << 16
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.start = np.zeros(1, dtype=np.int64)
        self.length = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces, many as one text; its token offsets tell which piece each id belongs to."""
        ids, lengths = [self.ids], [self.length]
        for a in range(0, len(pieces), LEARNT_AT_ONCE):
            some = pieces[a : a + LEARNT_AT_ONCE]
            encoded = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            places = np.fromiter((start for start, _ in encoded.offsets), dtype=np.int64, count=len(encoded))
            ends = np.cumsum(np.fromiter(map(len, some), dtype=np.int64, count=len(some)) + 1)
            lengths.append(np.diff(np.searchsorted(places, ends), prepend=0))
            ids.append(np.array(encoded.ids, dtype=np.uint32))
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.length = np.concatenate(lengths)
        self.start = np.append(0, np.cumsum(self.length))
        self.ids = np.concatenate(ids)

    def numbers(self, pieces: list[str]) -> np.ndarray:
        """The place of each different piece among the known ones, -1 for new ones."""
        return np.fromiter(map(self.known.get, pieces, repeat(-1)), dtype=np.int64, count=len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text start."""
        apart = pc.replace_substring_regex(texts.fill_null("").cast(pa.large_string()), WORD_END, r"\1 \2\3")
        split = pc.ascii_split_whitespace(apart)
        bounds = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        word = self.numbers(pieces)
        if len(self.known) + np.count_nonzero(word < 0) > KEPT_WORDS:
            self.forget()
            word = self.numbers(pieces)
        new = np.flatnonzero(word < 0)
        if len(new):
            word[new] = len(self.known) + np.arange(len(new))
            self.learn([pieces[i] for i in new])
        word = word[coded.indices.to_numpy()] if len(pieces) else word
        length = self.length[word]
        ends = np.append(0, np.cumsum(length))
        ids = self.ids[np.repeat(self.start[word] - ends[:-1], length) + np.arange(ends[-1])]
        return ids, ends[bounds - bounds[0]]


def framed(records: list[bytes]) -> list[bytes]:
    """Each record with its length and the two masked checksums."""
    lengths = [struct.pack("<Q", len(r)) for r in records]
    return [
        length + struct.pack("<I", a) + record + struct.pack("<I", b)
        for length, record, a, b in zip(lengths, records, masked(crc32c(lengths)).tolist(), masked(crc32c(records)).tolist())
    ]


def unframed(frames: list[bytes]) -> list[bytes]:
    """The data of framed records; a damaged length or record is an error."""
    records = [f[12:-4] for f in frames]
    lengths = [f[:8] for f in frames]
    for kind, data, stored_sums in (
        ("length", lengths, [f[8:12] for f in frames]), ("record", records, [f[-4:] for f in frames])
    ):
        if (masked(crc32c(data)) != np.frombuffer(b"".join(stored_sums), dtype="<u4")).any():
            raise ValueError(f"the checksum of a {kind} does not match")
    if any(struct.unpack("<Q", n)[0] != len(r) for n, r in zip(lengths, records)):
        raise ValueError("a record is not as long as its frame says")
    return records


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode every text of ``docs``, write the record files below ``folder``, and return the stored index.

    Needs ``doc_id`` and ``text``; other columns are left out.  Null and empty
    texts give a record that holds only ``end_id``, null ids come first, rows
    that share an id each get a record, and an empty table gives an empty index.
    ``tokenizer_path`` is a file of the tokenizers library, readable where the
    job is started.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = name = out = None
        offset = place = 0
        for batch in batches:
            for part in byte_slices(batch, "text", 1 << 20):
                if encoder is None:
                    encoder = encoder_of(definition.value)
                    name, out = new_file(f"{folder}/records", "tokens", ".tfrecord")
                ids, bounds = encoder.encode(part.column("text"))
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4" if encoder.wide else "<u2")
                bounds = bounds + np.arange(len(bounds))
                doc_ids = part.column("doc_id").to_pylist()
                records = framed([
                    struct.pack("<q", NO_ID if d is None else d) + ids[a:b].tobytes()
                    for d, a, b in zip(doc_ids, bounds, bounds[1:])
                ])
                out.write(b"".join(records))
                sizes = np.array([len(r) for r in records])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    part.column("shard"),
                    pa.array(np.arange(place, place + len(records))),
                    pa.array([name] * len(records)),
                    pa.array(offset + np.cumsum(sizes) - sizes),
                    pa.array(sizes),
                    pa.array(np.diff(bounds)),
                ], schema=_INDEX_FIELDS)
                offset, place = offset + int(sizes.sum()), place + len(records)
        if out is not None:
            out.close()

    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(shards, "doc_id")
    ordered = ordered.sortWithinPartitions("doc_id").withColumn("shard", F.spark_partition_id())
    written = stored(ordered.mapInArrow(write, INDEX_SCHEMA), f"{folder}/written")
    totals = written.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    totals = stored(totals, f"{folder}/shards")
    within = Window.partitionBy("shard").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return stored(
        written.join(totals, "shard").select(
            *written.columns, (F.col("shard_start") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("start")
        ),
        f"{folder}/index",
    )


_ENCODERS: dict[int, TextEncoder] = {}


def encoder_of(definition: str) -> TextEncoder:
    """The encoder of this worker process, kept between tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(definition)
    return _ENCODERS[key]


def _records(batches: Iterator[pa.RecordBatch], folder: str, id_bytes: int) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Index rows and the (document id, token ids) that the files hold for them."""
    files, path = open_folder(f"{folder}/records")
    name = source = None
    for batch in batches:
        sizes = np.cumsum(batch.column("bytes").to_numpy())
        cuts = np.unique(np.append(np.searchsorted(sizes, np.arange(0, sizes[-1] if len(sizes) else 0, 1 << 20)), len(sizes)))
        for a, b in zip(cuts, cuts[1:]):
            part = batch.slice(a, b - a)
            frames = []
            for file, offset, size in zip(*(part.column(c).to_pylist() for c in ("file", "offset", "bytes"))):
                if name != file:
                    name, source = file, files.open_input_file(f"{path}/{file}")
                source.seek(offset)
                frames.append(source.read(size))
            kind = f"<u{id_bytes}"
            yield part, [(struct.unpack("<q", r[:8])[0], np.frombuffer(r, kind, offset=8)) for r in unframed(frames)]


def id_width(tokenizer_path: str) -> int:
    """Bytes of a stored token id."""
    return 4 if Tokenizer.from_file(tokenizer_path).get_vocab_size() > 1 << 16 else 2


def read_token_records(index: DataFrame, folder: str, id_bytes: int) -> DataFrame:
    """The documents that ``index`` names, in its order within each partition, with their token ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _records(batches, folder, id_bytes):
            yield pa.RecordBatch.from_arrays([
                pa.array([None if d == NO_ID else d for d, _ in found], pa.int64()),
                part.column("start"),
                pa.array([len(ids) for _, ids in found], pa.int64()),
                pa.array([ids.astype(np.int64) for _, ids in found], pa.list_(pa.int64())),
            ], names=["doc_id", "start", "n_tokens", "ids"])

    return index.mapInArrow(read, RECORD_SCHEMA)


def digest_token_records(index: DataFrame, folder: str, id_bytes: int) -> DataFrame:
    """Read the documents back and return the CRC-32 of each one's ids, taken as 4-byte integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _records(batches, folder, id_bytes):
            yield pa.RecordBatch.from_arrays([
                pa.array([None if d == NO_ID else d for d, _ in found], pa.int64()),
                part.column("start"),
                pa.array([len(ids) for _, ids in found], pa.int64()),
                pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for _, ids in found], pa.int64()),
            ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return index.mapInArrow(read, DIGEST_SCHEMA)
