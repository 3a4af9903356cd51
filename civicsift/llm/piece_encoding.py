"""Encoding texts with a SentencePiece byte-pair model, and decoding ids.

Byte-pair encoding joins neighbouring pieces, best score first, until none of
the joins that are left is in the vocabulary.  The same ids are found here
without replaying the joins of each text: every prefix of a text has one
encoding of its own, so it is enough to store the last piece of each prefix.  An
automaton finds the pieces that end at a position, and the one that may follow
the last piece of the prefix before it is the last piece here.  The ids are then
read off from the end of the text.

Two pieces may follow each other if encoding them together gives the same two
pieces again.  That is a property of the pair and is remembered.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from civicsift.llm.storage import byte_slices

SPACE = "▁"  # stands for a space inside pieces

# What a worker remembers at most: letters of known segments, and pairs of pieces.
KEPT_LETTERS = 3_000_000
KEPT_PAIRS = 500_000

# Bytes of text that are encoded or decoded at once.
SLICE_BYTES = 1 << 20

_START = -1
_UNKNOWN = -2

ENCODED_SCHEMA = "doc_id long, ids binary"


@dataclass
class MergeTable:
    """The pieces that joining can build, best first, and the two parts each one is joined from last.

    ``parts`` is None for single characters.  ``rank`` is equal for pieces of equal score.
    """

    pieces: list[str] = field(default_factory=list)
    parts: list[tuple[int, int] | None] = field(default_factory=list)
    rank: list[int] = field(default_factory=list)

    def add(self, piece: str, parts: tuple[int, int] | None, rank: int) -> None:
        self.pieces.append(piece)
        self.parts.append(parts)
        self.rank.append(rank)


def last_join(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """Join the characters of ``piece`` until it is whole, and return the two parts
    joined last; None if it never gets whole."""
    parts = list(piece)
    while len(parts) > 1:
        best = min((rank.get(a + b, len(rank)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if best[0] == len(rank):
            return None
        i = best[1]
        if len(parts) == 2:
            return parts[0], parts[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return None


def merge_table(model: SentencePieceProcessor) -> MergeTable:
    """Read the joins of a byte-pair model off its pieces and their scores."""
    whole = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    if any(model.is_unused(i) for i in whole):
        raise ValueError("models with unused pieces are not supported")
    pieces = {model.id_to_piece(i): model.get_score(i) for i in whole}
    scores = {s: n for n, s in enumerate(sorted(set(pieces.values()), reverse=True))}
    rank = {p: scores[s] for p, s in pieces.items()}
    table, index = MergeTable(), {}
    for letter in sorted(set("".join(pieces))):
        index[letter] = len(index)
        table.add(letter, None, -1)
    for piece in sorted((p for p in pieces if len(p) > 1), key=lambda p: (rank[p], len(p))):
        parts = last_join(piece, rank)
        if parts is None:
            continue
        a, b = (index.get(p) for p in parts)
        if a is None or b is None or max(table.rank[a], table.rank[b]) > rank[piece]:
            raise ValueError(f"{piece!r} has a better score than its parts")
        index[piece] = len(index)
        table.add(piece, (a, b), rank[piece])
    return table


class PieceEncoder:
    """Encodes texts with one model, remembering the segments and pairs it has seen."""

    def __init__(self, model: SentencePieceProcessor, table: MergeTable):
        self.model = model
        self.table = table
        self.index = {p: i for i, p in enumerate(table.pieces)}
        self.ends = ahocorasick.Automaton()
        for i, piece in enumerate(table.pieces):
            self.ends.add_word(piece, (i, len(piece)))
        self.ends.make_automaton()
        self.output = [self.ids_of(p) for p in table.pieces]
        self.pairs: dict[int, bool] = {}
        # A mark that no piece holds behind a letter can be parted from the word before it.
        behind = {b for p in table.pieces for a, b in zip(p, p[1:]) if a.isalpha()}
        marks = [rf"\{c}" for c in string.punctuation if c not in behind]
        self.word_end = rf"(\pL)({'|'.join(marks)})" if marks else None
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.letters = 0
        self.starts = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def ids_of(self, piece: str) -> list[int]:
        """The id of a piece, or those of its bytes if the vocabulary lacks it, last one first."""
        number = self.model.piece_to_id(piece)
        if number != self.model.unk_id():
            return [number]
        return [self.model.piece_to_id(f"<0x{byte:02X}>") for byte in reversed(piece.encode())]

    def may_follow(self, a: int, b: int) -> bool:
        """Whether joining the characters of both pieces gives the two pieces again.

        Goes back in time from the whole pieces.  ``a`` and ``b`` are always the parts
        that met at the border at one time, and ``a_until`` and ``b_until`` the ranks of
        the joins that used them up.  The pair fails if a join across the border came
        first; among equals the one further left comes first.
        """
        pieces, parts, rank, index = self.table.pieces, self.table.parts, self.table.rank, self.index
        a_until = b_until = len(pieces)
        while True:
            across = index.get(pieces[a] + pieces[b])
            if across is not None and rank[across] < a_until and rank[across] <= b_until:
                return False
            if parts[a] is None and parts[b] is None:
                return True
            if rank[a] > rank[b]:
                a_until, a = rank[a], parts[a][1]
            else:
                b_until, b = rank[b], parts[b][0]

    def encode_segment(self, segment: str) -> list[int]:
        """The ids of one segment, last one first."""
        last = [_UNKNOWN] * (len(segment) + 1)
        last[0] = _START
        pairs, size = self.pairs, len(self.table.pieces)
        for end, (piece, length) in self.ends.iter(segment):
            if last[end + 1] >= 0:
                continue
            before = last[end + 1 - length]
            if before >= 0:
                pair = before * size + piece
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= KEPT_PAIRS:
                        pairs.clear()
                    fits = pairs[pair] = self.may_follow(before, piece)
                if not fits:
                    continue
            last[end + 1] = piece
        ids, at = [], len(segment)
        while at:
            piece = last[at]
            if piece == _UNKNOWN:
                ids += self.ids_of(segment[at - 1])
                at -= 1
            else:
                ids += self.output[piece]
                at -= len(self.table.pieces[piece])
        return ids

    def learn(self, segments: list[str]) -> None:
        found = [self.encode_segment(s)[::-1] for s in segments]
        self.known.update(zip(segments, range(len(self.known), len(self.known) + len(segments))))
        self.letters += sum(map(len, segments))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(x) for x in found]))
        self.ids = np.concatenate([self.ids, *(np.array(x, dtype=np.uint32) for x in found)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text start."""
        plain = pa.array(self.model.normalize(texts.to_pylist()), pa.large_string())
        # No piece goes on behind a word with a space, and none holds a plain space.
        parted = pc.replace_substring_regex(plain, f"([^{SPACE}]){SPACE}", rf"\1 {SPACE}")
        if self.word_end:
            parted = pc.replace_substring_regex(parted, self.word_end, r"\1 \2")
        lists = pc.split_pattern(parted, " ")
        coded = pc.list_flatten(lists).dictionary_encode()
        segments = coded.dictionary.to_pylist()
        if self.letters > KEPT_LETTERS:
            self.forget()
        if new := [s for s in segments if s not in self.known]:
            self.learn(new)
        number = np.fromiter((self.known[s] for s in segments), dtype=np.int64, count=len(segments))
        number = number[coded.indices.to_numpy()]
        length = self.starts[number + 1] - self.starts[number]
        ends = np.append(0, np.cumsum(length))
        ids = self.ids[np.repeat(self.starts[number] - ends[:-1], length) + np.arange(ends[-1])]
        bounds = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
        return ids, ends[bounds]


_ENCODERS: dict[bytes, PieceEncoder] = {}


def encoder_of(model: bytes, table: MergeTable) -> PieceEncoder:
    """The encoder of this worker process, kept between tasks."""
    if model not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[model] = PieceEncoder(SentencePieceProcessor(model_proto=model), table)
    return _ENCODERS[model]


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """The ids of every text between the model's begin and end ids, as little-endian 4-byte integers.

    Needs ``doc_id`` and ``text``; other columns are left out.  Null and empty texts
    give the begin and end ids alone, rows that share an id each give a row, and an
    empty table gives an empty one.  ``model_path`` is a byte-pair model of the
    sentencepiece library, readable where the job is started.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((model, merge_table(SentencePieceProcessor(model_proto=model))))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = encoder_of(*shared.value)
            begin, end = encoder.model.bos_id(), encoder.model.eos_id()
            for part in byte_slices(batch, "text", SLICE_BYTES):
                ids, bounds = encoder.encode(part.column("text").fill_null(""))
                ids = np.insert(ids, np.repeat(bounds, 2)[1:-1], np.tile([begin, end], part.num_rows)).astype("<u4")
                bounds = bounds + 2 * np.arange(len(bounds))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array([ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                ], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, ENCODED_SCHEMA)


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with the text that the ids in its column ``ids`` stand for, in the new column ``decoded``.

    Null ids give an empty text.
    """
    with open(model_path, "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            for part in byte_slices(batch, "ids", SLICE_BYTES):
                ids = [np.frombuffer(x or b"", "<u4").tolist() for x in part.column("ids").to_pylist()]
                yield part.append_column("decoded", pa.array(decoder.decode(ids, num_threads=1), pa.string()))

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))
