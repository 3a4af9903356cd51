"""Hashed words of many texts at once.

A word is a run of bytes of one class, lower-cased for A to Z.  Its 64-bit hash
is a polynomial over per-byte random values, read off a running sum over the
whole batch, so no word becomes a Python object.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]

# Words between white space: anything but space, tab, line feed, vertical tab,
# form feed and carriage return.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Words of letters and digits; every byte of a non-ASCII character counts as a letter.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[128:] = True
for _span in (b"09", b"AZ", b"az"):
    LETTERS[_span[0] : _span[1] + 1] = True

# Runs of ASCII punctuation.
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[0x21:0x7F] = ~LETTERS[0x21:0x7F]


@dataclass
class Words:
    """Words of a batch of texts: text ``i`` owns words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, kind: np.ndarray = SPACED) -> Words:
    """Hash every word of every text; ``kind`` says which bytes make up words."""
    data, offsets = text_bytes(texts)
    size = len(data)
    if not size:
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64))
    inside = np.zeros(size + 1, dtype=bool)
    inside[:size] = kind[data]
    before = np.zeros(size + 1, dtype=bool)
    before[1:] = inside[:size]
    change = inside != before
    cut = offsets[(offsets > 0) & (offsets < size)]
    cut = cut[inside[cut] & before[cut]]  # one text ends in a word and the next starts with one
    starts = np.flatnonzero(change & inside)
    ends = np.flatnonzero(change & before)
    if len(cut):
        cut = np.unique(cut)
        starts, ends = np.sort(np.append(starts, cut)), np.sort(np.append(ends, cut))
    powers = np.full(size, _BASE, dtype=np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    total = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers, out=total[1:])
    unit = np.full(size, _INVERSE, dtype=np.uint64)
    unit[0] = 1
    np.cumprod(unit, out=unit)
    hashes = mixed((total[ends] - total[starts]) * unit[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def letter_words(texts: pa.Array) -> Words:
    """Words of letters and digits, the same in upper and lower case in any language."""
    return split_words(pc.utf8_lower(texts), LETTERS)


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and the index of each run's first word."""
    count = len(words.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    value = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        value = (value ^ words.hashes[k : k + count]) * np.uint64(0xD6E8FEB86659FD93 + 2 * k)
        value ^= value >> np.uint64(32)
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    first = np.arange(count)
    fits = first + n <= ends[:count]
    return value[fits], first[fits]
