"""CRC-32C of many byte strings at once, and the masked form that record files store."""

from __future__ import annotations

import numpy as np

BLOCK = 1024


def _one_byte_table() -> np.ndarray:
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, (value >> 1) ^ np.uint32(0x82F63B78), value >> 1)
    return value


_BYTE = _one_byte_table()


def _after_zeros(value: np.ndarray, count: int) -> np.ndarray:
    for _ in range(count):
        value = _BYTE[value & 0xFF] ^ (value >> 8)
    return value


_PAIR = _after_zeros(np.arange(1 << 16, dtype=np.uint32), 2)


def _block_tables() -> tuple[np.ndarray, np.ndarray]:
    """What a checksum becomes after a block of zeros, from its low and its high half."""
    bits = _after_zeros(np.uint32(1) << np.arange(32, dtype=np.uint32), BLOCK)
    halves = []
    for part in (bits[:16], bits[16:]):
        table = np.zeros(1, dtype=np.uint32)
        for bit in part:
            table = np.concatenate([table, table ^ bit])
        halves.append(table)
    return halves[0], halves[1]


_LOW, _HIGH = _block_tables()


def crc32c(strings: list[bytes]) -> np.ndarray:
    """The CRC-32C of each string; strings must have four bytes or more.

    Every string is cut into blocks, aligned at its end.  The blocks of all
    strings advance together, two bytes a step, and are then joined in order.
    """
    if not strings:
        return np.zeros(0, dtype=np.uint32)
    lengths = np.array([len(s) for s in strings])
    if lengths.min() < 4:
        raise ValueError("a string is shorter than four bytes")
    blocks = -(-lengths // BLOCK)
    first = np.cumsum(blocks) - blocks
    data = np.zeros(int(blocks.sum()) * BLOCK, dtype=np.uint8)
    for s, end, n in zip(strings, (first + blocks) * BLOCK, lengths):
        data[end - n : end] = np.frombuffer(s, dtype=np.uint8)
        data[end - n : end - n + 4] ^= 0xFF  # the initial value of the checksum
    columns = np.ascontiguousarray(data.view("<u2").reshape(-1, BLOCK // 2).T)
    part = np.zeros(columns.shape[1], dtype=np.uint32)
    for column in columns:
        part = _PAIR[(part ^ column) & 0xFFFF] ^ (part >> 16)
    value = part[first]
    for k in range(1, int(blocks.max())):
        more = np.flatnonzero(blocks > k)
        held = value[more]
        value[more] = _LOW[held & 0xFFFF] ^ _HIGH[held >> 16] ^ part[first[more] + k]
    return ~value


def masked(crc: np.ndarray) -> np.ndarray:
    """The stored form: rotated and shifted, so that a checksum over data that holds checksums stays sound."""
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)
