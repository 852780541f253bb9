"""Lossless coding of token ids: context mixing drives a range coder.

``pack`` turns ids into one binary segment, ``unpack`` reads it back. A segment
holds blocks of ``BLOCK_IDS`` ids. Every block starts from the same state (the
segment's id frequencies and empty context tables), carries its own CRC-32 and
can be read without the others.

For each id three predictions are mixed: the id that last followed the two ids
before it (order 2), the id that last followed the one before it (order 1), and
the id frequencies (order 0). A context's weight is its learnt hit rate at its
present confidence. The mix is one interval per id for a 64-bit range coder.
All blocks of a segment advance together, one id each per step, so the work is
numpy arithmetic over blocks.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1024
SEGMENT_IDS = 1 << 22
MAGIC = b"IDRC1\0"

_SLOT_BITS = 18      # resolution of the order-0 frequencies
_WEIGHT_BITS = 12    # resolution of the mixing weights
_TOTAL_BITS = _SLOT_BITS + _WEIGHT_BITS
_TABLE_BITS = 11     # entries of each context table of a block
_LEVEL_BITS = 3
_LEVELS = 1 << _LEVEL_BITS  # confidence levels of a context's prediction
_SURER = np.array([1] * (_LEVELS - 1) + [0], dtype=np.int32)
_LOW32 = 0xFFFFFFFF
_MOST_DISTINCT = 1 << (_SLOT_BITS - 1)


class _Contexts:
    """One order's last-successor predictions and their hit rates, for all blocks."""

    def __init__(self, blocks: int):
        self.base = np.arange(blocks, dtype=np.int64) << _TABLE_BITS
        self.rate_base = np.arange(blocks, dtype=np.int64) * _LEVELS
        self.entry = np.zeros(blocks << _TABLE_BITS, dtype=np.int32)  # guessed id and confidence level
        self.rate = np.tile(np.linspace(2_000, 52_000, _LEVELS).astype(np.int64), blocks)

    def predict(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The guessed id and its hit rate in 1/65536."""
        self.at = self.base + ((context * 0x9E3779B1 & _LOW32) >> (32 - _TABLE_BITS))
        self.was = self.entry[self.at]
        level = self.was & (_LEVELS - 1)
        self.rate_at = self.rate_base + level
        self.now = self.rate[self.rate_at]
        self.guessed = self.was >> _LEVEL_BITS
        return self.guessed, self.now

    def update(self, ids: np.ndarray) -> None:
        hit = self.guessed == ids
        self.rate[self.rate_at] = self.now + (((hit * 65_535) - self.now) >> 5)
        self.entry[self.at] = np.where(hit, _SURER[self.was & (_LEVELS - 1)] + self.was,
                                       np.where(self.was & (_LEVELS - 2), self.was - 2, ids << _LEVEL_BITS))


class _Mixer:
    """Splits the coder's total between the two guesses and the id frequencies."""

    def __init__(self, blocks: int):
        self.two, self.one = _Contexts(blocks), _Contexts(blocks)
        self.last = np.zeros(blocks, dtype=np.int64)
        self.before = np.zeros(blocks, dtype=np.int64)

    def weights(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Guess and weight of order 2, guess and weight of order 1; the rest is order 0's."""
        guess2, rate2 = self.two.predict(self.last * 0x2545F + self.before * 31 + 7)
        guess1, rate1 = self.one.predict(self.last)
        weight2 = (rate2 * 4000 >> 16) + 1
        weight1 = ((4032 - weight2) * rate1 >> 16) + 1
        return guess2, weight2, guess1, weight1

    def update(self, ids: np.ndarray) -> None:
        self.two.update(ids)
        self.one.update(ids)
        self.before, self.last = self.last, ids


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their frequencies, each at least 1, scaled to the slot total."""
    distinct, counts = np.unique(ids, return_counts=True)
    slots = 1 << _SLOT_BITS
    scaled = np.maximum(1, counts * (slots - len(distinct)) // counts.sum())
    scaled[np.argmax(counts)] += slots - scaled.sum()
    return distinct.astype(np.int64), scaled.astype(np.int64)


def pack(ids: np.ndarray) -> bytes:
    """Code ids (each below 2**32) as one segment; no ids give an empty segment.

    Ids with more distinct values than the frequencies can tell apart are coded as
    several segments in a row.
    """
    count = len(ids)
    if count > _MOST_DISTINCT and len(np.unique(ids)) > _MOST_DISTINCT:
        return pack(ids[:count // 2]) + pack(ids[count // 2:])
    if not count:
        return MAGIC + struct.pack("<QII", 0, 0, 0)
    steps = min(BLOCK_IDS, count)
    blocks = -(-count // steps)
    distinct, frequency = _frequencies(ids)
    rank = np.searchsorted(distinct, ids)
    grid = np.full(blocks * steps, rank[-1], dtype=np.int64)  # the last block is filled up
    grid[:count] = rank
    grid = np.ascontiguousarray(grid.reshape(blocks, steps).T)
    start = np.cumsum(frequency) - frequency

    mixer = _Mixer(blocks)
    low = np.zeros(blocks, dtype=np.uint64)
    width = np.full(blocks, (1 << 64) - 1, dtype=np.uint64)
    words = np.zeros((blocks, steps + 2), dtype=np.uint32)
    used = np.zeros(blocks, dtype=np.int64)
    for now in grid:
        guess2, weight2, guess1, weight1 = mixer.weights()
        both = weight2 + weight1
        rest = 4096 - both
        begin = (both << _SLOT_BITS) + start[now] * rest
        size = frequency[now] * rest
        hit1, hit2 = guess1 == now, guess2 == now
        begin[hit1] = weight2[hit1] << _SLOT_BITS
        size[hit1] = weight1[hit1] << _SLOT_BITS
        begin[hit2] = 0
        size[hit2] = weight2[hit2] << _SLOT_BITS
        unit = width >> _TOTAL_BITS
        low += unit * begin.view(np.uint64)
        width = unit * size.view(np.uint64)
        due = np.flatnonzero(width <= _LOW32)
        if len(due):
            low[due], width[due], words[due, used[due]] = _shift(low[due], width[due])
            used[due] += 1
        mixer.update(now)
    each = np.arange(blocks)
    words[each, used] = low >> 32
    words[each, used + 1] = low & _LOW32
    payloads = [words[b, :used[b] + 2].astype("<u4").tobytes() for b in range(blocks)]
    table = zlib.compress(np.stack([np.diff(distinct, prepend=0), frequency]).astype("<u4").tobytes(), 1)
    index = np.array([(len(p), zlib.crc32(p)) for p in payloads], dtype="<u4").tobytes()
    return b"".join([MAGIC, struct.pack("<QII", count, steps, len(table)), table, index, *payloads])


def _shift(low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Settle the upper 32 bits. An interval across their border is cut at it, so no carry occurs."""
    across = (low >> 32) != ((low + width - 1) >> 32)
    width = np.where(across, (1 << 32) - (low & _LOW32), width)
    return low << 32, width << 32, low >> 32


def unpack(data: bytes) -> np.ndarray:
    """The ids of one or more segments in a row, after checking every block's CRC-32."""
    parts, at = [], 0
    while at < len(data) or not parts:
        ids, at = _unpack(data, at)
        parts.append(ids)
    return np.concatenate(parts)


def _unpack(segment: bytes, at: int) -> tuple[np.ndarray, int]:
    """The ids of the segment at ``at``, and where it ends."""
    if segment[at:at + len(MAGIC)] != MAGIC:
        raise ValueError("not a segment of coded ids")
    count, steps, table_size = struct.unpack_from("<QII", segment, at + len(MAGIC))
    at += len(MAGIC) + 16
    if not count:
        return np.zeros(0, dtype=np.uint32), at
    delta, frequency = np.frombuffer(zlib.decompress(segment[at:at + table_size]), dtype="<u4").reshape(2, -1).astype(np.int64)
    distinct = np.cumsum(delta)
    start = np.cumsum(frequency) - frequency
    by_slot = np.repeat(np.arange(len(distinct)), frequency)
    blocks = -(-count // steps)
    at += table_size
    sizes, sums = np.frombuffer(segment, dtype="<u4", count=2 * blocks, offset=at).reshape(-1, 2).T.astype(np.int64)
    at += 8 * blocks
    words = np.zeros((blocks, steps + 4), dtype=np.uint64)
    for b in range(blocks):
        payload = segment[at:at + sizes[b]]
        if zlib.crc32(payload) != sums[b]:
            raise ValueError(f"block {b} is damaged")
        words[b, :sizes[b] // 4] = np.frombuffer(payload, dtype="<u4")
        at += sizes[b]

    mixer = _Mixer(blocks)
    low = np.zeros(blocks, dtype=np.uint64)
    width = np.full(blocks, (1 << 64) - 1, dtype=np.uint64)
    code = (words[:, 0] << 32) | words[:, 1]
    used = np.full(blocks, 2, dtype=np.int64)
    grid = np.empty((steps, blocks), dtype=np.int64)
    for step in range(steps):
        guess2, weight2, guess1, weight1 = mixer.weights()
        both = weight2 + weight1
        rest = 4096 - both
        unit = width >> _TOTAL_BITS
        value = np.minimum((code - low) // unit, (1 << _TOTAL_BITS) - 1).view(np.int64)
        plain = value - (both << _SLOT_BITS)
        now = by_slot[np.maximum(plain, 0) // rest]
        begin = (both << _SLOT_BITS) + start[now] * rest
        size = frequency[now] * rest
        hit1 = plain < 0
        hit2 = value < weight2 << _SLOT_BITS
        now[hit1], begin[hit1], size[hit1] = guess1[hit1], weight2[hit1] << _SLOT_BITS, weight1[hit1] << _SLOT_BITS
        now[hit2], begin[hit2], size[hit2] = guess2[hit2], 0, weight2[hit2] << _SLOT_BITS
        low += unit * begin.view(np.uint64)
        width = unit * size.view(np.uint64)
        due = np.flatnonzero(width <= _LOW32)
        if len(due):
            low[due], width[due], _ = _shift(low[due], width[due])
            code[due] = (code[due] << 32) | words[due, used[due]]
            used[due] += 1
        mixer.update(now)
        grid[step] = now
    return distinct[grid.T.reshape(-1)[:count]].astype(np.uint32), at
