"""Weighted word shingles, their ProbMinHash signatures and exact similarity.

The similarity of two texts is the probability Jaccard index of their five-word
shingles, each weighted by how often it occurs; for texts without repeated shingles
of equal length it is the usual Jaccard index.

For a signature every shingle is a Poisson process whose rate is its weight. Each
arrival falls on a random register, and a register keeps the shingle that arrived
first. Two texts agree in a register with a probability equal to their similarity.
The processes stop once every register of the text is taken.
"""

from __future__ import annotations

import numpy as np
import xxhash

from kassa.llm.frames import only

SHINGLE_WORDS = 5
BANDS, ROWS = 25, 5  # misses a pair of similarity 0.8 once in 20,000
REGISTERS = BANDS * ROWS
MAX_WORDS = 400_000
_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: number of the text, hash, and count, by text.

    Words are runs without white space, in lower case. A text of one to four words has
    one shingle of all of them, an empty or null text has none.
    """
    known = only("word hashes", _WordHashes)
    if len(known) > MAX_WORDS:
        known.clear()
    split = [(t or "").lower().split() for t in texts]
    size = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    words = np.fromiter((known[w] for own in split for w in own), dtype=np.uint64, count=int(size.sum()))
    owner = np.repeat(np.arange(len(texts)), size)
    left = np.repeat(np.cumsum(size), size) - np.arange(len(words))  # words from here to the text's end
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
    hashes = np.zeros(len(words), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        hashes = hashes * _STEP + np.where(left > k, padded[k:k + len(words)], np.uint64(k))
    first = np.repeat(np.cumsum(size) - size, size) == np.arange(len(words))
    whole = (left >= SHINGLE_WORDS) | first
    hashes, owner = _mixed(hashes[whole]), owner[whole]
    _, at, count = np.unique(hashes ^ _mixed(owner.astype(np.uint64)), return_index=True, return_counts=True)
    order = np.argsort(owner[at], kind="stable")
    return owner[at][order], hashes[at][order], count[order]


def signatures(texts: list[str | None]) -> np.ndarray:
    """One row of ``REGISTERS`` 32-bit values per text; texts without words have zeros."""
    owner, hashes, weight = shingles(texts)
    total = np.bincount(owner, weight, len(texts))
    taken = np.full((len(texts), REGISTERS), np.iinfo(np.uint64).max, dtype=np.uint64)
    horizon = REGISTERS * (np.log(REGISTERS) + 5) / np.maximum(total, 1)
    unfinished = total > 0
    while unfinished.any():
        active = unfinished[owner]
        _arrive(taken, owner[active], hashes[active], weight[active], horizon)
        unfinished &= (taken == np.iinfo(np.uint64).max).any(axis=1)
        taken[unfinished] = np.iinfo(np.uint64).max
        horizon[unfinished] *= 2
    taken[total == 0] = 0
    return taken.astype(np.uint32)


def _arrive(taken: np.ndarray, owner: np.ndarray, hashes: np.ndarray, weight: np.ndarray, horizon: np.ndarray) -> None:
    """Let arrivals up to each text's horizon take its registers, earliest first."""
    flat = taken.reshape(-1)
    time = np.zeros(len(owner))
    step = np.zeros(1, dtype=np.uint64)
    while len(owner):
        step += _STEP
        draw = _mixed(hashes + step)
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) / 2.0 ** 53) / weight
        active = time < horizon[owner]
        owner, hashes, weight, time, draw = owner[active], hashes[active], weight[active], time[active], draw[active]
        register = (_mixed(draw + _STEP) % np.uint64(REGISTERS)).astype(np.int64)
        early = (time / horizon[owner] * (2.0 ** 32 - 2)).astype(np.uint64) << np.uint64(32)
        np.minimum.at(flat, owner * REGISTERS + register, early | (hashes >> np.uint64(32)))


def band_keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``BANDS`` keys per text, and which texts have any."""
    values = signatures(texts)
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(texts), axis=0)
    for row in range(ROWS):
        keys = _mixed(keys * _STEP + values[:, row::ROWS])
    return keys.view(np.int64), values.any(axis=1)


def similarity(hashes_a: np.ndarray, count_a: np.ndarray, hashes_b: np.ndarray, count_b: np.ndarray) -> float:
    """Probability Jaccard index of two sets of weighted shingles."""
    if not len(hashes_a) or not len(hashes_b):
        return float(len(hashes_a) == len(hashes_b))
    every, at = np.unique(np.concatenate([hashes_a, hashes_b]), return_inverse=True)
    a = np.bincount(at[:len(hashes_a)], count_a / count_a.sum(), len(every))
    b = np.bincount(at[len(hashes_a):], count_b / count_b.sum(), len(every))
    ratio = np.divide(a, b, out=np.full(len(every), np.inf), where=b > 0)
    order = np.argsort(ratio)
    a, b, ratio = a[order], b[order], ratio[order]
    # For a shared shingle, those of an equal or higher ratio count by a, the others by b.
    start = np.searchsorted(ratio, ratio, "left")
    above = np.concatenate([np.cumsum(a[::-1])[::-1], [0.0]])[start]
    below = np.concatenate([[0.0], np.cumsum(b)])[start]
    both = (a > 0) & (b > 0)
    return float((1 / (above[both] / a[both] + below[both] / b[both])).sum())


def similarity_bounds(
    owner: np.ndarray, hashes: np.ndarray, count: np.ndarray, texts: int, asks: np.ndarray
) -> np.ndarray:
    """What the similarity of each text of ``asks`` (rows) to each other text (columns) is at most.

    With a mean share m of the two texts' weight on shingles that the other one lacks,
    the probability Jaccard index is at most (1 - m) / (1 + m). It is just that if both
    have equally many shingles, all different.
    """
    _, column, texts_with = np.unique(hashes, return_inverse=True, return_counts=True)
    common = texts_with[column] > 1
    weight = (count / np.bincount(owner, count, texts)[owner])[common].astype(np.float32)
    owner = owner[common]
    _, column = np.unique(column[common], return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, weight, column = owner[order], weight[order], column[order]
    shared = np.zeros((len(asks), texts), dtype=np.float32)
    width = 4096  # columns at a time bound the memory
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        now = slice(*np.searchsorted(column, (start, start + width)))
        weights = np.zeros((texts, width), dtype=np.float32)
        weights[owner[now], column[now] - start] = weight[now]
        has = (weights > 0).astype(np.float32)
        shared += weights[asks] @ has.T + has[asks] @ weights.T
    apart = 1 - shared / 2
    return (1 - apart) / (1 + apart)
