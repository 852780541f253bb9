"""Fast exact encoding of whole texts with a ``tokenizers`` vocabulary file.

A vocabulary whose patterns never cross white space encodes a text as its
space-separated pieces one after another, so each distinct piece is encoded
once per worker and remembered. The memory is bounded by ``MAX_PIECES``.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from kassa.llm.frames import only

MAX_PIECES = 1_000_000
BLOCK_PIECES = 200_000


class _Index(dict):
    """Numbers pieces in order of first sight and lists the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = at = len(self)
        self.new.append(piece)
        return at


class PieceEncoder:
    """Encodes texts to ids through a bounded table of already encoded pieces."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._clear()

    def _clear(self) -> None:
        self._index = _Index()
        self._ids = np.zeros(1 << 20, dtype=np.uint32)
        self._start = np.zeros(1 << 18, dtype=np.int64)
        self._length = np.zeros(1 << 18, dtype=np.int32)
        self._used = 0

    def _learn(self) -> None:
        """Encode the pieces seen for the first time and append them to the table."""
        new, self._index.new = self._index.new, []
        ids = [e.ids for e in self._tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), dtype=np.int32, count=len(ids))
        flat = np.fromiter(chain.from_iterable(ids), dtype=np.uint32, count=int(lengths.sum()))
        first = len(self._index) - len(new)
        while self._used + len(flat) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while len(self._index) > len(self._length):
            self._start = np.concatenate([self._start, np.zeros_like(self._start)])
            self._length = np.concatenate([self._length, np.zeros_like(self._length)])
        self._ids[self._used:self._used + len(flat)] = flat
        self._length[first:len(self._index)] = lengths
        self._start[first:len(self._index)] = self._used + np.cumsum(lengths) - lengths
        self._used += len(flat)

    def _positions(self, pieces: list[str]) -> np.ndarray:
        """Table positions of the pieces; new ones are encoded in one call."""
        if len(self._index) > MAX_PIECES:
            self._clear()
        at = np.fromiter(map(self._index.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        if self._index.new:
            self._learn()
        return at

    def _blocks(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Piece positions and pieces per text, for about ``BLOCK_PIECES`` pieces at a time."""
        pieces: list[str] = []
        counts: list[int] = []
        for text in texts:
            if text:
                own = text.replace("\n", " ").split(" ")
                pieces += own
                counts.append(len(own))
            else:
                counts.append(0)
            if len(pieces) > BLOCK_PIECES:
                yield self._positions(pieces), np.array(counts)
                pieces, counts = [], []
        if counts:
            yield self._positions(pieces), np.array(counts)

    def counts(self, texts: Iterable[str | None]) -> np.ndarray:
        """Number of ids of each text; a null text has none."""
        parts = [_sums(self._length[at], counts) for at, counts in self._blocks(texts)]
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)

    def encode(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of (ids of several texts one after another, number of ids of each text)."""
        for at, counts in self._blocks(texts):
            length = self._length[at]
            shift = self._start[at] - (np.cumsum(length) - length)
            ids = self._ids[np.repeat(shift, length) + np.arange(int(length.sum()))]
            yield ids, _sums(length, counts)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``counts`` values."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """The worker's encoder of a vocabulary file, kept until the worker does other work."""
    return only(f"pieces of {tokenizer_file}", lambda: PieceEncoder(tokenizer_file))
