"""A small bidirectional gated recurrent classifier of word windows, in numpy.

A word's input is the mean of trained vectors for the word itself and for its
character n-grams, so unseen forms of a known stem still carry its meaning. Two
recurrent passes read a window in both directions, attention pools their states,
and a linear layer gives the window's logit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

WINDOW = 32          # words of a window
INPUTS = 8           # size of a word's input
STATES = 8           # size of a recurrent state, per direction
BUCKETS = 1 << 15    # trained vectors; the lower half for words, the upper for n-grams
GRAMS = (3, 5)
CHUNK_WORDS = 20_000  # words whose n-grams are held in memory at a time
_MIX = np.uint64(0x9E3779B97F4A7C15)


def features(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words one after another, and how many each word has.

    A word has one bucket for itself and one per character n-gram, its borders
    counting as characters.
    """
    parts = [_features(words[k:k + CHUNK_WORDS]) for k in range(0, len(words), CHUNK_WORDS)]
    if not parts:
        return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _features(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    text = "".join(f"\x02{w}\x03" for w in words)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    length = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
    end = np.cumsum(length)
    owner = np.repeat(np.arange(len(words)), length)
    left = end[owner] - np.arange(len(points))  # characters from here to the word's end
    buckets, owners = [], []
    rolling = np.zeros(len(points), dtype=np.uint64)
    for n in range(1, max(GRAMS) + 1):
        shifted = np.zeros_like(points)
        shifted[:len(points) - n + 1] = points[n - 1:]
        rolling = (rolling ^ shifted) * _MIX
        rolling ^= rolling >> np.uint64(29)
        if n in GRAMS:
            fits = left >= n
            buckets.append((rolling[fits] >> np.uint64(40)) % (BUCKETS // 2) + BUCKETS // 2)
            owners.append(owner[fits])
    weight = (points + np.uint64(7)) * (np.arange(len(points), dtype=np.uint64) - np.repeat(end - length, length).astype(np.uint64) + np.uint64(1)) * _MIX
    weight ^= weight >> np.uint64(31)
    whole = np.add.reduceat(weight * _MIX, end - length) if len(words) else weight
    buckets.append((whole >> np.uint64(40)) % (BUCKETS // 2))
    owners.append(np.arange(len(words)))
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(buckets)[order].astype(np.int32), np.bincount(owners, minlength=len(words))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * 0.5) * 0.5 + 0.5


def _sum_by(index: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sums of ``rows`` by their index, one row for each index below ``size``."""
    return np.stack([np.bincount(index, column, size) for column in rows.T], axis=1).astype(np.float32)


def _means(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Means of consecutive runs of ``counts`` rows, each at least one row long."""
    if not len(counts):
        return np.zeros((0, rows.shape[1]), dtype=np.float32)
    return np.add.reduceat(rows, np.cumsum(counts) - counts) / counts[:, None].astype(np.float32)


class Model:
    """Parameters, and the logits of windows given as rows of word numbers."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        size = lambda *shape, scale: draw.normal(0, scale, shape).astype(np.float32)
        self.p = {
            "vectors": size(BUCKETS, INPUTS, scale=0.3),
            "inputs": size(2, INPUTS, 3 * STATES, scale=0.4),
            "bias": np.zeros((2, 1, 3 * STATES), dtype=np.float32),
            "states": size(2, STATES, 3 * STATES, scale=0.3),
            "attention": size(2 * STATES, scale=0.3),
            "output": size(2 * STATES, scale=0.3),
            "offset": np.zeros(1, dtype=np.float32),
        }

    def word_inputs(self, words: Sequence[str]) -> np.ndarray:
        """The inputs of words, one row each."""
        inputs = np.zeros((len(words), INPUTS), dtype=np.float32)
        for k in range(0, len(words), CHUNK_WORDS):
            buckets, counts = features(words[k:k + CHUNK_WORDS])
            inputs[k:k + CHUNK_WORDS] = _means(self.p["vectors"][buckets], counts)
        return inputs

    def all_logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """``logits`` of any number of windows, a few at a time so that they stay in cache."""
        parts = [self.logits(inputs, windows[k:k + 1024]) for k in range(0, len(windows), 1024)]
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.float32)

    def logits(self, inputs: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """One logit per row of ``windows``: numbers of rows of ``inputs``, -1 as filling.

        With ``keep`` the values that the gradients need are left in it.
        """
        p, n = self.p, len(windows)
        padded = np.vstack([inputs, np.zeros((1, INPUTS), dtype=np.float32)])
        gates = padded @ p["inputs"] + p["bias"]  # per direction and word
        both = np.stack([windows, windows[:, ::-1]])
        h = np.zeros((2, n, STATES), dtype=np.float32)
        states = np.empty((2, WINDOW, n, STATES), dtype=np.float32)
        steps = []
        x = np.empty((2, n, 3 * STATES), dtype=gates.dtype)
        for t in range(WINDOW):
            gates[0].take(both[0, :, t], 0, x[0], "wrap")
            gates[1].take(both[1, :, t], 0, x[1], "wrap")
            u = h @ p["states"]
            zr = _sigmoid(x[..., :2 * STATES] + u[..., :2 * STATES])
            z, r = zr[..., :STATES], zr[..., STATES:]
            c = np.tanh(x[..., 2 * STATES:] + r * u[..., 2 * STATES:])
            if keep is not None:
                steps.append((h, z, r, c, u[..., 2 * STATES:]))
            h = c + z * (h - c)
            states[:, t] = h
        read = np.concatenate([states[0], states[1, ::-1]], axis=-1)  # place, window, state
        energy = read @ p["attention"]
        energy[(windows < 0).T & (windows >= 0).any(axis=1)] = -1e9
        share = np.exp(energy - energy.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tnk->nk", share, read)
        if keep is not None:
            keep.update(padded=padded, both=both, steps=steps, read=read, share=share, pooled=pooled)
        return pooled @ p["output"] + p["offset"][0]

    def gradients(self, keep: dict, error: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the parameters but ``vectors``, and those of the word inputs."""
        p, read, share = self.p, keep["read"], keep["share"]
        g = {"output": keep["pooled"].T @ error, "offset": error.sum(keepdims=True)}
        pooled = error[:, None] * p["output"]
        shares = np.einsum("tnk,nk->tn", read, pooled)
        energy = share * (shares - (share * shares).sum(axis=0))
        g["attention"] = np.einsum("tn,tnk->k", energy, read)
        read = share[..., None] * pooled + energy[..., None] * p["attention"]
        outer = np.stack([read[..., :STATES], read[::-1, :, STATES:]])
        entering = np.empty((2, WINDOW, len(error), 3 * STATES), dtype=np.float32)
        g["states"] = np.zeros_like(p["states"])
        h = np.zeros_like(outer[:, 0])
        for t in reversed(range(WINDOW)):
            before, z, r, c, uc = keep["steps"][t]
            h = h + outer[:, t]
            c_in = h * (1 - z) * (1 - c * c)
            zr = np.concatenate([h * (before - c) * z * (1 - z), c_in * uc * r * (1 - r)], axis=-1)
            own = np.concatenate([zr, c_in * r], axis=-1)
            entering[:, t] = np.concatenate([zr, c_in], axis=-1)
            g["states"] += before.transpose(0, 2, 1) @ own
            h = h * z + own @ p["states"].transpose(0, 2, 1)
        rows = len(keep["padded"])
        gates = np.stack([
            _sum_by(keep["both"][d].T.reshape(-1) % rows, entering[d].reshape(-1, 3 * STATES), rows) for d in (0, 1)])
        g["inputs"] = keep["padded"].T @ gates
        g["bias"] = gates.sum(axis=1, keepdims=True)
        return g, (gates @ p["inputs"].transpose(0, 2, 1)).sum(axis=0)[:-1]


def train(
    words: Sequence[str], windows: np.ndarray, labels: np.ndarray, owners: np.ndarray,
    steps: int = 500, batch: int = 128, seed: int = 1,
) -> Model:
    """Fit a model to windows, given as numbers of ``words`` with -1 as filling.

    ``owners`` numbers each window's document in ascending order. Every document is drawn as
    often as any other. A window has the label of its document, yet a toxic document also
    has harmless windows. In the second half of the steps, those that the model finds
    harmless are therefore left out, and half of the clean windows are ones it finds toxic:
    a long text is judged by its worst windows, so these must be right.
    """
    model = Model(seed)
    draw = np.random.default_rng(seed)
    groups = [np.flatnonzero(labels == k) for k in (0, 1)]
    if not all(map(len, groups)):  # one class only: its share is all there is to learn
        model.p["output"][:] = 0
        model.p["offset"][:] = 6 if len(groups[1]) else -6
        return model
    hard, toxic = groups
    buckets, counts = features(words)
    starts = np.cumsum(counts) - counts
    first = {k: np.zeros_like(v) for k, v in model.p.items()}
    second = {k: np.zeros_like(v) for k, v in model.p.items()}
    for step in range(1, steps + 1):
        if step in (steps // 2, steps * 3 // 4):
            toxic, hard = _telling(model, words, windows, groups, draw)
        rows = np.concatenate([_drawn(draw, group, owners, batch * part // 8) for group, part in (
            (groups[0], 3), (hard, 3), (toxic, 2))])
        used, at = np.unique(windows[rows], return_inverse=True)
        at = at.reshape(len(rows), -1) - (used[0] < 0)
        used = used[used >= 0]
        each = counts[used]
        own = np.repeat(starts[used] - (np.cumsum(each) - each), each) + np.arange(each.sum())
        keep: dict = {}
        inputs = _means(model.p["vectors"][buckets[own]], each)
        error = (_sigmoid(model.logits(inputs, at, keep)) - labels[rows]).astype(np.float32) / len(rows)
        g, inputs = model.gradients(keep, error)
        g["vectors"] = _sum_by(buckets[own], np.repeat(inputs / each[:, None], each, axis=0), BUCKETS)
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, v in model.p.items():
            first[k] += 0.1 * (g[k] - first[k])
            second[k] += 0.01 * (g[k] ** 2 - second[k])
            v -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
    return model


def _drawn(draw: np.random.Generator, group: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """``n`` windows of a group: a document by chance, then one of its windows."""
    first = np.flatnonzero(np.r_[True, np.diff(owners[group]) > 0])
    count = np.diff(np.r_[first, len(group)])
    document = draw.integers(0, len(first), n)
    return group[first[document] + (draw.random(n) * count[document]).astype(np.int64)]


def _telling(
    model: Model, words: Sequence[str], windows: np.ndarray, groups: list[np.ndarray], draw: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """The toxic windows that score above nearly all clean ones (all of them if few do), and
    the clean ones that score highest."""
    inputs = model.word_inputs(words)
    some = np.sort(draw.permutation(groups[0])[:30_000])
    clean = model.all_logits(inputs, windows[some])
    toxic = model.all_logits(inputs, windows[groups[1]])
    telling = groups[1][toxic > np.quantile(clean, 0.98)]
    return (telling if len(telling) * 10 > len(toxic) else groups[1]), some[clean >= np.quantile(clean, 0.95)]
