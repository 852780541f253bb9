"""Toxicity scores of whole documents by a recurrent network over word windows.

The network (see ``gru``) learns from a bounded sample of labelled documents and
scores all overlapping windows of every text. A document's score is the mean of its
``TOP_WINDOWS`` most toxic windows, however long it is, so one toxic passage counts as
much in a long text as in a short one. The level from which on a text is toxic is set on
that same score of whole texts.

A null text counts as an empty one, whose one empty window gets a score too. Only
the text enters a score. Repeated rows score alike, extra columns pass through,
and without labels of both kinds every score is that of the only kind seen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm import gru
from kassa.llm.frames import only, read_table

SAMPLE_DOCUMENTS = 3000  # labelled documents of either kind to learn from
OVERLAP = gru.WINDOW // 4  # words that neighbouring windows share
STRIDE = gru.WINDOW - OVERLAP
TOP_WINDOWS = 2          # a passage of a few sentences fills at least that many
JOINED = 25              # clean texts taken as one long one when the level is set
MAX_WORDS = 200_000      # remembered word inputs of a worker
BLOCK_WORDS = STRIDE * 8192


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept for measuring: a fifth of all, by its id's CRC-32."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> gru.Model:
    """Fit the network to at most ``documents`` labelled texts of either kind.

    The sample is fixed by a hash of the ids. Rows that ``held_out`` marks are left out.
    """
    chosen = labels.where(~held_out("doc_id")).where("doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
    picks = [chosen.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents) for kind in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(picks[0].union(picks[1])), "doc_id").select("toxic", "doc_id", "text")
    return fit(sorted((r.toxic, r.doc_id, r.text or "") for r in rows.collect()))


def _starts(words: int) -> np.ndarray:
    """Where the windows of a text begin; an empty text has one too."""
    return np.arange(0, max(1, words - OVERLAP), STRIDE)


def _worst(logits: np.ndarray) -> float:
    """The mean of the highest ``TOP_WINDOWS`` values, or of all if there are fewer."""
    n = min(TOP_WINDOWS, len(logits))
    return float(np.partition(logits, len(logits) - n)[-n:].mean())


def fit(rows: list[tuple[int, int, str]]) -> gru.Model:
    """Train on all windows of (label, document, text) rows.

    Every fifth document only serves to set the level at which a text counts as
    toxic: halfway between the two kinds, where fewest shares of either are wrong. Clean
    texts count alone and ``JOINED`` at a time, since a long text has to pass as well.
    """
    numbers: dict[str, int] = {}
    windows, owners = [], []
    for owner, (_, _, text) in enumerate(rows):
        own = np.array([numbers.setdefault(w, len(numbers)) for w in text.lower().split()] + [-1] * gru.WINDOW, dtype=np.int32)
        starts = _starts(len(own) - gru.WINDOW)
        windows.append(own[np.minimum(starts[:, None] + np.arange(gru.WINDOW), len(own) - 1)])
        owners.append(np.full(len(starts), owner))
    places = np.concatenate(windows) if rows else np.zeros((0, gru.WINDOW), dtype=np.int32)
    owner = np.concatenate(owners) if rows else np.zeros(0, dtype=np.int64)
    toxic = np.array([r[0] for r in rows]) == 1
    apart = owner % 5 == 0
    model = gru.train(list(numbers), places[~apart], toxic[owner[~apart]].astype(np.float32) if rows else np.zeros(0), owner[~apart])
    kept = np.arange(0, len(rows), 5)
    if len(np.unique(toxic[kept])) == 2:
        logits = model.all_logits(model.word_inputs(list(numbers)), places[apart])
        parts = np.split(logits, np.searchsorted(owner[apart], kept[1:]))
        clean = [part for part, bad in zip(parts, toxic[kept]) if not bad]
        bad = np.sort([_worst(part) for part, bad in zip(parts, toxic[kept]) if bad])
        alone = np.sort([_worst(part) for part in clean])
        joined = np.sort([_worst(np.concatenate(clean[k:k + JOINED])) for k in range(0, len(clean), JOINED)])
        cuts = np.unique(np.concatenate([alone, bad]))
        above = lambda scores: 1 - np.searchsorted(scores, cuts) / len(scores)
        wrong = above(alone) + above(joined) + np.searchsorted(bad, cuts) / len(bad)
        good = np.flatnonzero(wrong == wrong.min())
        below = cuts[max(0, good[0] - 1)]
        model.p["offset"] -= np.float32((below + cuts[good[-1]]) / 2)
    return model


class _Scorer:
    """Scores texts with a model; remembers the inputs of words already seen."""

    def __init__(self, model: gru.Model):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.inputs = np.zeros((1 << 16, gru.INPUTS), dtype=np.float32)

    def look_up(self, words: list[str]) -> np.ndarray:
        if len(self.numbers) > MAX_WORDS:
            self.clear()
        new = [w for w in dict.fromkeys(words) if w not in self.numbers]
        first = len(self.numbers)
        while first + len(new) > len(self.inputs):
            self.inputs = np.concatenate([self.inputs, np.zeros_like(self.inputs)])
        self.inputs[first:first + len(new)] = self.model.word_inputs(new)
        self.numbers.update(zip(new, range(first, first + len(new))))
        return np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64, count=len(words))

    def windows(self, words: list[str], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Logits of the windows at ``starts`` that stop at ``ends`` or when full."""
        used, at = np.unique(self.look_up(words), return_inverse=True)
        places = starts[:, None] + np.arange(gru.WINDOW)
        rows = np.where(places < ends[:, None], np.append(at, -1)[np.minimum(places, len(words))], -1)
        return self.model.all_logits(self.inputs[used], rows)

    def score(self, texts: Sequence) -> np.ndarray:
        """Scores between 0 and 1; texts are read one by one, in blocks of about ``BLOCK_WORDS`` words."""
        found: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
        words: list[str] = []
        pieces: list[tuple[int, int, int]] = []  # text, from, to

        def flush() -> None:
            starts, ends, owner = [], [], []
            for k, a, b in pieces:
                own = a + _starts(b - a)
                starts.append(own)
                ends.append(np.full(len(own), b))
                owner += [(k, len(own))]
            logits = self.windows(words, np.concatenate(starts), np.concatenate(ends))
            at = 0
            for k, n in owner:
                found[k].append(logits[at:at + n])
                at += n
            words.clear()
            pieces.clear()

        for k, text in enumerate(texts):
            own = (text.as_py() or "").lower().split()
            # A long text is read in stretches that overlap like windows do.
            for a in range(0, max(1, len(own) - OVERLAP), BLOCK_WORDS):
                part = own[a:a + BLOCK_WORDS + OVERLAP]
                pieces.append((k, len(words), len(words) + len(part)))
                words += part
                if len(words) >= BLOCK_WORDS:
                    flush()
        if pieces:
            flush()
        top = np.array([_worst(np.concatenate(parts)) for parts in found])
        return 1 / (1 + np.exp(-np.clip(top, -30, 30)))


def scored(docs: DataFrame, model: gru.Model, text_col: str = "text", keep: list[str] | None = None, name: str = "toxicity") -> DataFrame:
    """The columns ``keep`` (all by default) of each row, and its score in the column ``name``."""
    columns = docs.columns if keep is None else keep
    if name in columns:
        raise ValueError(f"the rows have a column {name!r} already; choose another name for the score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select(*(F.col(f"`{c}`") for c in columns)).schema.add(name, "double")
    sent = columns if text_col in columns else [*columns, text_col]
    at = sent.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = only("toxicity words", lambda: _Scorer(shared.value))
        scorer.model = shared.value
        scorer.clear()
        for batch in batches:
            scores = scorer.score(batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(columns)], pa.array(scores, pa.float64())], [*columns, name])

    return docs.select(*(F.col(f"`{c}`") for c in sent)).mapInArrow(score, schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict of every document, marked where its label was not learnt from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scores = scored(docs, learn(docs, read_table(spark, data_dir, "labels")), keep=["doc_id"])
    return scores.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
