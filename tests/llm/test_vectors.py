"""Vector codes and neighbour search against brute force on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kassa.llm.neighbours import nearest
from kassa.llm.vector_codes import codebooks_digest, compressed, nearest_entries

ODD = [None, [], [1.0], [None] * 8, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7]
SCHEMA = "vec_id long, embedding array<float>, score string, code string"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 8))
    return (centres[draw.integers(0, 6, 400)] + draw.normal(size=(400, 8)) * 0.3).astype(np.float32)


def _table(spark, vectors, more=()):
    rows = [(k, [float(x) for x in v], "mine", "mine") for k, v in enumerate(vectors)]
    rows += [(1000 + k, v, None, None) for k, v in enumerate([*ODD, *more])]
    return spark.createDataFrame(rows, SCHEMA)


def _fitted(vectors, parts, entries, rounds):
    """Codebooks, codes and errors from all distances at once."""
    whole = np.floor(1024 * vectors.astype(float)).astype(np.int64)
    split = whole.reshape(len(whole), parts, -1)
    books = split[:entries].copy()
    for last in [False] * rounds + [True]:
        distances = ((split[:, None] - books[None]) ** 2).sum(axis=-1)  # vector, entry, part
        codes, errors = distances.argmin(axis=1), distances.min(axis=1)
        if last:
            return books.transpose(1, 0, 2), codes, errors.sum(axis=1)
        for part in range(parts):
            for entry in np.unique(codes[:, part]):
                members = split[codes[:, part] == entry, part]
                books[entry, part] = members.sum(axis=0) // len(members)


@pytest.mark.parametrize("parts", [2, 4])
def test_codes_match_brute_force(spark, vectors, parts):
    codes, books = compressed(_table(spark, vectors), parts=parts, entries=16, rounds=3)
    expected, numbers, errors = _fitted(vectors, parts, 16, 3)
    assert np.array_equal(books, expected) and codebooks_digest(books) == codebooks_digest(expected)
    got = {r.vec_id: (r.code, r.error) for r in codes.collect()}
    assert got == {k: ("".join(f"{c:02x}" for c in numbers[k]), errors[k]) for k in range(len(vectors))}


def test_codes_of_odd_vectors(spark):
    rows = [(1, [3e38, -3e38, 0.5]), (2, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.0]), (None, [1.0, 2.0, 3.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    codes, books = compressed(table)  # three components in four parts, fewer vectors than entries
    assert codes.count() == 4 and books.shape == (4, 3, 1) and codes.where("error > 0").count() == 0
    assert compressed(table.limit(0))[0].count() == 0


def test_nearest_entry_ties_go_to_the_lower_one():
    codes, errors = nearest_entries(np.array([[0], [10**8]]), np.array([[[1], [-1], [1]]]))
    assert codes[:, 0].tolist() == [0, 0] and errors[:, 0].tolist() == [1, (10**8 - 1) ** 2]


def test_neighbours_match_brute_force(spark, vectors):
    copies = [[float(x) for x in vectors[0]]] * 30
    table = _table(spark, vectors, [[0.0] * 8, *copies])
    rows = nearest(table.union(table.where("vec_id = 3")), F.col("vec_id") % 10 == 0, 7, shard_vectors=150, block_queries=16).collect()
    ids = np.concatenate([np.arange(len(vectors)), 1000 + len(ODD) + 1 + np.arange(30)])
    exact = np.vstack([vectors, np.array(copies, dtype=np.float32)]).astype(float)
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == {i for i in ids.tolist() if i % 10 == 0}
    hits = []
    for query, answers in found.items():
        scores = (exact * exact[ids == query][0]).sum(axis=1)
        assert [a[0] for a in answers] == list(range(1, 8)) and query not in [a[1] for a in answers]
        assert all(score == pytest.approx(scores[ids == i][0], abs=1e-12) for _, i, score in answers)
        assert [(-s, i) for _, i, s in answers] == sorted((-s, i) for _, i, s in answers)
        best = [i for i in ids[np.lexsort((ids, -scores))] if i != query][:7]
        hits.append(len({a[1] for a in answers} & set(best)) / 7)
    assert np.mean(hits) > 0.95


def test_few_or_no_neighbours(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [5.0, 1.0]), (2, [-1.0, 0.0]), (None, [1.0, 1.0])], "vec_id long, embedding array<double>")
    got = nearest(table, F.col("vec_id") == 0, 20).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 5.0), (0, 2, 2, -1.0)]
    assert nearest(table.where("vec_id = 0"), F.lit(True), 20).count() == 0
    assert nearest(table.limit(0), F.lit(True), 20).count() == 0
