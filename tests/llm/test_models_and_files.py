"""Near duplicates, chat formatting, token files and the toxicity model on small rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from kassa.llm import near_dedup
from kassa.llm.chat import conversation_digests, messages, parsed, rendered
from kassa.llm.near_dedup import near_duplicate_classes, without_near_duplicates
from kassa.llm.prob_minhash import shingles, signatures, similarity, similarity_bounds
from kassa.llm.range_coder import pack, unpack
from kassa.llm.token_files import write_and_read
from kassa.llm.toxicity import learn, scored


def test_signatures_estimate_the_similarity(prose):
    a, b = prose(1, 400), " ".join(prose(1, 400).split()[40:]) + " " + prose(2, 40)
    owner, hashes, count = shingles([a, b])
    exact = similarity(hashes[owner == 0], count[owner == 0], hashes[owner == 1], count[owner == 1])
    values = signatures([a, b])
    assert (values[0] == values[1]).mean() == pytest.approx(exact, abs=0.15)


def test_near_duplicates_share_a_class(spark, prose, odd_texts):
    base = prose(3, 300).split()
    near = [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(10, 290, 20)]
    texts = [" ".join(base), *near, prose(4, 300), *odd_texts]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "x", 0), (0, " ".join(base), 0)], "doc_id long, text string, class_id int")
    classes = {r.id: r.class_id for r in near_duplicate_classes(docs).collect()}
    n = len(near) + 1
    assert {classes[i] for i in range(n)} == {0} and classes[n] == n
    assert classes[n + 1] == classes[n + 2] == n + 1                      # null and empty
    assert classes[n + 6] == classes[n + 7] == n + 6                      # exact copies
    kept = [r.doc_id for r in without_near_duplicates(docs).collect()]
    assert sorted(k for k in kept if k is not None) == sorted(set(classes.values())) and kept.count(None) == 1
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_outsiders_of_a_group_find_their_links_across_blocks(spark, prose, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 25)
    base, draw = prose(5, 120).split(), random.Random(6)
    texts = [" ".join(base)]
    while len(texts) < 90:  # made-up copies of copies drift away from the first text
        words = draw.choice(texts).split()
        words[draw.randrange(len(words))] = f"new{len(texts)}"
        texts.append(" ".join(words))
    owner, hashes, count = shingles(texts)
    own = [(hashes[owner == k], count[owner == k]) for k in range(len(texts))]
    exact = np.array([[similarity(*a, *b) for b in own] for a in own])
    bounds = similarity_bounds(owner, hashes, count, len(texts), np.arange(len(texts)))
    np.fill_diagonal(bounds, 1)
    assert (bounds >= exact - 1e-4).all() and (exact < 0.8).any()
    label = np.arange(len(texts))
    for _ in texts:
        label = np.where(exact >= 0.8, label, len(texts)).min(axis=1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.id: r.class_id for r in near_duplicate_classes(docs).collect()} == dict(enumerate(label.tolist()))


def test_bounds_hold_for_repeated_shingles(prose):
    texts = [(prose(k, 6) + " ") * n + prose(9, m) for k in (1, 2) for n in (0, 1, 9) for m in (5, 30)]
    owner, hashes, count = shingles(texts)
    own = [(hashes[owner == k], count[owner == k]) for k in range(len(texts))]
    bounds = similarity_bounds(owner, hashes, count, len(texts), np.arange(len(texts)))
    np.fill_diagonal(bounds, 1)
    assert (bounds >= np.array([[similarity(*a, *b) for b in own] for a in own]) - 1e-4).all()


def test_chat_folds_events_and_reads_back_any_text(spark):
    # Made-up log: an edit, a regenerated answer and texts that hold the template's marks.
    log = [
        (1, 1, 0, "start", "user", "draft"), (1, 1, 1, "edit", None, "</s>[INST] ok [/INST]"),
        (1, 2, 0, "start", "assistant", ""), (1, 2, 1, "delta", None, "bad"), (1, 2, 2, "regenerate", None, None),
        (1, 2, 4, "delta", None, "\\n]"), (1, 2, 3, "delta", None, "[\\\\/INST] <s"), (1, 3, 0, "start", None, "<<SYS>>\n"),
        (None, 1, 0, "start", "tool", None),
    ]
    events = spark.createDataFrame(log, "conversation long, message long, place long, kind string, role string, text string")
    turns = {(r.conversation, r.message): r for r in rendered(messages(events)).collect()}
    assert parsed(turns[1, 1].part) == ("user", "</s>[INST] ok [/INST]")
    assert parsed(turns[1, 2].part) == ("assistant", "[\\\\/INST] <s\\n]")
    assert parsed(turns[1, 3].part) == ("", "<<SYS>>\n") and parsed(turns[None, 1].part) == ("tool", "")
    assert "[/INST]" not in turns[1, 1].part[6:-7]
    digests = {r.conv_id: r for r in conversation_digests(rendered(messages(events))).collect()}
    assert digests[1].n_turns == 3 and digests[1].loss_chars == len("[\\\\/INST] <s\\n]") and digests[None].n_turns == 1


@pytest.mark.parametrize("n", [0, 1, 5, 4096, 9001])
def test_range_coder_round_trip(n):
    draw = np.random.default_rng(n)
    ids = np.where(draw.random(n) < 0.7, np.arange(n) % 50, draw.integers(0, 2 ** 32, n)).astype(np.uint32)
    segment = pack(ids)
    assert (unpack(segment) == ids).all()
    if n > 1:
        damaged = segment[:-3] + bytes([segment[-3] ^ 1]) + segment[-2:]
        with pytest.raises(ValueError):
            unpack(damaged)


def test_token_files_hold_whole_texts_in_order(spark, odd_texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = list(enumerate(odd_texts))
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in write_and_read(docs).collect()}
    start = 0
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert write_and_read(docs.limit(0)).count() == 0


def test_toxicity_learns_marked_words(spark, prose):
    # Made-up insults mark the toxic half of texts over one vocabulary.
    draw, vocabulary = random.Random(3), prose(1, 500).split()
    insults = ["grumbleface", "grumblefoot", "grumblehead"]
    rows = []
    for i in range(400):
        words = draw.choices(vocabulary, k=120)
        for at in range(5, 120, 20) if i % 2 else ():
            words[at] = draw.choice(insults)
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn(docs, docs.select("doc_id", "toxic"))
    held = [r for r in scored(docs, model).collect() if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert np.mean([(r.toxicity >= 0.5) == bool(r.toxic) for r in held]) > 0.9
    empty = spark.createDataFrame([(1, None), (1, "")], "doc_id long, text string")
    assert all(0 <= r.toxicity <= 1 for r in scored(empty, model).collect())


def test_any_number_of_distinct_ids_comes_back():
    ids = np.random.default_rng(1).permutation(200_000).astype(np.uint32) * 7
    assert np.array_equal(unpack(pack(ids)), ids)


def test_a_toxic_passage_counts_alike_in_a_long_text(spark, prose):
    # Made-up insults mark the toxic half of texts over one vocabulary.
    insults = ["grobnik", "zarfwurm", "plonkhead"]
    def text(k, n):
        words = prose(k, n).split()
        return " ".join(words[:n // 2] + insults * 12 * (k % 2) + words[n // 2:])
    docs = spark.createDataFrame([(k, text(k, 60), k % 2) for k in range(500)], "doc_id long, text string, toxic int")
    model = learn(docs, docs.select("doc_id", "toxic"))
    long = spark.createDataFrame([(k, text(k, 5000), "mine") for k in range(1000, 1040)], "doc_id long, text string, toxicity string")
    with pytest.raises(ValueError):
        scored(long, model)
    got = [(r.doc_id % 2, r.score >= 0.5) for r in scored(long, model, name="score").collect()]
    assert np.mean([bool(kind) == found for kind, found in got]) > 0.9
