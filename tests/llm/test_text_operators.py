"""Operators on single texts and lines, against brute force on small rows."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kassa.llm.decontamination import overlaps, without_benchmark_passages
from kassa.llm.line_dedup import without_repeated_passages
from kassa.llm.mixing import balanced_rates, mix_plan, repeated_documents
from kassa.llm.quality import judged
from kassa.llm.token_counts import encoded_lengths, length_histogram
from kassa.llm.url_filter import filter_urls, rule_table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    words = WORDS.findall(text or "")
    grams = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if grams[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_quality_counts_match_brute_force(spark, odd_texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd_texts)], "doc_id long, text string, kept string")
    rows = judged(docs).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(odd_texts[r.doc_id])
        assert not (r.base_failed and r.kept)
    assert judged(docs.limit(0)).count() == 0


def test_url_rules_prefer_the_longest(spark):
    expected = {
        "https://www.a.net/x": "net/", "http://b.EXAMPLE.net/en/1?q": "example.net/en/", "http://net": None,
        "http://example.com/de/": "example.com/de/", "http://example.com/den": None, "https://x.org/fr/a#b": "org/fr/",
        "no-scheme.net/": None, None: None, "http://notnet/": None, "a://b.net/c://d.org/fr/": "net/",
    }
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(expected)] * 2, "page_id long, url string, rule string")
    rows = filter_urls(pages, rule_table(spark)).collect()
    assert len(rows) == 2 * len(expected)
    assert {r.url: r.rule for r in rows} == expected
    none = filter_urls(pages, rule_table(spark).limit(0)).select("rule", "verdict").distinct().collect()
    assert [tuple(r) for r in none] == [(None, "allow")]


def test_repeated_passages_go_but_their_first_copy_stays(spark, odd_texts):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\ny", "a\nb", "a\nb", "r\nr\nr\nr\nr", *odd_texts]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_lines long")
    got = {r.doc_id: r.text for r in without_repeated_passages(docs).collect()}
    assert [got[i] for i in range(5)] == ["a\nb\nc\nd", "x\ny", "a\nb", "", "r\nr\nr"]
    assert got[5] is None and got[10] == odd_texts[5] and got[11] == ""
    assert without_repeated_passages(docs.limit(0)).count() == 0


def test_copied_passages_go_from_documents_that_are_copied_themselves(spark):
    texts = ["a\nb\nc", "x\na\nb\nc\ny", "x\na\nb\nc\ny"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_repeated_passages(docs).collect()} == {0: "a\nb\nc", 1: "x\ny", 2: ""}


def test_benchmark_passages_are_found_despite_substitutions(spark, prose):
    item = prose(7, 40).split()
    changed = [w if i % 9 != 4 else "zzz" for i, w in enumerate(item)]
    texts = [prose(1, 50) + " " + " ".join(item), " ".join(changed).upper(), prose(2, 300), None, "", " ".join(item)]
    docs = spark.createDataFrame([(i, t, "e") for i, t in enumerate(texts)], "doc_id long, text string, item string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (1, " ".join(item))], "item_id long, text string")
    found = {r.id: r for r in overlaps(docs, bench).collect()}
    assert set(found) == {0, 1, 5} and found[0].doc_start == 50 and found[5].equal == 40
    assert {r.doc_id for r in without_benchmark_passages(docs, bench).collect()} == {2, 3, 4}
    assert without_benchmark_passages(docs, bench.limit(0)).count() == len(texts)


def test_benchmark_passages_are_found_in_part_and_with_words_put_in_or_left_out(spark, prose):
    item, short, around = prose(7, 50).split(), prose(8, 15).split(), prose(9, 60)
    quotes = [item[18:31], item[:13], item[:25] + ["zzz"] + item[25:], item[:25] + item[26:], short[:7] + ["zzz"] + short[7:],
              item[:12] + prose(3, 26).split() + item[38:], item[20:28], short[:6]]
    docs = spark.createDataFrame([(i, f"{around} {' '.join(q)} {around}") for i, q in enumerate(quotes)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id long, text string")
    found = {r.id: r for r in overlaps(docs, bench).collect()}
    assert set(found) == {0, 1, 2, 3, 4, 5}
    assert (found[0].doc_start, found[0].item_start, found[0].equal) == (60, 18, 13)
    assert (found[2].equal, found[3].equal) == (50, 49)


def test_every_place_of_a_document_is_compared_with_every_mask(spark, prose):
    item, around = prose(7, 12).split(), prose(9, 21).split()
    # Only the first mask at the item's third word ignores both of the replaced words.
    altered = [w if i not in (4, 7) else "zzz" for i, w in enumerate(item)]
    docs = spark.createDataFrame([(n, " ".join(around[:n] + altered)) for n in (20, 21)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.id for r in overlaps(docs, bench).collect()} == {20, 21}


def test_mix_meets_targets_with_whole_copies(spark):
    draw = np.random.default_rng(5)
    rows = [(i, [None, "a", "b", "c"][i % 4] if i % 3 else "a", int(draw.integers(0, 400))) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "id long, source string, size long")
    plan = mix_plan(sizes).collect()
    taken, target = defaultdict(int), {}
    for r in plan:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(r[2] for r in rows))
    assert all(taken[s] == pytest.approx(target[s], rel=0.01) for s in target)
    assert sorted(map(str, plan)) == sorted(map(str, mix_plan(sizes).collect()))
    assert mix_plan(sizes.limit(0)).count() == 0


def test_two_margins_are_balanced_together(spark):
    cells = spark.createDataFrame(
        [("a", "x", 100, 150.0, 90.0), ("a", "y", 50, 150.0, 160.0), ("b", "x", 30, 100.0, 90.0), ("b", "y", 120, 100.0, 160.0)],
        "source string, lang string, words long, by_source double, by_lang double")
    rows = balanced_rates(cells, {"source": "by_source", "lang": "by_lang"}).collect()
    for group, goal in (("source", "by_source"), ("lang", "by_lang")):
        sums = defaultdict(float)
        for r in rows:
            sums[r[group]] += r.words * r.rate
        assert all(sums[r[group]] == pytest.approx(r[goal], rel=1e-6) for r in rows)


def test_rates_solve_the_dual_of_every_source(spark):
    sizes = {"a": [5, 40, 40, 900], "b": [10, 300], "c": [7, 7, 2000]}
    targets = {"a": 1700.0, "b": 80.0, "c": 3 * 2014.0}
    cells = spark.createDataFrame([(s, n, targets[s]) for s, own in sizes.items() for n in own], "source string, words long, target double")
    rates = {(r.source, r.words): r.rate for r in balanced_rates(cells, {"source": "target"}).collect()}
    for source, own in sizes.items():
        low, high = -20.0, 20.0  # bisection of the one unknown
        rate = lambda tilt, n: 3 / (1 + 2 * np.exp(np.clip(-tilt * n, -700, 700)))
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if sum(n * rate(middle, n) for n in own) < targets[source] else (low, middle)
        assert [rates[source, n] for n in own] == pytest.approx([rate(low, n) for n in own], abs=1e-3)


def test_margins_that_cannot_be_met_together_are_refused(spark, monkeypatch):
    monkeypatch.setattr("kassa.llm.mixing.FITTING_ROUNDS", 3)
    cells = spark.createDataFrame([("a", "x", 100, 150.0, 90.0)], "source string, lang string, words long, by_source double, by_lang double")
    with pytest.raises(ValueError, match="source, lang"):
        balanced_rates(cells, {"source": "by_source", "lang": "by_lang"})


def test_mixed_corpus_keeps_columns_and_repeated_rows(spark, odd_texts):
    docs = spark.createDataFrame([(i % 9, t, None, 1) for i, t in enumerate(odd_texts)], "doc_id long, text string, source string, copies int")
    out = repeated_documents(docs)
    assert out.columns == docs.columns and out.count() > 0


def test_length_histogram_answers_every_limit(spark, odd_texts):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    lengths = encoded_lengths(spark.createDataFrame([(t,) for t in odd_texts], "text string"), tokenizer)
    own = np.array([r.length for r in lengths.collect()])
    for r in length_histogram(lengths).collect():
        fits = own <= r.length
        assert (r.documents_within, r.tokens_within) == (fits.sum(), own[fits].sum())
        assert r.truncated_tokens == np.minimum(own, r.length).sum()
        assert r.share_within == pytest.approx(fits.mean())
