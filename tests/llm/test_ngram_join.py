"""Near-duplicate groups against a brute-force comparison of all pairs of small texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from boxrate.llm import ngram_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> set:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(docs: list[tuple]) -> dict:
    sets = {i: shingles(text) for i, text in docs}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def sample_texts() -> list[tuple]:
    """Made-up texts: copies with growing numbers of changed words, a common passage, and odd rows."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=40)
    texts = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([6, 8, 30, 90, 200]))
        for changes in range(8):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [" ".join(passage + rng.choices(vocabulary, k=n)) for n in (2, 4, 10, 10, 60, 60, 60) for _ in range(4)]
    texts += [None, "", " \t\n", "one", "One", "one two", "one two three four", "ONE two\nthree  four", "é É é é é é", "x " * 4000, "x " * 5]
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.fixture(params=[False, True], ids=["rare", "frequent"])
def frequency(request, monkeypatch):
    """With True, every shingle counts as frequent, so that all are indexed in pairs."""
    if request.param:
        monkeypatch.setattr(ngram_join, "_frequent_cells", lambda profile: np.arange(1, (1 << ngram_join.CELL_BITS) + 1) % 50 + 1)


def test_groups_equal_brute_force(spark, frequency):
    docs = sample_texts()
    frame = spark.createDataFrame([(i, t, "extra") for i, t in docs], "doc_id long, text string, component_id string").repartition(5)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(frame).collect()}
    assert found == brute_groups(docs)


@pytest.mark.parametrize("block", [1 << 16, 300], ids=["whole", "blocks"])
def test_large_groups_that_resemble_each_other(spark, monkeypatch, block):
    """Two groups of copies with a common half stay apart, a third is tied to the first by one document, and single texts lie close to each."""
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    rng = random.Random(11)
    vocabulary = [f"v{i}" for i in range(2000)]
    common, first, second = (rng.choices(vocabulary, k=n) for n in (60, 60, 60))
    third = common + first[:40] + rng.choices(vocabulary, k=20)
    texts = []
    for base, changes, n in ((common + first, 1, 40), (common + second, 1, 30), (third, 1, 25), (common + first[:50] + third[110:], 0, 1), (common + first, 6, 60), (third, 4, 30)):
        for _ in range(n):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    groups = brute_groups(docs)
    assert len({group for _, group in groups.values()}) > 10
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == groups


def test_crowds_around_a_passage_give_few_pairs(spark, monkeypatch):
    """Made-up texts that share most of a passage, of which few are similar: they are not all paired with each other."""
    rng = random.Random(5)
    vocabulary = [f"u{i}" for i in range(5000)]
    passage = rng.choices(vocabulary, k=80)
    texts = [" ".join(passage + rng.choices(vocabulary, k=20)) for _ in range(150)]
    texts += [" ".join([*text.split()[:-k], *rng.choices(vocabulary, k=k)]) for k, text in zip((5, 8, 12, 16), texts)]
    rng.shuffle(texts)
    docs, compared, similar = list(enumerate(texts)), [], ngram_join._similar
    monkeypatch.setattr(ngram_join, "_similar", lambda pairs, docs: compared.append(pairs.count()) or similar(pairs, docs))
    found = ngram_join.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_groups(docs)
    assert sum(compared) < 10 * len(docs)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = "a b c d e f g"
    frame = spark.createDataFrame([(5, text), (5, text), (2, text), (None, text)], "doc_id long, text string")
    assert sorted(map(tuple, ngram_join.near_duplicates(frame).collect())) == [(2, 3, 2), (5, 3, 2), (5, 3, 2)]
    assert ngram_join.near_duplicates(frame.limit(0)).collect() == []


def test_one_document_of_each_group_stays(spark):
    frame = spark.createDataFrame([(1, "a b c d e f", 7), (2, "A b c d e f", 8), (3, None, 9), (None, "a b c d e f", 1)], "doc_id long, text string, same_id int")
    kept = ngram_join.distinct_documents(frame)
    assert kept.columns == frame.columns
    assert sorted(r["same_id"] for r in kept.collect()) == [1, 7, 9]
