"""Piece encoding against its library, license scans, source mixes and near vectors on small rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import sentencepiece
from boxrate.llm import embedding_neighbors, license_scan, piece_encoding, source_mix
from pyspark.sql import functions as F


def test_pieces_equal_the_library_and_round_trip(spark):
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    rng = random.Random(2)
    texts = ["".join(rng.choice(["the", "ing", "a", " ", "   ", ".", "\n", "é", "日本", "🙂", "1", "_", "</s>"]) for _ in range(rng.randrange(50))) for _ in range(300)]
    texts += ["", None, " ", " " * 70, "=" * 90, "long " * 5000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(4)
    encoded = piece_encoding.encoded(docs, model)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {i: None if t is None else library.encode(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["text"] for r in piece_encoding.decoded(encoded, model).collect()} == dict(enumerate(texts))
    assert piece_encoding.encoded(docs.limit(0), model).collect() == []
    checked = piece_encoding.encoded(docs, model, check=True).collect()
    assert {r["doc_id"]: r["restored"] for r in checked} == {i: None if t is None else True for i, t in enumerate(texts)}


def test_pieces_forget_words_between_tasks():
    """An idle worker keeps its model, not the words of the last task."""
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["some made-up words"]})
    (made,) = piece_encoding._mapped(path, lambda m, texts: m.encode(texts), "text", "ids", pa.list_(pa.int32()), True)(iter([batch]))
    assert made["n_ids"][0].as_py() > 0
    assert not piece_encoding._model(path).encoder.known and not piece_encoding._model(path).borders


def test_licenses_with_errors(spark):
    """Made-up license lines, some of them misspelt."""
    texts = ["MIT License; mit license MIT-License", "Foo. Licensd under the Apache Licence, Version 2.0", "summit license", None, "", "Released  under the M1T Lisense!", "the gnu General Public License", "word " * 50_000, "licensed under the apple tree"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    found = {r["doc_id"]: tuple(r)[1:] for r in license_scan.license_report(docs).collect()}
    assert found[0] == (6, 3, 0, 4, "mit", "mit", 1.0)
    assert found[1][:6] == (9, 0, None, None, "", "apache-2.0") and 0.9 < found[1][6] < 1
    assert found[2] == (2, 0, None, None, "", "", 0.0) and found[3] == found[4] == (0, 0, None, None, "", "", 0.0)
    assert found[5][5] == "mit-notice" and found[6] == (5, 1, 2, 2, "gpl", "gpl", 1.0) and found[7][0] == 50_000 and found[8][5] == ""
    span = license_scan.license_spans(docs.where("doc_id = 1")).first()
    assert span["found"] == "licensd under the apache licence version 2 0" and span["errors"] == 2 and span["start"] == 5


def test_a_better_notice_does_not_hide_the_one_before():
    """A made-up misspelt notice right before a correct one."""
    found = list(license_scan.notices(" relesed under the mit license released under the mit license "))
    assert [(label, errors) for label, _, _, errors, _ in found] == [("mit-notice", 1), ("mit-notice", 0)]


def test_notices_equal_a_search_of_the_whole_text():
    """Notices with made-up typing errors among other words, against each pattern tried everywhere."""
    rng = random.Random(5)
    patterns = {label: regex.compile(f"(?:{regex.escape(notice)}){{e<={len(notice) // license_scan.LETTERS_PER_ERROR}}}") for notice, label in license_scan.NOTICES.items()}
    seen = Counter()
    for _ in range(400):
        parts = []
        for _ in range(rng.randint(1, 4)):
            letters = list(rng.choice(list(license_scan.NOTICES)))
            for _ in range(rng.randint(0, len(letters) // 8)):
                letters[rng.randrange(len(letters))] = rng.choice(["", "x", " ", "ee"])
            parts += ["".join(letters), *rng.choices(["license", "under the", "of", "version 2 0", "free"], k=rng.randint(0, 3))]
        text = license_scan.normal_text(" ".join(parts)).decode()
        found = list(license_scan.notices(text))
        assert {label for label, *_ in found} == {label for label, pattern in patterns.items() if pattern.search(text)}
        assert all(text[start:end] == wording for _, start, end, _, wording in found)
        seen.update(label for label, *_ in found)
    assert len(seen) == len(patterns)


def test_long_texts_full_of_notices():
    """Made-up texts of some megabytes; quadratic work would take hours."""
    assert license_scan._phrases(license_scan.normal_text("mit license " * 400_000))[-1] == (799_998, "mit")
    notices = list(license_scan.notices(license_scan.normal_text("relesed under the mit license " * 100_000).decode()))
    assert len(notices) == 100_000 and {(label, errors) for label, _, _, errors, _ in notices} == {("mit-notice", 1)}


@pytest.mark.parametrize("count", [100, 10**8])
def test_buckets_of_small_and_large_tables_find_neighbours(count):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1000, 64))
    near = vectors + 0.35 * rng.normal(size=vectors.shape)
    cosines = (vectors * near).sum(1) / np.linalg.norm(vectors, axis=1) / np.linalg.norm(near, axis=1)
    met = np.zeros(1000, bool)
    home = None
    for (own, stored), (other, _) in zip(embedding_neighbors.spots(vectors, count), embedding_neighbors.spots(near, count)):
        home = own if stored else home
        met |= other == home
    assert met[cosines >= 0.93].mean() >= 0.98 and (cosines >= 0.93).sum() > 500


def test_budgets_go_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 1000), ("b", "x", 1000), ("b", None, 10)], "top string, leaf string, available long")
    budgets = source_mix.leaf_budgets(leaves, ["top", "leaf"], {"top": {"a": 3.0}}, 800 / 2110, 1)
    found = {(r["top"], r["leaf"]): round(r["budget"], 6) for r in budgets.collect()}
    assert found == {("a", "x"): 100, ("a", "y"): 500, ("b", "x"): 190, ("b", None): 10}
    short = source_mix.leaf_budgets(leaves, ["top", "leaf"], {"top": {"a": 30.0}, "leaf": {"y": 0.0}}, 800 / 2110, 2)
    assert {(r["top"], r["leaf"]): round(r["budget"], 6) for r in short.collect()} == {("a", "x"): 200, ("a", "y"): 0, ("b", "x"): 580, ("b", None): 20}


def test_mix_takes_a_prefix_of_whole_epochs(spark):
    docs = [(i, "w " * (1 + i % 7), "big" if i % 4 else "small", 5) for i in range(2000)] + [(None, None, None, 5), (1, "w w", "big", 5), (3000, "", "small", 5)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, rest int")
    runs = [source_mix.mixed_sources(frame.repartition(n), ["source"], {"source": {"small": 2.0}}, 0.9, 3, 1).collect() for n in (1, 6)]
    assert sorted(map(str, runs[0])) == sorted(map(str, runs[1]))
    taken, words = Counter(), sum(len((t or "").split()) for _, t, _, _ in docs)
    for r in runs[0]:
        taken[r["source"]] += r["copies"] * r["n_tokens"]
        assert 1 <= r["copies"] <= 3 and r["rest"] == 5
    small = sum(len(t.split()) for _, t, s, _ in docs if s == "small")
    assert 0 <= min(0.6 * words, 3 * small) - taken["small"] < 10 and 0 <= 0.9 * words - sum(taken.values()) < 20
    assert source_mix.mixed_sources(frame.limit(0), ["source"], {}, 0.9, 3, 1).collect() == []


def test_long_documents_do_not_end_a_mix(spark):
    """Leaves with documents longer than their budgets, or than what is left of them."""
    sizes = {"over": [5000] + [10] * 200, "late": [900, 800] + [10] * 200, "many": [3000] * 3 + [10] * 4000, "single": [150]}
    docs = [(1000 * k + i if k < 3 else 9999, n, leaf) for k, (leaf, own) in enumerate(sizes.items()) for i, n in enumerate(own)]
    frame = spark.createDataFrame(docs, "doc_id long, n long, leaf string").withColumn("text", F.lit(None).cast("string"))
    for seed in range(3):
        mixed = source_mix.mixed_sources(frame, ["leaf"], {"leaf": {"single": 0.1}}, 3100 / sum(n for _, n, _ in docs), 1, seed, F.col("n"))
        taken = {r["leaf"]: r["n"] for r in mixed.groupBy("leaf").agg(F.sum(F.col("n_tokens") * F.col("copies")).alias("n")).collect()}
        assert all(990 <= taken[leaf] <= 1010 for leaf in ("over", "late", "many")) and taken["single"] == 150


def test_near_vectors_against_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 48))
    vectors = np.concatenate([base, base[:40] + 0.25 * rng.normal(size=(40, 48)), base[:20] * 3, base[:20], base[:10] + 0.1 * rng.normal(size=(10, 48))])
    rows = [(i, [float(np.float32(x)) for x in v], i % 5, 1) for i, v in enumerate(vectors)]
    rows += [(900, None, 1, 1), (901, [0.0] * 48, 1, 1), (902, [float("nan")] * 48, 1, 1), (903, [None, 1.0], 1, 1), (904, rows[0][1], None, 1), (905, [], 1, 1), (906, [1.0], 1, 1), (907, [2.0], 1, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, copies int")
    found = {r["vec_id"]: tuple(r)[1:] for r in embedding_neighbors.near_vectors(frame).collect()}
    links = set()
    for i, a, x, _ in rows[:-8] + rows[-2:]:
        for j, b, y, _ in rows[:-8] + rows[-2:]:
            if i != j and x == y and len(a) == len(b) and np.dot(a, b) / np.sqrt(np.dot(a, a) * np.dot(b, b)) >= 0.93:
                links.add((i, j))
    counted = Counter(i for i, _ in links)
    assert all(found[i][0] <= counted[i] for i, *_ in rows)
    assert sum(f[0] for f in found.values()) >= 0.9 * len(links) > 50
    assert all(found[i] == (0, i, True) for i in range(900, 906)) and found[907] == (1, 906, False)
    assert embedding_neighbors.near_vectors(frame.limit(0)).collect() == []
