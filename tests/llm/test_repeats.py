"""Repeated passages against a brute-force comparison of all 50-word windows of small texts."""

from __future__ import annotations

import hashlib
import random
import re

from boxrate.llm import repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(docs: list[tuple]) -> dict:
    first: dict[tuple, int] = {}
    words = {i: WORD.findall(t or "") for i, t in docs}
    for i in sorted(words):
        for s in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][s:s + 50]), i)
    out = {}
    for i, own in words.items():
        gone = {k for s in range(len(own) - 49) if first[tuple(own[s:s + 50])] < i for k in range(s, s + 50)}
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def sample_texts() -> list[tuple]:
    """Made-up texts that share passages of 40 to 120 words at all offsets, whole copies, loops and odd rows."""
    rng = random.Random(3)
    word = lambda n: [f"v{rng.randrange(5000)}é" for _ in range(n)]
    passages = [word(n) for n in (40, 49, 50, 51, 57, 80, 120)]
    texts = []
    for k in range(120):
        parts = word(rng.randrange(0, 90))
        for _ in range(rng.randrange(3)):
            parts += rng.choice(passages) + word(rng.randrange(0, 40))
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    texts += [texts[0], texts[1], texts[1], "a b " * 60, "a b " * 40, "b a " * 25, None, "", "  \n ", "one", " ".join(word(49)), " " + " ".join(passages[6]) + "\n"]
    rng.shuffle(texts)
    return [(5 * i - 100, t) for i, t in enumerate(texts)]


def test_report_equals_brute_force(spark):
    docs = sample_texts()
    for parts in (1, 7):
        frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, start int").repartition(parts)
        found = {r["doc_id"]: tuple(r)[1:] for r in repeats.repeat_report(frame).collect()}
        assert found == brute(docs)


def test_cut_texts_keep_the_rest(spark):
    words = [f"w{i}" for i in range(60)]
    copied = "Begin here,\n" + " ".join(words) + "\n\nand  end."
    frame = spark.createDataFrame([(1, " ".join(words), 0, "x"), (2, copied, 0, "y"), (3, " ".join(words), 0, "z"), (None, copied, 0, "n"), (4, None, None, None), (5, "", 0, "")], "doc_id long, text string, n_chars long, hash string")
    rows = {r["doc_id"]: r for r in repeats.without_repeats(frame).collect()}
    assert set(rows) == {None, 1, 2, 4, 5}
    assert rows[2]["text"] == "Begin here,\nand  end." and rows[2]["n_chars"] == 21 and rows[2]["hash"] == "y"
    assert rows[None]["text"] == copied and rows[1]["text"] == " ".join(words) and rows[4]["text"] is None
    assert repeats.without_repeats(frame.limit(0)).collect() == []
