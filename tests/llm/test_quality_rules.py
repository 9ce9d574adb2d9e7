"""Quality measures against plain Python, and limits that follow the language and source."""

from __future__ import annotations

import random
import re

from boxrate.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def sample_texts() -> list[str | None]:
    """Made-up texts with repeated runs and lines, symbols, wide characters and odd white space."""
    rng = random.Random(5)
    texts = []
    for _ in range(60):
        words = [rng.choice(["a", "bé", "c#", "<d>", "日本", "🙂"]) + str(rng.randrange(40)) for _ in range(rng.randrange(70))]
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = words[:rng.randrange(5, 15)]
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\t ", "\r\n", "\x0b"]) for w in words))
    return texts + [None, "", " \n ", "x " * 7, "x " * 8, "x " * 9, "x\n" * 30, "a b c d e f g h " * 2, "no break " * 12]


def test_measures_equal_plain_python(spark):
    texts = sample_texts()
    frame = spark.createDataFrame([(i, t, "en", None, 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, kept int")
    found = {r["doc_id"]: tuple(r)[1:-1] for r in quality_rules.quality_report(frame).collect()}
    assert found == {i: brute(t) for i, t in enumerate(texts)}
    assert quality_rules.quality_report(frame.limit(0)).collect() == []


def test_limits_follow_the_source(spark):
    """Made-up prose and tables: symbols are usual in one source and stand out in the other."""
    rng = random.Random(1)
    prose = lambda: " ".join("word" + str(rng.randrange(10**6)) for _ in range(40))
    table = lambda: " ".join("|" + str(rng.randrange(10**6)) for _ in range(40))
    rows = [(i, prose(), "en", "books") for i in range(600)] + [(1000 + i, table(), "en", "tables") for i in range(600)]
    rows += [(2000, table(), "en", "books"), (2001, table(), "en", "tables"), (2002, prose(), None, None), (2003, "word" * 30 + " a b", "en", "books")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    gone = {i for i, *_ in rows} - {r["doc_id"] for r in quality_rules.good_documents(frame).collect()}
    assert gone == {2000, 2003}


def test_many_bad_documents_do_not_raise_the_limits(spark):
    """Made-up prose: a fifth of two sources is spoilt, and a third source is clean but for two documents."""
    rng = random.Random(3)
    word = lambda: "word" + str(rng.randrange(10**6))
    lines = lambda n, again: "\n".join([" ".join(word() for _ in range(5)) for _ in range(n)] + ["more"] * again)
    symbols = lambda: " ".join(word() + "###" for _ in range(40))
    rows = [(i, lines(10, 2 * (i % 8 == 0)), "en", f"mixed{i % 2}") for i in range(1600)]
    rows += [(i, lines(10, 11) if i % 2 else symbols(), "en", f"mixed{i % 2}") for i in range(1600, 2000)]
    rows += [(i, lines(10, 0), "en", "clean") for i in range(2000, 2600)]
    rows += [(3000, lines(10, 11), "en", "clean"), (3001, symbols(), "en", "clean"), (3002, lines(4, 2) + " R&D 5% $3", "en", "clean")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    gone = {r["doc_id"] for r in quality_rules.quality_report(frame).where("not kept and not base_failed").collect()}
    assert gone == {*range(1600, 2000), 3000, 3001}


def test_small_sources_keep_their_own_style(spark):
    """Made-up tables in small sources of a language of prose, and a single table among short prose."""
    rng = random.Random(4)
    text = lambda mark: " ".join(mark + str(rng.randrange(10**6)) for _ in range(30))
    sizes = {"large": 501, "middle": 499, "small": 200}
    rows = [(text("word"), "en", "books") for _ in range(6000)] + [(text("|"), "en", source) for source, n in sizes.items() for _ in range(n)]
    rows += [(text("word"), "en", "notes") for _ in range(10)] + [(text("|"), "en", "notes")]
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in quality_rules.good_documents(frame).collect()}
    assert kept == set(range(len(rows) - 1))
