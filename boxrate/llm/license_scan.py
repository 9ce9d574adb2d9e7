"""License scans: exact phrases, and short notices that may have been retyped with errors.

A notice with at most ``k`` errors, cut into ``k + 1`` pieces, has one piece without
an error. So the pieces are searched for exactly, all at once, and only the
surroundings of a hit are matched against the notice with bounded errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxrate.llm import words
from boxrate.llm.scratch import bound_batches

#: Phrases that name a license, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Short notices as normal text (lower-case words with one space between them), and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit-text",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "redistribution and use in source and binary forms with or without modification": "bsd-text",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
}
#: Letters of a notice for each error that is allowed.
LETTERS_PER_ERROR = 12

#: Normal text: ASCII letters in lower case, digits and other alphabets stay, all else separates words.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

REPORT = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
SPANS = "doc_id long, label string, start long, end long, errors int, found string"


def license_report(docs: DataFrame) -> DataFrame:
    """Labels for every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    ``n_base`` counts the places of exact phrases; ``first_word`` and ``last_word`` are
    the words where the first and the last begin, from 0. ``labels`` adds those of
    notices with errors. ``score`` is 1 for an exact phrase, else the share of right
    letters in the best notice, else 0. A null text is empty and has no labels.
    """
    return _texts(docs).mapInArrow(_reports, REPORT)


def license_spans(docs: DataFrame) -> DataFrame:
    """Every notice that was found: its label, characters ``start`` to ``end`` of the normal text, errors and wording."""
    return _texts(docs).mapInArrow(_found, SPANS)


def _texts(docs: DataFrame) -> DataFrame:
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def normal_text(text: str) -> bytes:
    """The words of a text with one space before, between and after them."""
    return b" " + b"".join(w + b" " for w in text.encode().translate(NORMAL).split(b" ") if w)


@lru_cache(maxsize=1)
def _search() -> tuple[ahocorasick.Automaton, dict]:
    """The pieces of all notices, and per notice its errors and its pattern."""
    pieces, patterns = {}, {}
    for notice, label in NOTICES.items():
        errors = len(notice) // LETTERS_PER_ERROR
        patterns[notice] = label, errors, regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={errors}}}")
        bounds = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
        for a, b in zip(bounds, bounds[1:]):
            pieces.setdefault(notice[a:b], []).append((notice, a))
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    return automaton, patterns


def notices(text: str) -> Iterator[tuple[str, int, int, int, str]]:
    """Label, start, end, errors and wording of the notices in a normal text.

    Each piece that is found outside a known notice says where its own must lie, so only
    that stretch is matched, and the work grows with the text. Of two finds of a notice that overlap, the
    one with fewer errors stays, or else the first.
    """
    automaton, patterns = _search()
    searched: dict[str, int] = {}
    found: dict[str, list[regex.Match]] = {notice: [] for notice in patterns}
    for last, (size, places) in automaton.iter(text):
        for notice, offset in places:
            _, errors, pattern = patterns[notice]
            start, own = last + 1 - size - offset - errors, found[notice]
            if searched.get(notice) == start or (own and own[-1].start() <= last + 1 - size and last < own[-1].end()):
                continue
            searched[notice] = start
            match = pattern.search(text, max(0, start), max(0, start + len(notice) + 2 * errors))
            if match is None:
                continue
            # Notices that were found before and overlap this one; they don't overlap each other.
            at = len(own)
            while at and own[at - 1].end() > match.start():
                at -= 1
            over = [m for m in own[at:] if m.start() < match.end()]
            if all(sum(match.fuzzy_counts) < sum(m.fuzzy_counts) for m in over):
                own[at:] = sorted([match, *(m for m in own[at:] if m not in over)], key=lambda m: m.start())
    for notice, own in found.items():
        for match in own:
            yield patterns[notice][0], match.start(), match.end(), sum(match.fuzzy_counts), match[0]


def _phrases(text: bytes) -> list[tuple[int, str]]:
    """Word and label of each place of an exact phrase."""
    found = []
    for phrase, label in PHRASES.items():
        wanted, at = f" {phrase} ".encode(), -1
        while (at := text.find(wanted, at + 1)) >= 0:
            found.append((at, label))
    words_before, counted, placed = 0, 0, []
    for at, label in sorted(found):
        words_before, counted = words_before + text.count(b" ", counted, at), at
        placed.append((words_before, label))
    return placed


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sizes = {label: len(notice) for notice, label in NOTICES.items()}
    for batch in words.slices(batches, "text"):
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            normal = normal_text(text)
            base = _phrases(normal)
            fuzzy = [(label, 1 - errors / sizes[label]) for label, _, _, errors, _ in notices(normal.decode())]
            places, labels = [place for place, _ in base], {label for _, label in base}
            rows.append((doc_id, normal.count(b" ") - 1, len(base), min(places, default=None), max(places, default=None), ",".join(sorted(labels)),
                         ",".join(sorted(labels | {label for label, _ in fuzzy})), 1.0 if base else max((s for _, s in fuzzy), default=0.0)))
        yield _batch(rows, REPORT)


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "text"):
        yield _batch([(i, *span) for i, t in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()) for span in notices(normal_text(t).decode())], SPANS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    types = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64()}[k] for k in kinds]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)
