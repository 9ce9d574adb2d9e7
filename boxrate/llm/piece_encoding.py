"""SentencePiece encoding and decoding with work shared between words.

The distinct words of a batch, each with its leading space marks, are sorted, which
is the order of a depth-first walk through their trie. The walk keeps the forward
state of every prefix of the current word, and the next word goes on from the
prefix that it shares.

The models read here hold merge ranks rather than probabilities. For these, a path
is right if no merge would have crossed any of its borders, and each prefix has
exactly one such path. So the forward state of a prefix is the last piece of its
path in place of a best sum of scores, and the ids equal those of the library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from boxrate.llm import words
from boxrate.llm.scratch import bound_batches
from boxrate.llm.units import Encoder

MARK = "▁"
#: Latin letters and digits.
LATIN = "0-9A-Za-zÀ-ÖØ-öø-ɏ"
#: Ways to cut a text into words, finest first. A model uses the first that cuts none of its pieces.
CUTS = (rf"{MARK}*[{LATIN}]+|{MARK}*[^{LATIN}{MARK}]+|{MARK}+", rf"{MARK}*[^{MARK}]+|{MARK}+", r"(?s).+")
#: Borders that a task remembers.
MOST_BORDERS = 1_000_000


def encoded(docs: DataFrame, model: str, check: bool = False) -> DataFrame:
    """``doc_id``, ``ids``, ``n_ids`` for every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    ``model`` is a model file that all executors can read. A null text has null ids,
    an empty one none. Repeated rows and null ids are encoded like any others. With
    ``check``, the ids are decoded as well, and ``restored`` says whether that gives the
    text again (null for a null text).
    """
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_mapped(model, lambda m, texts: m.encode(texts), "text", "ids", pa.list_(pa.int32()), True, check), "doc_id long, ids array<int>, n_ids int" + ", restored boolean" * check)


def decoded(rows: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``text`` for rows with ``doc_id`` and ``ids``; null ids give a null text."""
    return rows.select("doc_id", "ids").mapInArrow(_mapped(model, lambda m, ids: [m.decode(i) for i in ids], "ids", "text", pa.string(), False), "doc_id long, text string")


def _mapped(path: str, use, source: str, target: str, kind: pa.DataType, count: bool, check: bool = False):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(path)
        for batch in words.slices(batches, source) if source == "text" else batches:
            given = batch[source].to_pylist()
            made = iter(use(model, [x for x in given if x is not None]))
            out = [None if x is None else next(made) for x in given]
            columns = {"doc_id": batch["doc_id"], target: pa.array(out, kind)}
            if count:
                columns["n_ids"] = pa.array([None if x is None else len(x) for x in out], pa.int32())
            if check:
                columns["restored"] = pa.array([None if x is None else model.decode(x.tolist()) == text for x, text in zip(out, given)], pa.bool_())
            yield pa.RecordBatch.from_pydict(columns)
        model.forget()

    return run


@lru_cache(maxsize=1)
def _model(path: str) -> "Pieces":
    return Pieces(path)


class Pieces:
    """The pieces of a model file, for encoding and decoding."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        self.names = [model.id_to_piece(i) for i in range(count)]
        special = {i for i in range(count) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.bytes = {i: bytes([int(self.names[i][3:5], 16)]) for i in range(count) if model.is_byte(i)}
        self.byte_ids = {b[0]: i for i, b in self.bytes.items()}
        self.known = {self.names[i]: i for i in range(count) if i not in special and i not in self.bytes}
        self.score = {piece: model.get_score(i) for piece, i in self.known.items()}
        self.unknown = model.unk_id()
        self.spelled = [self.bytes[i] if i in self.bytes else b"" if i in special else self.names[i].encode() for i in range(count)]
        self.longest: dict[str, int] = {}
        for piece in self.known:
            self.longest[piece[-1]] = max(len(piece), self.longest.get(piece[-1], 1))
        self.borders: dict[tuple[str, str], bool] = {}
        cuts = [c for c in map(re.compile, CUTS) if all(len(c.findall(piece)) == 1 for piece in self.known)]
        self.encoder = Encoder(cuts[0].findall, self._walk, "<i4")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return self.encoder.ids([MARK + t.replace(" ", MARK) if t else "" for t in texts])

    def forget(self) -> None:
        """Give back the memory of remembered words, which an idle worker would keep beside the next job."""
        self.borders = {}
        self.encoder.known = {}

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space that encoding puts first."""
        text = b"".join(map(self.spelled.__getitem__, ids))
        return text.decode(errors="replace").replace(MARK, " ").removeprefix(" ")

    def _walk(self, units: list[str]) -> Iterator[list[int]]:
        """Ids of sorted words. ``starts[n]`` is where the last piece of the first ``n`` letters starts."""
        before, starts = "", [0]
        for unit in units:
            shared = 0
            for a, b in zip(before, unit):
                if a != b:
                    break
                shared += 1
            del starts[shared + 1:]
            for end in range(shared + 1, len(unit) + 1):
                starts.append(self._last_start(unit, end, starts))
            before = unit
            ids, end = [], len(unit)
            while end:
                ids[:0] = self._ids(unit[starts[end]:end])
                end = starts[end]
            yield ids

    def _last_start(self, unit: str, end: int, starts: list[int]) -> int:
        """Where the last piece of ``unit[:end]`` starts."""
        for start in range(max(0, end - self.longest.get(unit[end - 1], 1)), end - 1):
            piece = unit[start:end]
            if piece in self.known and self._apart(unit[starts[start]:start], piece):
                return start
        return end - 1

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` ends with these two pieces."""
        if (left, right) not in self.borders:
            if len(self.borders) >= MOST_BORDERS:
                self.borders = {}
            self.borders[left, right] = self.merged(left + right) == [p for p in (left, right) if p]
        return self.borders[left, right]

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by always merging the best neighbours, leftmost first."""
        parts = list(text)
        while True:
            best = max(((self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score), default=None)
            if best is None:
                return parts
            at = -best[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _ids(self, piece: str) -> list[int]:
        if piece in self.known:
            return [self.known[piece]]
        return [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown]
