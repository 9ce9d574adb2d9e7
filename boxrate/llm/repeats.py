"""Passages that repeat an earlier document: find every shared run of 50 words and cut it out.

Fixed-block anchors find where to look. Each document is divided into blocks of
eight words, which are indexed, and probed with rolling windows of the same
length. Eight consecutive windows meet every offset against the block grid, and
such a run starts every 36 words, so a shared run of 50 words always holds a
probe that equals a block. Only around such hits are the 50-word windows
themselves compared, which extends the hits to whole repeats.

Hashes common to many documents are settled within each batch first. What is left
of them is at most one row per batch, so they never gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxrate.llm import words
from boxrate.llm.scratch import bound_batches

WINDOW_WORDS = 50
BLOCK_WORDS = 8
#: Distance of the runs of probes: a window of 50 words holds 43 places of blocks, and so a whole run.
PROBE_PERIOD = WINDOW_WORDS + 2 - 2 * BLOCK_WORDS

ROWS = "hash long, doc_id long, start int, settled boolean"
_STARTS = "_repeat_starts"


def repeat_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` for every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    A word counts as removed if a window of 50 words around it also starts in a
    document with a smaller id. The digest covers the other words, joined by one
    space. A null or empty text has no words; a null ``doc_id`` comes before and
    after no document, so nothing is removed. Rows that repeat an id should repeat
    its text.
    """
    return _with_repeats(docs.select("doc_id", "text")).mapInArrow(_reports, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` and ``n_chars`` (if there) counted anew.

    The rest of a text keeps its own white space. Documents of which no word is left
    after a cut are dropped.
    """
    cut = _with_repeats(docs).mapInArrow(_cut, docs.schema)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def _with_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` and the first words of their repeated windows (null if there are none)."""
    bound_batches(docs.sparkSession)
    # Both joins ask for the same rows, so that texts are shuffled once.
    named = docs.where("doc_id is not null")
    anchors = named.select("doc_id", "text").mapInArrow(_anchors, ROWS)
    hits = _seen_elsewhere(anchors, F.min("doc_id").over(Window.partitionBy("hash")) < F.max("doc_id").over(Window.partitionBy("hash")))
    near = named.join(hits, "doc_id").mapInArrow(_windows, ROWS)
    repeats = _seen_elsewhere(near, F.min("doc_id").over(Window.partitionBy("hash")) < F.col("doc_id"))
    unnamed = docs.where("doc_id is null").withColumn(_STARTS, F.lit(None).cast(repeats.schema[_STARTS].dataType))
    return named.join(repeats, "doc_id", "left").select(*docs.columns, _STARTS).union(unnamed)


def _seen_elsewhere(rows: DataFrame, elsewhere: F.Column) -> DataFrame:
    """Per document, the starts of rows that are settled or meet the condition; as many as it has words at most."""
    found = rows.withColumn("elsewhere", elsewhere).where("settled or elsewhere")
    return found.groupBy("doc_id").agg(F.collect_set("start").alias(_STARTS))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks and probes of documents that are long enough. One that another document of its batch has is settled."""
    for batch in words.slices(batches, "text"):
        split = words.split(batch["text"])
        owner, place = _places(split)
        fits = (place + BLOCK_WORDS <= split.counts()[owner]) & (split.counts()[owner] >= WINDOW_WORDS)
        at = np.flatnonzero(fits & ((place % BLOCK_WORDS == 0) | (place % PROBE_PERIOD < BLOCK_WORDS)))
        # Two bytes less to shuffle: a chance hit costs a comparison and changes nothing.
        yield _rows(words.windows(split.hashes, BLOCK_WORDS)[at] >> np.uint64(16) if len(at) else split.hashes[:0], batch["doc_id"].to_numpy()[owner[at]], place[at], later_only=False)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of 50 words that hold a hit. One that starts in an earlier document of its batch is settled."""
    for batch in words.slices(batches, "text"):
        split = words.split(batch["text"])
        owner, place = _places(split)
        wanted = np.zeros(len(owner) + 1, np.int64)
        for text, hits in enumerate(batch[_STARTS]):
            first, end = split.first[text], split.first[text + 1] - WINDOW_WORDS + 1
            hits = first + np.asarray(hits.values, np.int64)
            np.add.at(wanted, np.clip(hits + BLOCK_WORDS - WINDOW_WORDS, first, max(first, end)), 1)
            np.add.at(wanted, np.clip(hits + 1, first, max(first, end)), -1)
        at = np.flatnonzero(np.cumsum(wanted)[:-1])
        yield _rows(words.windows(split.hashes, WINDOW_WORDS)[at] if len(at) else split.hashes[:0], batch["doc_id"].to_numpy()[owner[at]], place[at], later_only=True)


def _places(split: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """The text of each word, and its place in it."""
    owner = split.owners()
    return owner, np.arange(len(owner)) - split.first[owner]


def _rows(hashes: np.ndarray, ids: np.ndarray, places: np.ndarray, later_only: bool) -> pa.RecordBatch:
    """Rows to compare with other batches, after those of this batch have been compared.

    Of each hash that several documents have, the row of the smallest id stands for
    all. The others are settled and get a hash of their document, which spreads them.
    With ``later_only``, the smallest document's own rows aren't settled by later ones.
    """
    order = np.lexsort((ids, hashes))
    hashes, ids, places = hashes[order], ids[order], places[order]
    opens = np.diff(hashes, prepend=~hashes[:1]) != 0
    group = np.cumsum(opens) - 1
    firsts = np.flatnonzero(opens)
    lasts = np.append(firsts[1:], len(hashes))[:len(firsts)] - 1
    settled = ids > ids[firsts][group] if later_only else (ids[firsts] < ids[lasts])[group]
    # In the order of the texts, so that neighbouring rows are alike and shrink when shuffled.
    ask = np.flatnonzero(~settled)
    ask = ask[np.argsort(order[ask])]
    stand = firsts[settled[firsts]]
    done = np.flatnonzero(settled)
    done = done[np.lexsort((places[done], ids[done]))]
    own = words.mixed(ids[done].astype(np.uint64))
    parts = [(hashes[ask], ids[ask], places[ask], False), (hashes[stand], ids[stand], places[stand], False), (own, ids[done], places[done], True)]
    columns = [np.concatenate(x) for x in zip(*((h, i, p, np.full(len(h), s)) for h, i, p, s in parts))]
    return pa.RecordBatch.from_arrays([pa.array(columns[0].view(np.int64)), pa.array(columns[1]), pa.array(columns[2].astype(np.int32)), pa.array(columns[3])], ["hash", "doc_id", "start", "settled"])


def _covered(split: words.Words, starts: pa.Array) -> np.ndarray:
    """Whether each word lies in a repeated window."""
    change = np.zeros(len(split.hashes) + 1, np.int64)
    for text, own in enumerate(starts):
        if own.is_valid:
            own = split.first[text] + np.asarray(own.values, np.int64)
            change[own] += 1
            np.add.at(change, np.minimum(own + WINDOW_WORDS, split.first[text + 1]), -1)
    return np.cumsum(change)[:-1] > 0


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from hashlib import sha256

    for batch in words.slices(batches, "text"):
        split = words.split(batch["text"])
        covered = _covered(split, batch[_STARTS])
        raw, removed, digests = split.data.tobytes(), [], []
        for first, end in zip(split.first[:-1], split.first[1:]):
            gone = covered[first:end]
            removed.append(int(gone.sum()))
            text = raw[split.starts[first]:split.ends[end - 1]] if end > first else b""
            if removed[-1]:
                text = b" ".join(raw[s:e] for s, e in zip(split.starts[first:end][~gone], split.ends[first:end][~gone]))
            digests.append(sha256(b" ".join(text.split())).hexdigest())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(split.counts()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "text"):
        split = words.split(batch["text"])
        covered = _covered(split, batch[_STARTS])
        texts, keep = batch["text"].to_pylist(), np.ones(len(batch), bool)
        for text, (first, end) in enumerate(zip(split.first[:-1], split.first[1:])):
            gone = covered[first:end]
            if gone.any():
                keep[text] = not gone.all()
                base = split.starts[first] - len(texts[text].encode()) + len(texts[text].encode().lstrip(b" \t\n\x0b\x0c\r"))
                texts[text] = _rest(texts[text].encode(), split.starts[first:end] - base, gone)
        names = [n for n in batch.schema.names if n != _STARTS]
        columns = [pa.array(texts, batch["text"].type) if n == "text" else batch[n] for n in names]
        yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(keep))


def _rest(text: bytes, starts: np.ndarray, gone: np.ndarray) -> str:
    """``text`` without the words that are gone and the white space after each."""
    turns = np.flatnonzero(np.diff(gone.view(np.int8), prepend=0, append=0))
    bounds = [0, *(int(starts[t]) if t < len(starts) else len(text) for t in turns), len(text)]
    return b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])).decode()
