"""Main texts of web pages: boosted trees judge the elements of a page, and a page's choices must agree.

Each element, and each run of text in it, gets features: how much text and how many
elements and links it holds, what its name and attributes usually stand for, how deep
it lies and how it compares with its siblings. Trees give the probability that it
holds main text. The text is then taken from the likeliest set of elements in which
nothing lies in a rejected element, and no chosen element is empty.

Spark fits the trees on labelled pages, in which the attribute ``data-main`` marks
elements with main text. Pages are read and judged in one pass, without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxrate.llm import words
from boxrate.llm.scratch import bound_batches, shared_folder

MARK = "data-main"
TEXT = "#text"
TREES, DEPTH = 30, 5

#: Elements without content, elements whose text isn't shown as text, and elements that run along in a line.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript iframe object svg select textarea button".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open element of the kinds given, unless one of those after it lies between.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
ENDS = {name: (frozenset(ended.split()), frozenset(within.split())) for name, (ended, within) in ENDS.items()}

FEATURES = ("depth", "text", "share_of_page", "share_of_parent", "links", "elements", "run_length", "before", "siblings", "place", "is_text", "own_least", "own_most", "above_least", "above_most")


class Node(NamedTuple):
    """An element or a run of text; ``parent`` is the number of the element that it lies in."""

    parent: int
    depth: int
    tokens: tuple[str, ...]
    text: str
    links: int
    marked: bool


class Model(NamedTuple):
    """What tokens stand for, and boosted trees as arrays: per tree and node, a feature, a threshold, the next nodes and a value."""

    tokens: dict[str, float]
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray


def main_texts(pages: DataFrame, model: Model) -> DataFrame:
    """``page_id``, ``url``, ``text``, ``n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``; others are ignored).

    The text has the blocks of the page's main text in their order, with an empty line
    between them. White space in a block becomes one space. A null or empty page, or
    one without main text, gives an empty text. Repeated rows are read like any others.
    """
    bound_batches(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "html"):
            texts = _extracted([page or "" for page in batch["html"].to_pylist()], model)
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"{kinds}, text string, n_chars long")


def trained_model(spark: SparkSession, labelled: Sequence[str], seed: int) -> Model:
    """Boosted trees for labelled pages, of which there should be hundreds: the driver reads them."""
    pages = [nodes_of(page) for page in labelled]
    kept = [_holds_main_text(nodes) for nodes in pages]
    tokens = _token_weights(pages, kept)
    rows = zip(_features(pages, tokens).tolist(), (float(k) for page in kept for k in page))
    table = spark.createDataFrame(list(rows), "features array<double>, label double").select(array_to_vector("features").alias("features"), "label").coalesce(4)
    path = shared_folder(spark, "page-model")
    GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, minInstancesPerNode=5, seed=seed).fit(table).write().save(path)
    return Model(tokens, *_tree_arrays(spark, path))


def _tree_arrays(spark: SparkSession, path: str) -> list[np.ndarray]:
    weights = {tree: weight for tree, _, weight in spark.read.parquet(f"{path}/treesMetadata").collect()}
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    width = 1 + max(n["id"] for n in nodes)
    feature, left, right = (np.zeros((len(weights), width), np.int64) for _ in range(3))
    threshold, value = (np.zeros((len(weights), width)) for _ in range(2))
    for n in nodes:
        at = n["treeID"], n["id"]
        value[at] = weights[n["treeID"]] * n["prediction"]
        if n["leftChild"] < 0:
            left[at] = right[at] = n["id"]
        else:
            feature[at], threshold[at], left[at], right[at] = n["split"]["featureIndex"], n["split"]["leftCategoriesOrThreshold"][0], n["leftChild"], n["rightChild"]
    return [feature, threshold, left, right, value]


class _Reader(HTMLParser):
    """Elements of a page that stand as blocks, and the runs of text in them, in the page's order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: list[Node] = []
        # Open elements: their names, and the numbers of their nodes (an element within a line has that of its block).
        self.names: list[str] = []
        self.blocks: list[int] = []
        self.open: Counter[str] = Counter()
        self.unseen = self.anchors = self.links = 0
        self.pieces: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_run()
            self._end_open(tag)
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        at = self.blocks[-1] if self.blocks else -1
        if tag not in INLINE:
            named = [tag, *(t for name, value in attrs if name in ("class", "id", "role") and value for t in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower()))]
            self.nodes.append(Node(at, self.nodes[at].depth + 1 if at >= 0 else 0, tuple(named), "", 0, any(name == MARK for name, _ in attrs)))
            at = len(self.nodes) - 1
        self.names.append(tag)
        self.open[tag] += 1
        self.blocks.append(at)
        self.unseen += tag in UNSEEN
        self.anchors += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:
            if tag not in INLINE:
                self.end_run()
            self._close(next(i for i in range(len(self.names) - 1, -1, -1) if self.names[i] == tag))

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.pieces.append(data)
            self.links += len(data) if self.anchors else 0

    def end_run(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            at = self.blocks[-1] if self.blocks else -1
            self.nodes.append(Node(at, self.nodes[at].depth + 1 if at >= 0 else 0, (TEXT,), text, min(self.links, len(text)), at >= 0 and self.nodes[at].marked))
        self.pieces, self.links = [], 0

    def _end_open(self, tag: str) -> None:
        """Close what the start of a block ends: an open paragraph, or the item before this one."""
        ended, within = ENDS.get(tag, (frozenset(("p",)), frozenset(("td", "th", "table", "button", "object"))))
        if not any(self.open[name] for name in ended):
            return
        for i in range(len(self.names) - 1, -1, -1):
            if self.names[i] in ended:
                self._close(i)
                return
            if self.names[i] in within:
                return

    def _close(self, at: int) -> None:
        for name in self.names[at:]:
            self.open[name] -= 1
            self.unseen -= name in UNSEEN
            self.anchors -= name == "a"
        del self.names[at:], self.blocks[at:]


def nodes_of(page: str) -> list[Node]:
    reader = _Reader()
    reader.feed(page)
    reader.close()
    reader.end_run()
    return reader.nodes


def _holds_main_text(nodes: list[Node]) -> list[bool]:
    """Labels: marked text, and all elements around it."""
    kept = [n.marked and bool(n.text) for n in nodes]
    for i in range(len(nodes) - 1, -1, -1):
        if kept[i] and nodes[i].parent >= 0:
            kept[nodes[i].parent] = True
    return kept


def _token_weights(pages: list[list[Node]], kept: list[list[bool]]) -> dict[str, float]:
    """How much more often a token is on elements with main text than on others, as a logarithm."""
    seen = Counter(), Counter()
    for nodes, labels in zip(pages, kept):
        for node, label in zip(nodes, labels):
            seen[label].update(set(node.tokens))
    return {t: log((seen[True][t] + 1) / (seen[False][t] + 1)) for t in seen[True] | seen[False] if t != TEXT}


def _features(pages: list[list[Node]], tokens: dict[str, float]) -> np.ndarray:
    """A row of FEATURES for each node of the pages."""
    nodes = [n for page in pages for n in page]
    if not nodes:
        return np.zeros((0, len(FEATURES)))
    sizes = np.array([len(page) for page in pages])
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    number = np.arange(len(nodes))
    parent = np.array([n.parent for n in nodes]) + first
    rooted = np.array([n.parent for n in nodes]) >= 0
    depth = np.array([n.depth for n in nodes])

    own_least, own_most, above_least, above_most = (np.zeros(len(nodes)) for _ in range(4))
    at = 0
    for page in pages:
        least, most = [], []
        for n in page:
            weights = [tokens.get(t, 0.0) for t in n.tokens]
            low, high = (least[n.parent], most[n.parent]) if n.parent >= 0 else (0.0, 0.0)
            own_least[at], own_most[at], above_least[at], above_most[at] = min(weights), max(weights), low, high
            least.append(min(low, *weights))
            most.append(max(high, *weights))
            at += 1

    # Nodes of a subtree follow each other, so sums over it are differences of running sums.
    ends = list(range(1, len(nodes) + 1))
    for i, p in zip(reversed(range(len(nodes))), parent[::-1].tolist()):
        if nodes[i].parent >= 0:
            ends[p] = max(ends[p], ends[i])
    end = np.array(ends)

    def inside(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        running = np.concatenate([[0], np.cumsum(values)])
        return running[end] - running[:-1], running

    lengths = np.array([len(n.text) for n in nodes])
    text, running = inside(lengths)
    runs, _ = inside(lengths > 0)
    links, _ = inside(np.array([n.links for n in nodes]))
    whole = (running[first + np.repeat(sizes, sizes)] - running[first]).clip(1)
    siblings = np.bincount(parent[rooted], minlength=len(nodes))
    order = np.lexsort((number, np.where(rooted, parent, -1)))
    starts = np.diff(np.where(rooted, parent, -1)[order], prepend=-2) != 0
    place = np.empty(len(nodes), np.int64)
    place[order] = number - np.maximum.accumulate(np.where(starts, number, 0))
    around = np.where(rooted, siblings[np.where(rooted, parent, 0)], 1)
    return np.column_stack([
        depth, np.log1p(text), text / whole, text / np.where(rooted, text[np.where(rooted, parent, 0)], whole).clip(1), links / text.clip(1), (end - number) / (1 + text / 50), np.log1p(text / runs.clip(1)),
        (running[:-1] - running[first]) / whole, np.log1p(around), place / around, lengths > 0, own_least, own_most, above_least, above_most]).astype(float)


def _probabilities(features: np.ndarray, model: Model) -> np.ndarray:
    total = np.zeros(len(features))
    rows = np.arange(len(features))
    for feature, threshold, left, right, value in zip(*model[1:]):
        at = np.zeros(len(features), np.int64)
        for _ in range(DEPTH):
            at = np.where(features[rows, feature[at]] <= threshold[at], left[at], right[at])
        total += value[at]
    return 1 / (1 + np.exp(-2 * total))


def _extracted(pages: list[str], model: Model) -> list[str]:
    parsed = [nodes_of(page) for page in pages]
    chances = _probabilities(_features(parsed, model.tokens), model).clip(1e-6, 1 - 1e-6)
    yes, no = np.log(chances).tolist(), np.log(1 - chances).tolist()
    texts, at = [], 0
    for nodes in parsed:
        kept = consistent_choice([n.parent for n in nodes], yes[at:at + len(nodes)], no[at:at + len(nodes)], [bool(n.text) for n in nodes])
        texts.append("\n\n".join(n.text for n, keep in zip(nodes, kept) if keep and n.text))
        at += len(nodes)
    return texts


def consistent_choice(parents: list[int], yes: list[float], no: list[float], is_text: list[bool]) -> list[bool]:
    """The likeliest choice of nodes in which each lies in chosen ones only, and each chosen element has a chosen node in it.

    ``yes`` and ``no`` are the logarithms of a node's chances; parents come before their children.
    """
    count = len(parents)
    # Of the nodes below each: the best total, the total if all are rejected, and the child that gains most, or costs least, if it is chosen.
    best, none, gain, first = [0.0] * count, [0.0] * count, [float("-inf")] * count, [-1] * count
    wanted = [False] * count
    for i in range(count - 1, -1, -1):
        keep = yes[i] if is_text[i] else yes[i] + best[i] + min(0.0, gain[i])
        drop = no[i] + none[i]
        wanted[i] = keep > drop
        if (p := parents[i]) >= 0:
            best[p] += max(keep, drop)
            none[p] += drop
            if keep - drop > gain[p]:
                gain[p], first[p] = keep - drop, i
    chosen: list[bool] = []
    for i, p in enumerate(parents):
        chosen.append(wanted[i] if p < 0 else chosen[p] and (wanted[i] or first[p] == i))
    return chosen
