"""Main text of web pages by a graphical model over the document tree.

Every element that can hold text of its own is a node that is either main text or
not.  Its tag, the words of its class, id and role, and the length and links of
its text speak for one or the other, where equal siblings share one voice; a
potential between parent and child makes neighbours agree.  On a tree, one pass of messages up and one down gives the exact
probability of every node.  The same passes give the gradient to train the
weights from labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privlytics.llm.batches import slices
from privlytics.llm.labelled_pages import labelled_pages

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
                   "sup time tt u var wbr".split())
HIDDEN = frozenset("script style template noscript iframe svg math head title object select textarea button".split())
RAW = frozenset("script style title textarea iframe".split())
# All that can stand in a head; anything else ends one that was left open.
METADATA = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
# Elements that end an open element of the given kinds when they start.
BLOCKS = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
                   "main menu nav ol p pre section table ul".split())
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}, **dict.fromkeys(BLOCKS, {"p"})}
KEEPS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}

# In a tag, only a quote right after an equals sign opens a value that may hold a closing bracket.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(>|\Z)", re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role|itemprop|data-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Tree:
    """Nodes of one page in document order, and its text as runs between tags."""
    parents: list[int]
    names: list[list[str]]  # features by name
    labels: list[int]
    runs: list[tuple[int, str]]  # node and text; an empty text ends a block
    length: list[int]
    linked: list[int]


def parse(page: str, labelled: bool = True) -> Tree:
    """Read a page the way browsers forgive errors: unclosed, crossed and cut-off tags.

    ``data-label`` tells main text only on ``labelled`` pages; others use it for whatever they like.
    """
    tree = Tree([-1], [["tag root"]], [0], [], [0], [0])
    tags = ["root"]
    open_: list[tuple[str, int]] = [("", 0)]  # tag and node of the open elements
    hidden = links = 0
    at = 0

    def text(raw: str) -> None:
        if open_[-1][0] == "head" and raw.strip():
            close(len(open_) - 1)
        if raw and not hidden:
            node, raw = open_[-1][1], html.unescape(raw)
            tree.runs.append((node, raw))
            size = len(raw.strip())
            tree.length[node] += size
            tree.linked[node] += size * (links > 0)

    def close(depth: int) -> None:
        nonlocal hidden, links
        for tag, _ in open_[depth:]:
            hidden -= tag in HIDDEN
            links -= tag == "a"
            if tag not in INLINE:
                tree.runs.append((0, ""))
        del open_[depth:]

    while found := TOKEN.search(page, at):
        text(page[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag or not found[4]:
            continue
        if found[1]:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth][0] == tag:
                    close(depth)
                    break
                if tag in INLINE and open_[depth][0] not in INLINE:
                    break  # an inline element does not end the block that it was left open in
            continue
        if tag == "body":
            close(next((depth for depth, (outer, _) in enumerate(open_) if outer == "head"), len(open_)))
        elif open_[-1][0] == "head" and tag not in METADATA:
            close(len(open_) - 1)
        ended, kept = ENDS.get(tag, ()), KEEPS.get(tag, ())
        for depth in range(len(open_) - 1, 0, -1):
            if open_[depth][0] in ended:
                close(depth)
            elif open_[depth][0] in kept or (not kept and open_[depth][0] not in INLINE):
                break
        if tag not in INLINE:
            tree.runs.append((0, ""))
        if tag in VOID:
            continue
        values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(found[3])}
        label = values.pop("data-label", None)
        node = open_[-1][1]
        if tag not in INLINE or values:
            tree.parents.append(node)
            node = len(tree.parents) - 1
            tags.append(tag)
            tree.names.append([f"tag {tag}", f"tag {tag} in {tags[tree.parents[-1]]}", *{f"name {w.lower()}" for v in values.values() for w in NAME_WORD.findall(v)}])
            tree.labels.append(int(label or 0) if labelled else 0)
            tree.length.append(0)
            tree.linked.append(0)
        if found[3].rstrip().endswith("/") and tag in ("svg", "iframe"):
            continue
        open_.append((tag, node))
        hidden += tag in HIDDEN
        links += tag == "a"
        if tag in RAW:
            end = re.compile(rf"</{tag}\b", re.I).search(page, at)
            text(page[at:end.start() if end else len(page)])
            at = end.start() if end else len(page)
    text(page[at:])
    for node in range(len(tree.parents) - 1, 0, -1):
        tree.length[tree.parents[node]] += tree.length[node]
        tree.linked[tree.parents[node]] += tree.linked[node]
        share = tree.linked[node] / max(tree.length[node], 1)
        tree.names[node] += [f"length {min(len(str(tree.length[node])), 3)}", f"links {round(3 * share)}"]
    if len(tree.parents) == 1:  # all of a page without markup is its text
        tree.names[0], tree.labels[0] = ["no markup"], 1
    return tree


@dataclass
class Forest:
    """Several trees as arrays; the nodes of each level follow from ``levels``."""
    parents: np.ndarray
    levels: list[np.ndarray]
    nodes: np.ndarray  # node, number and weight of every known feature
    features: np.ndarray
    shares: np.ndarray


def forest(trees: list[Tree], known: dict[str, int]) -> Forest:
    parents, depths, nodes, features, shares, first = [], [], [], [], [], 0
    for tree in trees:
        depth: list[int] = []
        alike = Counter(zip(tree.parents, (names[0] for names in tree.names)))
        for i, (parent, names) in enumerate(zip(tree.parents, tree.names)):
            depth.append(depth[parent] + 1 if parent >= 0 else 0)
            parents.append(parent + first if parent >= 0 else -1)
            for name in names:
                if name in known:
                    nodes.append(first + i)
                    features.append(known[name])
                    shares.append(1 / alike[parent, names[0]])
        depths += depth
        first += len(depth)
    depths = np.array(depths)
    return Forest(np.array(parents), [np.flatnonzero(depths == d) for d in range(int(depths.max(initial=0)) + 1)],
                  np.array(nodes, np.int64), np.array(features, np.int64), np.array(shares))


@dataclass
class TextModel:
    known: dict[str, int]
    weights: np.ndarray
    agree: float  # potential of parent and child being alike

    def marginals(self, trees: Forest) -> tuple[np.ndarray, float]:
        """Probability of main text for every node, and the expected number of parents and children alike."""
        n = len(trees.parents)
        own = np.zeros((n, 2))
        own[:, 1] = np.bincount(trees.nodes, self.weights[trees.features] * trees.shares, n)
        table = np.diag([self.agree, self.agree])  # by parent and child
        up = np.zeros((n, 2))
        for level in trees.levels[:0:-1]:
            up[level] = np.logaddexp(table[:, 0] + own[level, :1], table[:, 1] + own[level, 1:])
            np.add.at(own, trees.parents[level], up[level])
        # `own` now holds each node's potential with all messages from below; add what comes from above.
        whole = own.copy()
        alike = 0.0
        for level in trees.levels[1:]:
            above = whole[trees.parents[level]] - up[level]
            pair = above[:, :, None] + table + own[level][:, None, :]
            pair = np.exp(pair - pair.max(axis=(1, 2), keepdims=True))
            pair /= pair.sum(axis=(1, 2), keepdims=True)
            alike += pair[:, 1, 1].sum() + pair[:, 0, 0].sum()
            whole[level] += np.logaddexp(above[:, :1] + table[0], above[:, 1:] + table[1])
        return 1 / (1 + np.exp(np.clip(whole[:, 0] - whole[:, 1], -500, 500))), alike

    def extract(self, pages: list[str | None]) -> list[str]:
        """Main text of each page; see :func:`extract_main_text`."""
        trees = [parse(p or "", labelled=False) for p in pages]
        if not trees:
            return []
        main = self.marginals(forest(trees, self.known))[0] >= 0.5
        texts, first = [], 0
        for tree in trees:
            kept = "".join(text if text and main[first + node] else " " for node, text in tree.runs)
            texts.append(" ".join(kept.split()))
            first += len(tree.parents)
        return texts


def fit_text_model(pages: list[str] | None = None, steps: int = 400, rate: float = 0.1, prior: float = 0.3) -> TextModel:
    """Train on pages whose elements carry ``data-label``, by default the ones of this package."""
    trees = [parse(p) for p in (pages or labelled_pages())]
    known = {name: i for i, name in enumerate(sorted({x for t in trees for names in t.names for x in names}))}
    arrays = forest(trees, known)
    labels = np.array([x for t in trees for x in t.labels], float)
    child = arrays.parents >= 0

    def totals(chance: np.ndarray, alike: float) -> np.ndarray:
        return np.append(np.bincount(arrays.features, chance[arrays.nodes] * arrays.shares, len(known)), alike)

    seen = totals(labels, (labels[child] == labels[arrays.parents[child]]).sum())
    values, speed, size = np.zeros((3, len(known) + 1))
    for step in range(1, steps + 1):
        slope = seen - totals(*TextModel(known, values[:-1], values[-1]).marginals(arrays)) - prior * values
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope ** 2
        values += rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    return TextModel(known, values[:-1], float(values[-1]))


def extract_main_text(pages: DataFrame, model: TextModel, html_col: str = "html", into: str = "text") -> DataFrame:
    """Add column ``into``: the article of each whole page, without menus, notices, forms, comments and the like.

    Character references are decoded, white space inside a block is one space, and
    blocks follow each other in page order after one space.  A null or empty page,
    or one without main text, gives an empty text.  Repeated rows get equal texts;
    all other columns stay; nothing is shuffled.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            texts: list[str] = []
            for part in slices(pa.RecordBatch.from_arrays([column], names=["html"]), "html", 1 << 20):
                texts += model.extract(part.column("html").to_pylist())
            yield pa.array(texts, pa.string())

    return pages.withColumn(into, extract(F.col(html_col)))
