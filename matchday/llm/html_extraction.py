"""Main text of web pages: gradient-boosted trees judge the nodes of each page, and one decoding settles them together.

The trees learn from pages that mark their article themselves. Their features are the density of text, links and
markup below a node, the words of its tag and attributes and of those above it, its depth, and its share among its siblings.
A node counts as content if any main text lies below it, so a page is decoded from the leaves up: a dropped node takes
all below it along, and a kept one keeps all above it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that begin a block of their own.
BLOCKS = set("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that seldom hold main text. They are judged like blocks, as a form may stand around a whole page or never end.
DOUBTFUL = set("button form iframe noscript select svg template".split())
BLOCKS |= DOUBTFUL
#: Elements of plain characters, which end only at their own end tag and are never main text.
SILENT = "script|style|title|textarea"
#: An element that such a tag closes, if it is open.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}} | {tag: set() for tag in DOUBTFUL - {"form"}}
#: Words in tags, classes and ids that speak for the main text or against it.
CONTENT_WORDS = set("article main content post entry story body text".split())
OTHER_WORDS = set(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies disclaimer discussion disqus footer form gdpr header login menu modal nav navbar navigation "
    "newsletter notice pager pagination popup privacy promo promotion reactions recommended related replies reply respond responses share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
) | DOUBTFUL

TOKEN = re.compile(rf"""<!--.*?(?:-->|$)|<({SILENT})\b(?:"[^"]*"|'[^']*'|[^'">])*>.*?(?:</\1\s*>|$)|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|$)|<[!?/][^>]*(?:>|$)|[^<]+|<""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
FEATURES = 12


class Page:
    """Nodes of a page in page order: blocks, and pieces of text below them."""

    def __init__(self, source: str):
        self.parent, self.words, self.text, self.link, self.tags = [-1], [set()], [""], [0], [1]
        self.open, self.run, self.linked, self.in_link = [("", 0)], [], 0, False
        for token in TOKEN.finditer(source):
            close, tag, attributes = token.group(2, 3, 4)
            if tag is None:
                if source[token.start()] != "<" or token.end() == token.start() + 1:
                    self.run.append(token[0])
                    self.linked += len(token[0]) * self.in_link
                continue
            tag = tag.lower()
            if tag not in BLOCKS:
                self.tags[self.open[-1][1]] += 1
                self.in_link = not close if tag == "a" else self.in_link
                if tag == "br":
                    self.run.append(" ")
                continue
            self.flush()
            if close:
                if any(name == tag for name, _ in self.open):
                    while self.open.pop()[0] != tag:
                        pass
                continue
            while self.open[-1][0] in CLOSES.get(tag, {"p"}):
                self.open.pop()
            names = " ".join(x or y or z for x, y, z in NAMES.findall(attributes))
            self.add({tag, *re.split(r"[^a-z0-9]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", names).lower())}, "", 0)
            if tag != "hr":
                self.open.append((tag, len(self.parent) - 1))
        self.flush()

    def add(self, words: set[str], text: str, linked: int) -> None:
        self.parent.append(self.open[-1][1])
        self.words.append(words)
        self.text.append(text)
        self.link.append(linked)
        self.tags.append(1)

    def flush(self) -> None:
        text = " ".join(html.unescape("".join(self.run)).split())
        if text:
            self.add(set(), text, min(self.linked, len(text)))
        self.run, self.linked, self.in_link = [], 0, False

    def features(self) -> np.ndarray:
        size = len(self.parent)
        chars, link, tags, stops = [len(t) for t in self.text], self.link[:], self.tags[:], [sum(map(t.count, ".,;")) for t in self.text]
        depth, good, bad, doubt, place, children = [0] * size, [0] * size, [0] * size, [0] * size, [0] * size, [0] * size
        for i in range(1, size):
            up = self.parent[i]
            depth[i], place[i] = depth[up] + 1, children[up]
            children[up] += 1
            content = bool(self.words[i] & CONTENT_WORDS - {"body"})
            good[i] = good[up] + content
            bad[i] = bad[up] + bool(self.words[i] & OTHER_WORDS - DOUBTFUL)
            doubt[i] = 0 if content else doubt[up] or int(bool(self.words[i] & DOUBTFUL))  # a form around an article says nothing against it
        for i in range(size - 1, 0, -1):
            up = self.parent[i]
            for total in (chars, link, tags, stops):
                total[up] += total[i]
        below = [0] * size  # words for and against that occur further down
        for i in range(size - 1, 0, -1):
            below[self.parent[i]] |= below[i] | bool(self.words[i] & CONTENT_WORDS - {"body"})
        rows = [(depth[i], np.log1p(chars[i]), link[i] / (chars[i] + 1), tags[i] / (chars[i] + 1), stops[i] / (chars[i] + 1), good[i], bad[i] + doubt[i], below[i], place[i], children[self.parent[i]], chars[i] / (chars[self.parent[i]] + 1), bool(self.text[i])) for i in range(size)]
        return np.array(rows, float)

    def marked(self) -> np.ndarray | None:
        """Which nodes lead to text of the page's own article or main element; None if it marks none."""
        inside = [False] * len(self.parent)
        for i in range(1, len(inside)):
            inside[i] = (inside[self.parent[i]] or bool(self.words[i] & {"article", "main"})) and not self.words[i] & OTHER_WORDS
        if not any(inside):
            return None
        leads = [x and bool(t) for x, t in zip(inside, self.text, strict=True)]
        for i in range(len(leads) - 1, 0, -1):
            leads[self.parent[i]] |= leads[i]
        return np.array(leads)

    def main_text(self, odds: np.ndarray) -> str:
        """Text of the best consistent choice of nodes, given the log-odds of each to be content."""
        gain = odds.tolist()
        for i in range(len(gain) - 1, 0, -1):  # what keeping a node adds over dropping it with all below it
            gain[self.parent[i]] += max(0.0, gain[i])
        kept = [True] * len(gain)
        for i in range(1, len(gain)):
            kept[i] = kept[self.parent[i]] and gain[i] > 0
        return "\n\n".join(t for t, k in zip(self.text, kept, strict=True) if k and t)


Trees = list[list[tuple[int, float, float]]]


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int, tree: list) -> None:
    """Adds a node (feature, threshold, value) and, in order, its two branches; feature -1 is a leaf."""
    value = gradient[rows].sum() / (weight[rows].sum() + 1)
    best, split = 1e-3, None
    for feature in range(x.shape[1]) if depth else ():
        column = x[rows, feature]
        for threshold in np.unique(np.quantile(column, np.linspace(0, 1, 17)[:-1])):
            left = column <= threshold
            if left.all():
                continue
            g, h = gradient[rows[left]].sum(), weight[rows[left]].sum()
            rest = gradient[rows].sum() - g, weight[rows].sum() - h
            gain = g * g / (h + 1) + rest[0] ** 2 / (rest[1] + 1) - gradient[rows].sum() ** 2 / (weight[rows].sum() + 1)
            if gain > best:
                best, split = gain, (feature, float(threshold), left)
    if split is None:
        tree.append((-1, 0.0, float(value)))
        return
    feature, threshold, left = split
    at = len(tree)
    tree.append((feature, threshold, 0.0))
    _grow(x, gradient, weight, rows[left], depth - 1, tree)
    tree[at] = (feature, threshold, float(len(tree)))  # where the right branch begins
    _grow(x, gradient, weight, rows[~left], depth - 1, tree)


def _tree_values(tree: list[tuple[int, float, float]], x: np.ndarray) -> np.ndarray:
    out, todo = np.zeros(len(x)), [(0, np.arange(len(x)))]
    while todo:
        at, rows = todo.pop()
        feature, threshold, value = tree[at]
        if feature < 0:
            out[rows] = value
        elif len(rows):
            left = x[rows, feature] <= threshold
            todo += [(at + 1, rows[left]), (int(value), rows[~left])]
    return out


def log_odds(trees: Trees, x: np.ndarray) -> np.ndarray:
    return sum((0.4 * _tree_values(t, x) for t in trees), np.full(len(x), 0.01))


def fit_trees(pages: DataFrame, max_pages: int = 300, rounds: int = 25, depth: int = 3) -> Trees:
    """Boosted trees for logistic loss, from at most ``max_pages`` pages that mark their article.

    The pages are those with the smallest ``page_id``. Without any such page there are no trees, and all text but that of
    silent elements is kept.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("html").to_pylist():
                page = Page(source)
                label = page.marked()
                if label is not None:
                    x = np.column_stack([page.features(), label])
                    yield pa.RecordBatch.from_arrays([pa.array(x.tolist(), pa.list_(pa.float64()))], ["row"])

    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    last = marked.select("page_id").orderBy("page_id").limit(max_pages).agg(F.max("page_id")).first()[0]
    rows = marked.where(F.col("page_id") <= F.lit(last)).limit(max_pages).select("html").mapInArrow(learn, "row array<double>").toPandas()["row"]
    if not len(rows):
        return []
    data = np.array(rows.tolist())
    x, y, trees = data[:, :FEATURES], data[:, FEATURES], []
    total = np.full(len(x), 0.01)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        tree: list[tuple[int, float, float]] = []
        _grow(x, y - p, p * (1 - p), np.arange(len(x)), depth, tree)
        total += 0.4 * _tree_values(tree, x)
        trees.append(tree)
    return trees


def extract_main_text(pages: DataFrame, trees: Trees) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of ``html``, for every row.

    Character references are decoded, white space within a block becomes one space, and blocks are joined by an empty
    line. Null, empty and broken pages give what text they have, else an empty string. Other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                found = [Page(source or "") for source in part.column("html").to_pylist()]
                x = [page.features() for page in found]
                odds = np.split(log_odds(trees, np.concatenate(x)), np.cumsum([len(a) for a in x])[:-1])
                texts = [page.main_text(o) for page, o in zip(found, odds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
