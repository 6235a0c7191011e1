"""The main text of web pages, chosen by gradient-boosted trees over the nodes of the page.

Block elements and runs of text are the nodes. The trees judge each node from the density
and amount of text below it, its links, marks and tags, its depth, its siblings, and the
names in its attributes and those of its ancestors. Decoding then picks the set of nodes
with the greatest total score in which every chosen node's ancestors are chosen too, so a
dropped sidebar takes all its paragraphs with it. Each judgement weighs as much as the text
it decides on.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.page_layouts import Layouts
from runlens.llm.storage import stored

# Pages that the training layouts take their sentences from, the longest of them, and layouts for each.
TRAINING_PAGES, LONGEST_TRAINING_PAGE, LAYOUTS = 300, 1 << 17, 4

BLOCKS = set("""address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hgroup hr ins li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text is no page text, and those whose content holds no tags.
SILENT = set("button canvas datalist head iframe noembed noframes noscript object script select style svg template textarea title".split())
RAW = set("iframe noembed noframes script style textarea title xmp".split())
# An open element that ends where one of these starts, unless a container stands between them.
CLOSED_BY = {"p": BLOCKS - {"ins"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "tr": {"tr", "tbody", "tfoot"}}

_ATTRIBUTE = r"""[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+|))?+"""
TOKEN = re.compile(rf"<!--(?:>|->|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:{_ATTRIBUTE})*+)[\s/]*+(?:>|\Z)|<[!?/][^>]*+>?", re.S)
NAMES = re.compile(r"""(?:^|[\s"'])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Parts of names that speak for main text, and against it; short ones count as whole words only.
FOR = re.compile(r"article|content|story|entry|\b(?:post|main|body|text|blog|news|prose)\b")
AGAINST = re.compile(r"""sidebar|comment|footer|header|banner|advert|sponsor|promo|cookie|consent|notice|newsletter|subscribe|signup|login|search|
breadcrumb|navigation|navbar|related|recommend|teaser|share|social|widget|copyright|masthead|colophon|disqus|discussion|replies|responses|popup|
modal|complementary|contentinfo|pagination|hidden|\b(?:nav|menu|ads?|aside|form|side|rail|legal|alert|gdpr|message|more|follow|toolbar|topnav|
secondary|bottom|top)\b""".replace("\n", ""))
MARKS = re.compile(r"[.,;:!?]")

FEATURES = 24


@lru_cache(maxsize=10_000)
def _votes(names: str) -> tuple[int, int]:
    text = re.sub(r"([a-z])([A-Z])|[_-]", r"\1 \2", names).lower()
    return len(FOR.findall(text)), len(AGAINST.findall(text))


def _name_votes(tag: str, attributes: str) -> tuple[int, int]:
    """How many parts of the element's names speak for main text, and against it."""
    return _votes(" ".join([tag, *NAMES.findall(attributes)]))


class Nodes:
    """The nodes of some pages in page order, as parallel lists; runs of text are leaves."""

    def __init__(self):
        self.parent, self.end, self.depth, self.kind, self.votes = [], [], [], [], []
        self.chars, self.linked, self.words, self.marks, self.main = [], [], [], [], []
        self.texts: list[str] = []
        self.pages = [0]

    def _add(self, parent: int, kind: str, votes: tuple[int, int], main: bool, text: str = "", linked: int = 0) -> int:
        self.parent.append(parent)
        self.end.append(len(self.parent))
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.kind.append(kind)
        self.votes.append(votes)
        self.chars.append(len(text))
        self.linked.append(min(linked, len(text)))
        self.words.append(text.count(" ") + 1 if text else 0)
        self.marks.append(len(MARKS.findall(text)))
        self.main.append(main)
        self.texts.append(text)
        return len(self.parent) - 1

    def read(self, page: str) -> None:
        """Add a page. Missing and misplaced end tags are taken as browsers take them, as far as blocks go."""
        stack = [(self._add(-1, "html", (0, 0), True), "html")]
        run, links, linked, silent, at = [], 0, 0, [], 0

        def flush():
            nonlocal run, linked
            text = " ".join("".join(run).split())
            if text:
                self._add(stack[-1][0], "#text", (0, 0), self.main[stack[-1][0]], text, linked)
            run, linked = [], 0

        def close(depth: int):
            for node, _ in stack[depth:]:
                self.end[node] = len(self.parent)
            del stack[depth:]

        while at < len(page):
            token = TOKEN.search(page, at)
            if not silent and (text := page[at:token.start() if token else len(page)]):
                text = html.unescape(text) if "&" in text else text
                run.append(text)
                linked += len(text) if links else 0
            if token is None:
                break
            at = token.end()
            if token[2] is None:
                continue
            tag = token[2].lower()
            if token[1]:  # an end tag
                if silent:
                    if tag in silent:
                        del silent[silent.index(tag):]
                elif tag == "a":
                    links = 0
                elif tag in BLOCKS and (depth := next((i for i in range(len(stack) - 1, 0, -1) if stack[i][1] == tag), 0)):
                    flush()
                    close(depth)
                continue
            if tag in RAW:
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif tag == "body" or silent == ["head"] and tag in BLOCKS:
                silent.clear()
                if tag != "body":
                    at = token.start()  # read it again, outside the head
            elif tag in SILENT:
                silent.append(tag)
            elif silent:
                continue
            elif tag == "a":
                links = 1
            elif tag == "br":
                run.append(" ")
            elif tag in BLOCKS:
                flush()
                for i in range(len(stack) - 1, 0, -1):
                    if tag in CLOSED_BY.get(stack[i][1], ()):
                        close(i)
                        break
                    if stack[i][1] in ("ul", "ol", "dl", "table", "div", "td", "th", "blockquote"):
                        break
                node = self._add(stack[-1][0], tag, _name_votes(tag, token[3]), "data-main" in token[3])
                if tag not in EMPTY:
                    stack.append((node, tag))
        flush()
        close(0)
        self.pages.append(len(self.parent))

    def features(self) -> np.ndarray:
        """One row of ``FEATURES`` numbers for each node."""
        n = len(self.parent)
        parent, end, depth = np.array(self.parent), np.array(self.end), np.array(self.depth)
        start = np.arange(n)
        page = np.repeat(np.array(self.pages[:-1], int), np.diff(self.pages))
        up = np.where(parent < 0, start, parent)
        below = lambda values: (total := np.append(0, np.cumsum(values)))[end] - total[start]
        leaf = np.array([k == "#text" for k in self.kind])
        own = np.array(self.chars)
        chars, linked, words, marks, runs = map(below, (own, self.linked, self.words, self.marks, leaf))
        self.mass = chars
        before = np.append(0, np.cumsum(own))
        whole = np.maximum(chars[page], 1)
        good, bad = np.array(self.votes).reshape(-1, 2).T
        # the votes of all ancestors: each node's count from the node after it to its end
        above = lambda values: np.cumsum(np.append(0, values) - np.bincount(end, values, n + 1))[:n]
        above_good, above_bad = above(good), above(bad)
        # siblings: the nodes of one parent in page order; pages are no siblings
        order = np.lexsort((start, parent))
        same = np.append(False, (parent[order][1:] == parent[order][:-1]) & (parent[order][1:] >= 0))
        previous, following = np.full(n, -1), np.full(n, -1)
        previous[order[1:]] = np.where(same[1:], order[:-1], -1)
        following[order[:-1]] = np.where(same[1:], order[1:], -1)
        siblings = np.bincount(up, minlength=n)[up]
        size, density = np.log1p(chars), linked / np.maximum(chars, 1)
        beside = lambda values, at: np.where(at < 0, -1, values[at])
        inner = np.where(leaf, up, start)
        tags = np.array([self.kind[i] for i in inner])
        heading = np.isin(tags, ["h1", "h2", "h3", "h4", "h5", "h6"])
        return np.stack([
            size, chars / whole, density, words / np.maximum(runs, 1), marks / np.maximum(words, 1), np.minimum(depth, 30), (end - start) / (chars + 1),
            (before[start] - before[page]) / whole, siblings, beside(size, previous), beside(size, following), beside(density, previous),
            beside(density, following), chars / np.maximum(chars[up], 1), good, bad, above_good, above_bad, density[up], size[up], heading, tags == "li",
            tags == "p", leaf], axis=1).astype(float)


def choose(nodes: Nodes, score: np.ndarray) -> list[str]:
    """The main text of each page: the runs of text in the best set of nodes that holds every chosen node's ancestors."""
    worth = (score * nodes.mass).tolist()
    for node in range(len(worth) - 1, -1, -1):
        parent = nodes.parent[node]
        if parent >= 0 and worth[node] > 0:
            worth[parent] += worth[node]
    chosen, out = [False] * len(worth), []
    for first, last in zip(nodes.pages[:-1], nodes.pages[1:]):
        found = []
        for node in range(first, last):
            chosen[node] = worth[node] > 0 and (node == first or chosen[nodes.parent[node]])
            if chosen[node] and nodes.texts[node]:
                found.append(nodes.texts[node])
        out.append("\n\n".join(found))
    return out


class Trees:
    """Fitted trees as arrays that any task can apply."""

    def __init__(self, model: GBTClassificationModel):
        rows = []

        def add(node, weight) -> int:
            at = len(rows)
            rows.append([0, np.inf, at, at, weight * node.prediction()])
            if node.subtreeDepth():
                rows[at][:2] = node.split().featureIndex(), node.split().threshold()
                rows[at][2:4] = add(node.leftChild(), weight), add(node.rightChild(), weight)
            return at

        self.roots = [add(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights)]
        self.feature, self.threshold, self.left, self.right, self.value = map(np.array, zip(*rows))
        self.depth = max(tree.depth for tree in model.trees)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        out, row = np.zeros(len(features)), np.arange(len(features))
        for root in self.roots:
            at = np.full(len(features), root)
            for _ in range(self.depth):
                at = np.where(features[row, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            out += self.value[at]
        return 2 * out


def fit_main_text(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> Trees | None:
    """Train on layouts filled with the text of up to ``max_pages`` pages, chosen by a hash of the id.

    Longer pages than ``LONGEST_TRAINING_PAGE`` bytes are not used. Without pages there is nothing to fit.
    """
    chosen = pages.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages)
    sample = (pages.select("page_id", F.col("html").cast("string").alias("html")).where(F.octet_length("html") <= LONGEST_TRAINING_PAGE)
              .join(F.broadcast(chosen), "page_id").groupBy("page_id").agg(F.max("html").alias("html")))

    def run(batches):
        for batch in batches:
            for page_id, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own, made = Nodes(), Nodes()
                own.read(page)
                layouts = Layouts([t for t in own.texts if len(t) > 40], abs(page_id or 0))
                for _ in range(LAYOUTS):
                    made.read(layouts.page())
                features = made.features()
                # a node is wanted if main text stands below it
                total = np.append(0, np.cumsum(np.array(made.main) & (np.array(made.chars) > 0)))
                wanted = total[made.end] > total[:-1]
                filled = made.mass > 0
                yield pa.RecordBatch.from_arrays([pa.array(features[filled].tolist(), pa.list_(pa.float64())), pa.array(wanted[filled].astype(float))],
                                                 ["features", "label"])

    rows = stored(sample.mapInArrow(run, "features array<double>, label double").withColumn("features", array_to_vector("features")), "layout-nodes")
    if rows.isEmpty():
        return None
    return Trees(GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.3, seed=5).fit(rows))


def extract_main_text(pages: DataFrame, trees: Trees | None) -> DataFrame:
    """The columns of ``pages`` with ``text``, the page's main text, in place of ``html``.

    Blocks stand in page order, two line ends apart; white space within a block is one space.
    Character references are decoded. A null or empty page has an empty text.
    """
    keep = [c for c in pages.columns if c not in ("html", "text")]
    rows = pages.select(*keep, F.col("html").cast("string").alias("text"))

    def run(batches):
        for batch in batches:
            texts, nodes, size = [], Nodes(), 0
            for page in batch.column(len(keep)):
                page = page.as_py() or ""
                nodes.read(page)
                size += len(page)
                if size > 1 << 20:  # about a megabyte of pages at a time
                    texts += choose(nodes, trees.log_odds(nodes.features()))
                    nodes, size = Nodes(), 0
            texts += choose(nodes, trees.log_odds(nodes.features())) if len(nodes.pages) > 1 else []
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], batch.schema.names)

    return rows.mapInArrow(run, rows.schema) if trees else rows.withColumn("text", F.lit(""))
