"""Extracts the main text of web pages with a graphical model over their element trees.

A page's block elements are the nodes of a tree. Every node has a potential for being main text,
from its tag, its names and the shape of its text; every parent and child have a potential for
agreeing. Messages passed up and then down the tree give each node's exact marginal. The
weights are learned from pages whose own markup tells which parts are the main text.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.shared import release_memory
from loadlens.llm.words import blocks
from loadlens.sources.tables import read_table

# The model learns from at most this many pages, each of at most this many characters.
TRAINING_PAGES = 300
TRAINING_CHARS = 100_000
STEPS = 150

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter output q s samp small span strike "
                   "strong sub sup time tt u var wbr img picture svg".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noframes iframe noembed xmp".split())
# A start tag ends an open element of these kinds, unless one of the named lists or tables begins in between.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
        "tr": ("tr", "table"), "option": ("option", "select"), "body": ("head", "html")}
ENDS = {tag: (frozenset(a.split()), frozenset(b.split())) for tag, (a, b) in ENDS.items()}
# Tags and names (of classes, ids and roles) that say what a part of a page is.
PART_TAGS = frozenset("head nav aside header footer form menu dialog button select fieldset noscript template object".split())
MAIN_TAGS = frozenset("article main".split())
PART_NAMES = frozenset("ad ads adsense advert advertisement advertising advertorial banner breadcrumb breadcrumbs comment comments commentlist "
                       "complementary consent contentinfo cookie cookies dialog discussion disqus feedback footer form gdpr header login masthead "
                       "menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promoted promotion "
                       "recommended related replies reply respond responses search share sharing sidebar signup social sponsor sponsored "
                       "subscribe subscription toolbar topbar widget widgets".split())
MAIN_NAMES = frozenset("article articlebody body content entry main post story text".split())
TAGS = {tag: k for k, tag in enumerate("other html body div section p li ul ol dl dd dt h1 h2 h3 h4 h5 h6 table tr td th blockquote pre figure "
                                       "figcaption article main nav aside header footer form head".split())}
PLAIN, PART, MAIN = 0, 1, 2
# Text right inside these is a paragraph of its own.
BARE = frozenset(["", "html", "body"])

_TAG = re.compile(r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|(/?)([a-zA-Z][^\s/>]*)([^>]*+)>|[!?/][^>]*+>)""", re.S)
_NAMES = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"[\x20\x09-\x0D]+")
_SENTENCE = re.compile(r"[.!?,;:]")


def cue(tag: str, attributes: str) -> int:
    """What a tag and its names say about a part of the page; contradicting names say nothing."""
    names = {w.lower() for value in _NAMES.findall(attributes) for w in _WORD.findall(value)} if "=" in attributes else ()
    part, main = not PART_NAMES.isdisjoint(names), not MAIN_NAMES.isdisjoint(names)
    if part and main:
        return PLAIN
    if part or tag in PART_TAGS:
        return PART
    return MAIN if main or tag in MAIN_TAGS else PLAIN


class Page:
    """The block elements of one page, parents first, and its pieces of text in order.

    An end tag that opens nothing is left out, and what is still open at the end is closed. A
    cut-off tag is text up to the page's end. Scripts, styles and comments have no text.
    """

    def __init__(self, source: str):
        self.parent, self.tag, self.cue = [-1], [0], [PLAIN]
        # Characters, characters in links and sentence marks of the text right inside each node.
        self.shape = [[0, 0, 0]]
        self.pieces: list[tuple[int, str]] = []
        self._stack: list[tuple[str, int]] = [("", 0)]
        self._open = {"": 1}
        self._gap, self._link = False, False
        self._read(source)

    def _text(self, text: str) -> None:
        if "&" in text:
            text = markup.unescape(text)
        filled = len(text) if not text.isspace() else 0
        if filled and self._stack[-1][0] in BARE:
            self._start("p", "")
        node = self._stack[-1][1]
        if filled:
            shape = self.shape[node]
            shape[0] += filled
            shape[1] += filled if self._link else 0
            shape[2] += len(_SENTENCE.findall(text))
        self.pieces.append((node, " " + text if self._gap else text))
        self._gap = False

    def _pop(self) -> None:
        self._open[self._stack.pop()[0]] -= 1

    def _start(self, tag: str, attributes: str) -> None:
        if self._stack[-1][0] == "p":
            self._pop()
        if tag in ENDS:
            same, scope = ENDS[tag]
            for at in range(len(self._stack) - 1, 0, -1):
                if self._stack[at][0] in scope:
                    break
                if self._stack[at][0] in same:
                    while len(self._stack) > at:
                        self._pop()
                    break
        found = cue(tag, attributes)
        if tag == "header" and (self._open.get("article") or self._open.get("main")):
            tag, found = "div", PLAIN  # the heading of the text itself
        self.parent.append(self._stack[-1][1])
        self.tag.append(TAGS.get(tag, 0))
        self.cue.append(found)
        self.shape.append([0, 0, 0])
        self._stack.append((tag, len(self.parent) - 1))
        self._open[tag] = self._open.get(tag, 0) + 1

    def _end(self, tag: str) -> None:
        if tag == "header" and not self._open.get(tag):
            tag = "div"
        if tag and self._open.get(tag):
            while self._stack[-1][0] != tag:
                self._pop()
            self._pop()

    def _read(self, source: str) -> None:
        at, last = 0, source.rfind(">") + 1  # no tag ends later
        while match := _TAG.search(source, at, last):
            if match.start() > at:
                self._text(source[at : match.start()])
            if source.startswith("<!--", match.start()):
                end = source.find("-->", match.start() + 2)
                at = end + 3 if end >= 0 else len(source)
                continue
            at = match.end()
            closing, tag, attributes = match.group(1, 2, 3) if match.group(2) else match.group(4, 5, 6)
            if not tag:
                continue
            tag = tag.lower()
            if tag in RAW:
                if not closing:
                    end = re.compile(f"</{tag}", re.I).search(source, at)
                    at = end.start() if end else len(source)
            elif tag in INLINE:
                self._link = not closing if tag == "a" else self._link
            else:
                self._gap, self._link = True, False
                if closing:
                    self._end(tag)
                elif tag not in VOID:
                    self._start(tag, attributes)
        if at < len(source):
            self._text(source[at:])

    def text(self, main: np.ndarray) -> str:
        """The text of the chosen nodes in page order, white space in one, blocks one space apart."""
        return _SPACE.sub(" ", "".join([text for node, text in self.pieces if main[node]])).strip(" ")


class Forest:
    """The trees of several pages with the features of all their nodes."""

    def __init__(self, parent: np.ndarray, tag: np.ndarray, cues: np.ndarray, shape: np.ndarray):
        self.parent, self.tag, self.cue, self.shape = parent, tag, cues.copy(), shape
        depth, above = (parent >= 0).astype(np.int64), parent.copy()
        while (up := above >= 0).any():  # every step doubles the distance to the node above
            depth[up] += depth[above[up]]
            above[up] = above[above[up]]
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
        for level in self.levels[1:]:  # a cue holds for all that lies inside, up to a menu or comments in an article
            own, around = self.cue[level], self.cue[parent[level]]
            self.cue[level] = np.where((around == PLAIN) | (own == PART), own, around)

    @classmethod
    def of(cls, pages: list[Page]) -> Forest:
        sizes = np.array([len(p.parent) for p in pages])
        parent = np.concatenate([np.array(p.parent) for p in pages])
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        return cls(np.where(parent < 0, -1, parent + first), *(np.concatenate([np.array(getattr(p, name)) for p in pages])
                                                              for name in ("tag", "cue", "shape")))

    def features(self) -> np.ndarray:
        """The numbers of each node's features: one for its tag, its cue, its length, its links and its sentences."""
        chars, linked, marks = self.shape.T
        length = np.searchsorted([1, 20, 80, 300], chars, side="right")
        links = np.where(linked == 0, 0, np.where(2 * linked < chars, 1, 2))
        sentences = np.searchsorted([1, 3], marks, side="right")
        return np.stack([self.tag, len(TAGS) + self.cue, len(TAGS) + 3 + length, len(TAGS) + 8 + links, len(TAGS) + 11 + sentences], axis=1)


N_FEATURES = len(TAGS) + 14


class Model:
    """Weights of the features for being main text, and of (cue, parent's state, node's state)."""

    def __init__(self, nodes: np.ndarray | None = None, edges: np.ndarray | None = None):
        self.nodes = np.zeros(N_FEATURES) if nodes is None else nodes
        self.edges = np.zeros((3, 2, 2)) if edges is None else edges

    def marginals(self, forest: Forest, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each node to be main text, and of each pair of states of its parent and itself."""
        n = len(forest.parent)
        belief, sent, pairs = np.zeros((n, 2)), np.zeros((n, 2)), np.zeros((n, 2, 2))
        belief[:, 1] = self.nodes[features].sum(axis=1)
        for level in reversed(forest.levels[1:]):
            sent[level] = np.logaddexp.reduce(belief[level][:, None, :] + self.edges[forest.cue[level]], axis=2)
            np.add.at(belief, forest.parent[level], sent[level])
        belief -= np.logaddexp.reduce(belief, axis=1, keepdims=True)
        for level in forest.levels[1:]:
            above = forest.parent[level]
            joint = (belief[above] - sent[level])[:, :, None] + self.edges[forest.cue[level]] + belief[level][:, None, :]
            joint -= np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None]
            belief[level] = np.logaddexp.reduce(joint, axis=1)
            pairs[level] = np.exp(joint)
        return np.exp(belief[:, 1]), pairs


def _variants(forest: Forest, seed: int) -> Iterator[tuple[Forest, np.ndarray]]:
    """The labelled pages as they are, without the hints of their markup, without the element around
    the main text, and with some of the text moved into another part, which is then no main text."""
    labels = forest.cue == MAIN
    yield forest, labels
    hidden = np.isin(forest.tag, [TAGS[t] for t in ("article", "main", "nav", "aside", "footer", "header", "form")])
    plain = np.where(hidden, TAGS["div"], forest.tag), np.where(forest.tag == TAGS["head"], PART, PLAIN), forest.shape
    yield Forest(forest.parent, *plain), labels
    outer = labels & ~labels[forest.parent]
    inside = (forest.parent >= 0) & outer[forest.parent]
    yield Forest(np.where(inside, forest.parent[forest.parent], forest.parent), *plain), labels & ~outer
    rng = np.random.default_rng(seed)
    inner = np.flatnonzero(labels & (forest.parent >= 0) & (rng.random(len(labels)) < 0.3))
    inner = inner[labels[forest.parent[inner]]]
    homes, home = np.unique(forest.parent[inner], return_inverse=True)
    if not len(homes):
        return
    parent = np.concatenate([forest.parent, np.where(rng.random(len(homes)) < 0.7, homes, forest.parent[homes])])
    parent[inner] = len(forest.parent) + home
    tags = rng.choice([TAGS[t] for t in ("div", "section", "ul", "form", "aside")], len(homes))
    moved = Forest(parent, np.append(forest.tag, tags), np.append(forest.cue, np.full(len(homes), PART)),
                   np.concatenate([forest.shape, np.zeros((len(homes), 3), np.int64)]))
    yield moved, moved.cue == MAIN


def fit(pages: list[str], steps: int = STEPS, rate: float = 0.3, decay: float = 1e-4) -> Model:
    """Learns from labelled pages by following the gradient of their likelihood."""
    model = Model()
    if not pages:
        return model
    known = [(f, f.features(), y) for f, y in _variants(Forest.of([Page(p) for p in pages]), len(pages))]
    squares = [np.full_like(model.nodes, 1e-8), np.full_like(model.edges, 1e-8)]
    for _ in range(steps):
        slopes = [-decay * model.nodes, -decay * model.edges]
        for forest, features, labels in known:
            likely, pairs = model.marginals(forest, features)
            slopes[0] += np.bincount(features.ravel(), np.repeat(labels - likely, features.shape[1]), N_FEATURES) / len(labels)
            inner = np.flatnonzero(forest.parent >= 0)
            seen = np.zeros((len(inner), 2, 2))
            seen[np.arange(len(inner)), labels[forest.parent[inner]].astype(int), labels[inner].astype(int)] = 1
            np.add.at(slopes[1], forest.cue[inner], (seen - pairs[inner]) / len(labels))
        for weights, slope, total in zip((model.nodes, model.edges), slopes, squares):
            total += slope * slope
            weights += rate * slope / np.sqrt(total)
    return model


def train(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> Model:
    """Learns from pages (page_id, html) that mark their main text as an article or main element.

    At most `max_pages` of them are used, in a fixed random order, and none with more than
    TRAINING_CHARS characters. Without any such page, every part of a page counts as main text.
    """
    text = F.col("html").cast("string")
    order = F.xxhash64(F.lit("sample"), F.col("page_id"), text)
    marked = pages.where((F.length(text) <= TRAINING_CHARS) & text.rlike(r"(?i)<(article|main)\b")).select(text.alias("html"), order.alias("o"))
    # The pages themselves are fetched once their order is known, so that no task sends more than it must.
    last = marked.select("o").orderBy("o").limit(max_pages).agg(F.max("o")).first()[0]
    found = marked.where(F.col("o") <= last).limit(max_pages).collect() if last is not None else []
    return fit([r["html"] for r in sorted(found)])


def extract_text(pages: DataFrame, model: Model) -> DataFrame:
    """page_id, url, text and n_chars (its code points) for every row of `pages`.

    `pages` needs page_id, url and html; other columns are ignored. The text has its character
    references decoded. Null and empty pages and those without main text have an empty text.
    Repeated rows and null ids are kept. An empty table gives no rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in blocks(batch.column("html")):
                parsed = [Page(h or "") for h in block.to_pylist()]
                forest = Forest.of(parsed)
                main = model.marginals(forest, forest.features())[0] >= 0.5
                at = np.cumsum([len(p.parent) for p in parsed])
                texts = [p.text(m) for p, m in zip(parsed, np.split(main, at[:-1]))]
                part = batch.slice(start, len(block))
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                                  pa.array(list(map(len, texts)), pa.int64())], names=["page_id", "url", "text", "n_chars"])
        release_memory()

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of a data folder, learned from the pages that mark theirs."""
    pages = read_table(spark, data_dir, "pages")
    return extract_text(pages, train(pages))
