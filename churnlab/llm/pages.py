"""Main text of web pages: boosted trees over the elements, decoded over the whole tree.

Every element of a page gets features: how dense its subtree is in text and links, words of its
class, id and role, its depth, and how it stands among its siblings. Gradient-boosted trees give
the probability that it belongs to the main text. They learn from pages whose markup says where
the article is, each shown a second time without tag names and attributes, so that pages without
such markup are covered. Decoding then picks one state for each element (outside, main text, or
cut out of it) for the whole tree at once: an element can't be main text if an element around
it was cut out.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_SILENT = set("head title script style noscript template iframe object svg canvas".split())
_INLINE = set("a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark meter "
              "q s samp small span strike strong sub sup time tt u var wbr".split())
_CLOSES_P = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 "
                "h5 h6 header hr main menu nav ol p pre section table ul".split())
_ALIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPE = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"},
          "th": {"table"}, "option": {"select"}}
#: Names by which markup marks the article, and what is not part of it.
_MAIN = set("article main content post entry story body articlebody text".split())
_OTHER = set("nav navigation menu header footer aside sidebar side ad ads advert advertisement banner sponsored "
             "promo comment comments reply replies discussion respond cookie consent notice alert popup modal "
             "newsletter subscribe form search login share social related recommended breadcrumb breadcrumbs "
             "pagination complementary contentinfo dialog widget toolbar copyright legal".split())
_COMMENTS = set("comment comments reply replies discussion respond".split())
_FORMS = set("form button select textarea input fieldset option".split())
_WORD = re.compile(r"[A-Z]?[a-z]+")


@dataclass
class _Tree:
    tags: list[str] = field(default_factory=list)
    names: list[frozenset] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    #: (element, number of the block, text)
    texts: list[tuple[int, int, str]] = field(default_factory=list)


class _Reader(HTMLParser):
    """Elements of a page with their parents, and its text cut into blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tree = _Tree(["#page"], [frozenset()], [-1])
        self.open = [0]
        self.block = self.silent = 0

    def _close(self, to: int) -> None:
        for element in self.open[to:]:
            tag = self.tree.tags[element]
            self.silent -= tag in _SILENT
            self.block += tag not in _INLINE
        del self.open[to:]

    def _close_open(self, tags: set[str], scope: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.tree.tags[self.open[i]]
            if tag in tags:
                self._close(i)
                return
            if tag in scope:
                return

    def handle_starttag(self, tag, attrs):
        if tag in _CLOSES_P:
            self._close_open({"p"}, {"td", "th", "li", "div", "section", "article", "button"})
        if tag in _ALIKE:
            self._close_open(_ALIKE[tag], _SCOPE[tag])
        if tag == "body":
            self._close(1)
        if tag == "br":
            if self.tree.texts and not self.silent:
                self.tree.texts.append((self.open[-1], self.block, " "))
            return
        self.block += tag not in _INLINE
        words = [w for name, value in attrs if value and name in ("class", "id", "role", "itemprop")
                 for w in _WORD.findall(value)]
        self.tree.tags.append(tag)
        self.tree.names.append(frozenset(map(str.lower, words)))
        self.tree.parents.append(self.open[-1])
        if tag not in _VOID:
            self.open.append(len(self.tree.tags) - 1)
            self.silent += tag in _SILENT

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and tag not in _SILENT and tag not in _CLOSES_P:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.tree.tags[self.open[i]] == tag:
                self._close(i)
                return

    def handle_data(self, data):
        if not self.silent:
            self.tree.texts.append((self.open[-1], self.block, data))


def read_tree(html: str) -> _Tree:
    reader = _Reader()
    reader.feed(html)
    reader.close()
    return reader.tree


def element_features(tree: _Tree) -> np.ndarray:
    """A row of features per element."""
    count = len(tree.tags)
    parents = np.array(tree.parents)
    own, stops = np.zeros(count), np.zeros(count)
    for element, _, text in tree.texts:
        own[element] += len(text)
        stops[element] += text.count(".") + text.count(",")
    link = np.array([tag == "a" for tag in tree.tags])
    text, linked, marks, below = own.copy(), np.where(link, own, 0), stops.copy(), np.ones(count)
    depth, siblings, place = np.zeros(count), np.zeros(count), np.zeros(count)
    paragraphs = np.array([tag == "p" for tag in tree.tags], float)
    for i in range(1, count):
        depth[i] = depth[parents[i]] + 1
        place[i] = siblings[parents[i]]
        siblings[parents[i]] += 1
    for i in range(count - 1, 0, -1):
        up = parents[i]
        text[up] += text[i]
        linked[up] += text[i] if link[i] else linked[i]
        marks[up] += marks[i]
        below[up] += below[i]
        paragraphs[up] += paragraphs[i]
    up = np.maximum(parents, 0)
    tags = [frozenset([t]) | n for t, n in zip(tree.tags, tree.names, strict=True)]
    has = [np.array([bool(names & words) for names in tags], float) for words in (_MAIN, _OTHER, _FORMS)]
    for values in has:  # what an element around it says
        for i in range(1, count):
            values[i] = max(values[i], 0.5 * (values[parents[i]] > 0))
    size = np.maximum(text, 1)
    return np.stack([
        np.log1p(text), text / max(1, text[0]), text / np.maximum(text[up], 1), linked / size,
        np.log1p(text / below), 100 * marks / size, own / size, np.minimum(depth, 20),
        np.minimum(siblings[up], 50), place / np.maximum(siblings[up], 1), np.log1p(paragraphs),
        np.log1p(paragraphs[up]), np.log1p(text[up]), linked[up] / np.maximum(text[up], 1), *has], axis=1)


#: Features that come from tag names and attributes.
NAMED = (14, 15, 16)


def _marks_article(tag: str, names: frozenset) -> bool:
    """Whether the markup says that an element is the article. Its tag does, unless it is a reader's
    comment; a word of its class, id or role does if no word for other parts stands beside it, as
    in ``main-menu``."""
    if tag in ("article", "main"):
        return not names & _COMMENTS
    return bool(names & {"article", "main", "articlebody"}) and not (names | {tag}) & (_OTHER | _FORMS)


def marked_labels(tree: _Tree) -> np.ndarray | None:
    """Whether each element is inside the marked article and in nothing marked otherwise; None
    if the page doesn't mark one."""
    states = np.zeros(len(tree.tags), bool)
    seen = False
    for i in range(1, len(tree.tags)):
        states[i] = states[tree.parents[i]]
        if _marks_article(tree.tags[i], tree.names[i]):
            states[i] = seen = True
        elif (tree.names[i] | {tree.tags[i]}) & (_OTHER | _FORMS):
            states[i] = tree.tags[i] == "header" and states[i]
    return states if seen else None


@dataclass
class BoostedTrees:
    """Trees of depth 3 as arrays: feature and limit of each of 7 nodes, value of each of 8 leaves."""
    start: float
    features: np.ndarray
    limits: np.ndarray
    values: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for features, limits, values in zip(self.features, self.limits, self.values, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(3):
                node = 2 * node + 1 + (rows[every, features[node]] > limits[node])
            total += values[node - 7]
        return 1 / (1 + np.exp(-total))


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 40, rate: float = 0.3,
          bins: int = 32) -> BoostedTrees:
    """Fit trees on the gradient of the log-loss, with splits at quantiles of each feature."""
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(c, r, "left") for c, r in zip(cuts, rows.T, strict=True)], axis=1)
    share = np.clip(labels.mean(), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    total = np.full(len(rows), start)
    out = BoostedTrees(start, np.zeros((trees, 7), np.int64), np.full((trees, 7), np.inf), np.zeros((trees, 8)))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(3):
            for number in range(2 ** level - 1, 2 ** (level + 1) - 1):
                here = np.flatnonzero(node == number)
                best = (1e-6, 0, np.inf)
                for feature in range(rows.shape[1]) if len(here) > 20 else ():
                    at = binned[here, feature]
                    g = np.cumsum(np.bincount(at, gradient[here], bins))
                    h = np.cumsum(np.bincount(at, weight[here], bins)) + 1.0
                    gain = g ** 2 / h + (g[-1] - g) ** 2 / (h[-1] - h + 2.0) - g[-1] ** 2 / h[-1]
                    cut = int(gain[:-1].argmax())
                    if gain[cut] > best[0]:
                        best = (gain[cut], feature, cuts[feature, cut])
                out.features[tree, number], out.limits[tree, number] = best[1:]
                node[here] = 2 * number + 1 + (rows[here, best[1]] > best[2])
        leaf = node - 7
        out.values[tree] = rate * (np.bincount(leaf, gradient, 8) / (np.bincount(leaf, weight, 8) + 1.0))
        total += out.values[tree][leaf]
    return out


def decode(tree: _Tree, chance: np.ndarray, switch: float = 12.0) -> np.ndarray:
    """Whether each element's own text is main text: the best states for the whole tree.

    States are outside (0), main text (1) and cut out of it (2). Below 0 come 0 and 1, below 1
    come 1 and 2, below 2 only 2. Characters count by how sure their element is; to begin the
    main text costs as much as one sure character. To cut an element out of it costs ``switch``
    times the odds that the element is main text: next to nothing if it surely isn't, however
    short it is, and much where the trees are in doubt, so that sentences stay whole.
    """
    count = len(tree.tags)
    own = np.zeros(count)
    for element, _, text in tree.texts:
        own[element] += len(text.strip())
    gain = np.zeros((count, 3))
    gain[:, 1] = own * (2 * chance - 1)
    cost = switch * chance / np.maximum(1 - chance, 1e-9)
    chosen = np.zeros((count, 3), np.int64)
    for i in range(count - 1, 0, -1):
        outside, main, cut = gain[i]
        chosen[i] = (1 if main - 1 > outside else 0, 2 if cut - cost[i] > main else 1, 2)
        gain[tree.parents[i]] += (max(outside, main - 1), max(main, cut - cost[i]), cut)
    states = np.zeros(count, np.int64)
    for i in range(1, count):
        states[i] = chosen[i, states[tree.parents[i]]]
    return states == 1


def main_text(html: str, model: BoostedTrees) -> str:
    """The main text of a page: white space inside a block as one space, blocks two lines apart."""
    tree = read_tree(html)
    keep = decode(tree, model.probability(element_features(tree)))
    blocks: dict[int, list[str]] = {}
    for element, block, text in tree.texts:
        if keep[element]:
            blocks.setdefault(block, []).append(text)
    texts = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(t for t in texts if t)


def train_extractor(pages: list[str]) -> BoostedTrees:
    """Learn from pages that mark their article; without any, dense text counts as main text."""
    rows, labels = [], []
    for html in pages:
        tree = read_tree(html)
        marked = marked_labels(tree)
        features = element_features(tree)
        if marked is None:
            marked = (features[:, 0] > 4) & (features[:, 3] < 0.3) & (features[:, 15] == 0)
        text = features[:, 0] > 0
        plain = features.copy()
        plain[:, NAMED] = 0
        rows += [features[text], plain[text]]
        labels += [marked[text]] * 2
    if not rows or not any(map(len, rows)):
        return BoostedTrees(0.0, np.zeros((0, 7), np.int64), np.zeros((0, 7)), np.zeros((0, 8)))
    return boost(np.concatenate(rows), np.concatenate(labels).astype(float))


def extract_main_text(pages: DataFrame, sample: int = 400) -> DataFrame:
    """Main text of every page, from its whole HTML.

    Returns a row per row of ``pages``: page_id, url, text (empty if there is none, or if the
    html is NULL) and n_chars, its code points. ``sample`` bounds the pages that the trees are
    trained on; they are chosen by a hash of page_id, so reruns agree.
    """
    schema = "page_id long, url string, text string, n_chars long"
    part = min(1.0, 2 * sample / max(1, pages.count()))
    place = F.xxhash64("page_id") / F.lit(2.0 ** 64) + 0.5
    chosen = (pages.where((place < part) & F.col("html").isNotNull())
              .orderBy(F.xxhash64("page_id"), "page_id").limit(sample).select("html"))
    model = train_extractor([r.html for r in chosen.collect()])

    def run(batches):
        for batch in batches:
            texts = [main_text(html, model) if html else "" for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(list(map(len, texts)), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, schema)
