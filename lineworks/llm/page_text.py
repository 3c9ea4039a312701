"""Main text of web pages, found by a tree-structured graphical model.

The elements of a page and the runs of text in them form a tree. Each node is
either part of the main text or not. How a node looks (its tag, the words in
its class and id, how much text and how many links it holds) speaks for one
or the other, and so does what its parent is. Messages are passed up the tree
and down again, which gives every node the exact probability that it belongs
to the main text, with the evidence of the whole page weighed.

The weights are trained on pages whose markup says what their article is. In
training that markup is hidden in part of the pages, and foreign paragraphs
are planted into side elements, so that the model also learns to judge pages
that lack it and not to trust length alone.

Null, empty and text-free pages have the empty text. Unclosed and misnested
elements are closed where browsers close them.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 200

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul".split())
# Elements whose content is no text of the page.
HIDDEN = frozenset(
    "annotation audio button canvas datalist head iframe noscript object option script select style svg "
    "template textarea title video".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An opening tag that ends an open element of these kinds, up to the given borders.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

SIDE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
ARTICLE_TAGS = frozenset(("article", "main"))
# Words in class, id and role by which page authors name what is not the article.
SIDE_NAMES = frozenset(
    "ad ads advert advertisement alert author banner bio breadcrumb breadcrumbs comment comments "
    "consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus footer form "
    "gdpr header legal links login masthead menu meta modal nav navbar navigation newsletter notice "
    "notification pager pagination popup popular promo promoted promotion recommended related "
    "replies reply respond search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe tags teaser toolbar trending widget".split())
ARTICLE_NAMES = frozenset("article body content entry main post story text".split())

_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class PageTree(HTMLParser):
    """The block elements and text runs of a page, parents before children.

    ``tags``, ``names`` and ``parents`` list the nodes; text runs have the tag
    ``""`` and their text in ``texts``, with the characters inside links in
    ``linked``.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.tags, self.names, self.parents = ["root"], [frozenset()], [-1]
        self.texts: dict[int, str] = {}
        self.linked: dict[int, int] = {}
        self._open, self._hidden, self._links = [0], [], 0
        self._run: list[str] = []
        self._run_linked = 0
        self.feed(html or "")
        if self.rawdata.startswith("<!--"):  # a comment without end goes on to the end of the page
            self.rawdata = ""
        self.close()
        self._end_run()

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._hidden:
            if self._hidden[0] == "head" and tag in BLOCKS:
                self._hidden = []
            else:
                if tag in HIDDEN:
                    self._hidden.append(tag)
                return
        if tag in HIDDEN:
            self._hidden.append(tag)
        elif tag == "br":
            self._run.append(" ")
        elif tag == "a":
            self._links = 1
        elif tag in BLOCKS:
            self._end_run()
            ends, borders = CLOSES.get(tag, ({"p"}, set()))
            self._close(ends | {"p"}, borders | {"table", "td", "th"})
            if tag not in VOID:
                words = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
                hidden = any(k == "hidden" or k == "style" and "display:none" in (
                    v or "").replace(" ", "") for k, v in attrs)
                names = frozenset(w.lower() for w in _NAME.findall(words))
                self._open.append(self._node(tag, names | {"modal"} if hidden else names))

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            if tag in self._hidden:
                del self._hidden[len(self._hidden) - 1 - self._hidden[::-1].index(tag):]
        elif tag == "a":
            self._links = 0
        elif tag in BLOCKS:
            self._end_run()
            self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._run.append(data)
            if self._links:
                self._run_linked += len(data)

    def _node(self, tag: str, names: frozenset[str]) -> int:
        self.tags.append(tag)
        self.names.append(names)
        self.parents.append(self._open[-1])
        return len(self.tags) - 1

    def _close(self, tags: set[str], borders: set[str]) -> None:
        """Close the innermost open element among ``tags``, and all inside it."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in tags:
                del self._open[depth:]
                return
            if tag in borders:
                return

    def _end_run(self) -> None:
        text = " ".join("".join(self._run).split())
        if text:
            node = self._node("", frozenset())
            self.texts[node], self.linked[node] = text, self._run_linked
        self._run, self._run_linked = [], 0


def _grade(value: float, steps: tuple[float, ...]) -> int:
    return sum(value >= s for s in steps)


LENGTHS, SHARES = (20, 60, 150, 400, 1500), (0.05, 0.3, 0.7)
FEATURES = [f"{kind} {what}" for kind in ("text", "element") for what in (
    "any", *(f"length {i}" for i in range(6)), *(f"links {i}" for i in range(4)))] + [
    "text sentence", "text heading", "text item", "element side tag", "element article tag",
    "element side name", "element article name"]
_AT = {name: i for i, name in enumerate(FEATURES)}
# What a parent is decides how much it says about its children.
PARENTS = ("root", "article", "plain", "block")


def _side(tree: PageTree, node: int) -> bool:
    return tree.tags[node] in SIDE_TAGS or bool(tree.names[node] & SIDE_NAMES)


def describe(tree: PageTree) -> tuple[list[list[int]], list[int]]:
    """The features of every node, and the kind of its parent."""
    n = len(tree.tags)
    length, linked = [0] * n, [0] * n
    for node in range(n - 1, 0, -1):
        if node in tree.texts:
            length[node], linked[node] = len(tree.texts[node]), tree.linked[node]
        length[tree.parents[node]] += length[node]
        linked[tree.parents[node]] += linked[node]
    features, kinds = [], []
    for node in range(n):
        tag, names, parent = tree.tags[node], tree.names[node], tree.parents[node]
        kind = "element" if tag else "text"
        found = [f"{kind} any", f"{kind} length {_grade(length[node], LENGTHS)}",
                 f"{kind} links {_grade(linked[node] / max(1, length[node]), SHARES)}"]
        if not tag:
            if re.search(r"[.!?…。]\W*$", tree.texts[node]):
                found.append("text sentence")
            if tree.tags[parent] in ("h1", "h2", "h3", "h4", "h5", "h6"):
                found.append("text heading")
            elif tree.tags[parent] in ("li", "td", "th", "dt", "dd"):
                found.append("text item")
        else:
            if tag in SIDE_TAGS:
                found.append("element side tag")
            if tag in ARTICLE_TAGS:
                found.append("element article tag")
            if names & SIDE_NAMES:
                found.append("element side name")
            elif names & ARTICLE_NAMES:
                found.append("element article name")
        features.append([_AT[f] for f in found])
        above = tree.tags[parent] if node else "root"
        kinds.append(0 if above in ("root", "html", "body") else
                     1 if above in ARTICLE_TAGS or tree.names[parent] & ARTICLE_NAMES else
                     2 if above in ("div", "section", "center") else 3)
    return features, kinds


def marginals(parents: list[int], own: list[float], pairs: list) -> tuple[list, list]:
    """Sum-product on a tree: log weights of both states of every node.

    ``own`` holds each node's log weight for state 1 over state 0, ``pairs``
    the log weights of (parent state, node state). Messages are kept as log
    weights and passed from the leaves to the root and back. Also returns the
    log weights of the states of the parent without the node, from which
    :func:`joint` makes the joint distribution of the two.
    """
    below = [[0.0, w] for w in own]
    up = [(0.0, 0.0)] * len(parents)
    for node in range(len(parents) - 1, 0, -1):
        (a, b), ((p00, p01), (p10, p11)) = below[node], pairs[node]
        up[node] = message = _add(a + p00, b + p01), _add(a + p10, b + p11)
        parent = below[parents[node]]
        parent[0] += message[0]
        parent[1] += message[1]
    total, outside = [below[0]] * len(parents), [(0.0, 0.0)] * len(parents)
    for node in range(1, len(parents)):
        whole, (u0, u1), (a, b) = total[parents[node]], up[node], below[node]
        (p00, p01), (p10, p11) = pairs[node]
        w0, w1 = outside[node] = whole[0] - u0, whole[1] - u1
        total[node] = [_add(w0 + p00, w1 + p10) + a, _add(w0 + p01, w1 + p11) + b]
    return total, outside


def joint(total: list, outside: list, pairs: list) -> np.ndarray:
    """Joint probability of the states of each node's parent and of the node, the root left out."""
    # What lies below a node is its own total without the message from above.
    above, table = np.array(outside)[1:], np.array(pairs)[1:]
    down = np.logaddexp(above[:, 0, None] + table[:, 0], above[:, 1, None] + table[:, 1])
    both = above[:, :, None] + table + (np.array(total)[1:] - down)[:, None, :]
    both = np.exp(both - both.max(axis=(1, 2), keepdims=True))
    return both / both.sum(axis=(1, 2), keepdims=True)


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return a + math.log1p(math.exp(b - a)) if a > b else b + math.log1p(math.exp(a - b))


class PageModel:
    """Trained weights: one for each feature, and a table for each kind of parent."""

    def __init__(self, weights: np.ndarray, tables: np.ndarray):
        self.weights, self.tables = weights, tables

    def weigh(self, features: list[list[int]], kinds: list[int]) -> tuple[list[float], list]:
        """Log weights of the nodes and of the ties to their parents."""
        weights, tables = self.weights.tolist(), self.tables.tolist()
        return [sum([weights[f] for f in found]) for found in features], [tables[k] for k in kinds]

    def text(self, html: str | None) -> str:
        """The main text: its blocks in page order, one to a line."""
        tree = PageTree(html)
        if not tree.texts:
            return ""
        total, _ = marginals(tree.parents, *self.weigh(*describe(tree)))
        return "\n".join(text for node, text in tree.texts.items()
                         if total[node][1] > total[node][0])


def marked_article(tree: PageTree) -> list[bool] | None:
    """Which nodes hold text of the marked article, without side elements in it; None if unmarked."""
    inside, n = [False] * len(tree.tags), len(tree.tags)
    for node in range(1, n):
        inside[node] = (inside[tree.parents[node]] or tree.tags[node] in ARTICLE_TAGS) and not (
            _side(tree, node))
    holds = [node in tree.texts and inside[node] for node in range(n)]
    for node in range(n - 1, 0, -1):
        holds[tree.parents[node]] = holds[tree.parents[node]] or holds[node]
    return holds if holds[0] else None


def _vary(tree: PageTree, holds: list[bool], foreign: list[str], chance: random.Random) -> list[bool]:
    """Hide the article's markup in half of the pages and plant foreign text in side elements."""
    names = sorted(SIDE_NAMES)
    hide = chance.random() < 0.5
    spots = [n for n in range(len(tree.tags)) if tree.tags[n] in ("body", "div", *ARTICLE_TAGS)]
    for _ in range(chance.randrange(3) if spots else 0):
        side = len(tree.tags)
        named = chance.random() < 0.7
        tree.tags.append("div" if named else chance.choice(sorted(SIDE_TAGS)))
        tree.names.append(frozenset([chance.choice(names)]) if named else frozenset())
        tree.parents.append(chance.choice(spots))
        for text in chance.choices(foreign, k=chance.randrange(1, 6)):
            tree.tags += ["p", ""]
            tree.names += [frozenset(), frozenset()]
            tree.parents += [side, len(tree.tags) - 2]
            tree.texts[len(tree.tags) - 1], tree.linked[len(tree.tags) - 1] = text, 0
    if hide:
        plain = chance.choice(("div", "div", "section", "td"))
        tree.tags = [plain if tag in ARTICLE_TAGS else tag for tag in tree.tags]
    return holds + [False] * (len(tree.tags) - len(holds))


def train_page_model(pages: DataFrame, sample_pages: int = SAMPLE_PAGES,
                     rounds: int = 40) -> PageModel:
    """Fit the weights by maximum likelihood on pages that mark their article.

    ``pages`` has ``html``. ``sample_pages`` marked pages are picked by a hash
    of their content: a fixed number, however many pages there are.
    """
    content, number = F.col("html"), F.xxhash64("html")
    marked = pages.where(content.rlike("(?i)<(article|main)[ >]") & (F.length(content) < 1_000_000))
    picked = [r[0] for r in marked.select(number.alias("n")).orderBy("n").limit(sample_pages).collect()]
    # Only the pages picked are fetched, not the first ones of every task.
    fetched = dict(pages.where(number.isin(picked)).select(number.alias("n"), "html")
                   .dropDuplicates(["n"]).collect())
    chance = random.Random(7)
    trees = [PageTree(fetched[n]) for n in picked]
    foreign = [t for tree in trees for t in list(tree.texts.values())[-8:]] or ["None."]
    cases = []
    for tree in trees:
        holds = marked_article(tree)
        if holds:
            holds = _vary(tree, holds, foreign, chance)
            cases.append((tree, *describe(tree), np.array(holds, int)))
    return _fit(cases, rounds)


def _fit(cases: list, rounds: int) -> PageModel:
    """Gradient ascent on the likelihood of the labelled trees.

    Starts from what the names of the features say, and is pulled there, so
    that features which the sample lacks keep a sensible weight.
    """
    prior = np.zeros(len(FEATURES))
    for name, weight in (("element side tag", -6.0), ("element side name", -6.0),
                         ("element article tag", 3.0), ("element article name", 2.0)):
        prior[_AT[name]] = weight
    # Text can hardly belong to the article if its parent holds none of it.
    ties = np.tile(np.array([[0.0, -6.0], [0.0, 0.0]]), (len(PARENTS), 1, 1))
    theta = np.concatenate([prior, ties.ravel()])
    start, moved = theta.copy(), np.full(len(theta), 1e-6)
    for _ in range(rounds if cases else 0):
        slope = (start - theta) * 0.02 * len(cases)
        model = PageModel(theta[:len(prior)], theta[len(prior):].reshape(ties.shape))
        for tree, features, kinds, holds in cases:
            own, ties_here = model.weigh(features, kinds)
            total, outside = marginals(tree.parents, own, ties_here)
            odds = np.array(total) @ (-1, 1)
            wrong = holds - 1 / (1 + np.exp(-np.clip(odds, -40, 40)))
            for found, miss in zip(features, wrong, strict=True):
                slope[found] += miss
            both = joint(total, outside, ties_here)
            seen = np.zeros_like(both)
            above = holds[np.array(tree.parents[1:], int)]
            seen[np.arange(len(seen)), above, holds[1:]] = 1
            np.add.at(slope[len(prior):].reshape(ties.shape), np.array(kinds[1:], int),
                      seen - both)
        moved += slope**2
        theta = theta + 0.5 * slope / np.sqrt(moved)
    return PageModel(theta[:len(prior)], theta[len(prior):].reshape(ties.shape))


def main_text(model: PageModel, html: Column) -> Column:
    """The main text of a page, empty if it has none."""
    weights, tables = model.weights, model.tables

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trained = PageModel(weights, tables)
        for pages in batches:
            yield pages.map(trained.text)

    return extract(html)
