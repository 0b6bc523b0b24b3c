"""Main-text extraction from HTML: gradient-boosted trees judge DOM nodes, and one decoding makes their verdicts agree.

Each block element is described by its subtree (length, link and punctuation density), its tag and attribute tokens, its
depth and its siblings. Boosted trees turn that into the log-odds of being main text. Then the page's tree is decoded from
the leaves up: a node is dropped with everything in it unless it and its best-decoded children speak for keeping it. So no
text is ever kept inside a dropped ancestor.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_named = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_part = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = frozenset(
    "html body div section article main header footer nav aside p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tr"
    " td th form fieldset blockquote pre figure figcaption address details summary center hr".split()
)
#: One piece of a page: a comment, an element whose text nobody reads, a tag, or text. A form control without an end tag
#: reaches to the next block only; so does one that another of its kind follows first.
_token = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])[^>]*/>"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|svg|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<control>select|button)(?=[\s/>])(?:[^<]*(?:<(?!/?(?P=control)[\s/>])[^<]*)*</(?P=control)\s*>"
    rf"|[^<]*(?:<(?!/?(?:{'|'.join(sorted(BLOCKS))}|select|button)[\s/>])[^<]*)*)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s>/]*)(?P<attributes>[^>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*)*)>"
    r"|<[!?][^>]*>|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that end an open one of the same kind, and the containers in which they do.
_ITEMS, _LISTS = frozenset("li dt dd tr td th".split()), frozenset("ul ol dl table".split())

#: Tags and attribute tokens that speak for main text, and for what surrounds it.
CONTENT = frozenset("article main content post entry story text body prose".split())
BOILERPLATE = frozenset(
    "nav navigation menu header footer aside sidebar ad ads advert advertisement banner sponsor sponsored promo cookie"
    " consent notice notification alert popup modal form login signup subscribe newsletter search comment comments reply"
    " replies discussion share social related recommended breadcrumb breadcrumbs pagination pager widget toolbar copyright"
    " disclaimer".split()
)


@dataclass
class Node:
    """A block element: its parent's position, what its tag and attributes say, and what text it holds."""

    tag: str
    parent: int
    depth: int
    content: int
    boilerplate: int
    chars: int = 0
    linked: int = 0
    signs: int = 0
    blocks: int = 0
    size: int = 1
    children: list[int] = field(default_factory=list)


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The block elements in page order, and the page's text blocks, each with the element that directly holds it.

    Scripts, styles, comments and form controls hold no text. Unclosed and stray tags are read as browsers mostly do.
    """
    nodes = [Node("#page", -1, 0, 0, 0)]
    blocks: list[tuple[int, str]] = []
    stack, run, links, linked = [0], [], 0, 0

    def flush() -> None:
        nonlocal run, linked
        text = " ".join(html.unescape("".join(run)).split()) if run else ""
        if text:
            node = nodes[stack[-1]]
            node.chars += len(text)
            node.linked += min(linked, len(text))
            node.signs += sum(map(text.count, ".,;!?"))
            node.blocks += 1
            blocks.append((stack[-1], text))
        run, linked = [], 0

    for match in _token.finditer(page):
        text = match["text"]
        if text is not None:
            run.append(text)
            linked += len(text) if links > 0 else 0
            continue
        tag = (match["tag"] or "").lower()
        if tag == "a":
            links = 0 if match["close"] else 1
        elif tag == "br":
            run.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        links = 0
        open_tags = [nodes[at].tag for at in stack]
        if match["close"]:
            if tag in open_tags:
                del stack[len(stack) - 1 - open_tags[::-1].index(tag) :]
            continue
        if open_tags[-1] == "p":
            stack.pop()
        elif tag in _ITEMS:
            for back in range(len(stack) - 1, 0, -1):
                if open_tags[back] in _LISTS:
                    break
                if open_tags[back] == tag:
                    del stack[back:]
                    break
        names = [tag, *(p.lower() for m in _named.findall(match["attributes"]) for p in _part.findall("".join(m)))]
        parent = stack[-1]
        nodes[parent].children.append(len(nodes))
        node = Node(tag, parent, len(stack), sum(n in CONTENT for n in names), sum(n in BOILERPLATE for n in names))
        if tag in ("body", "html"):
            node.content = node.boilerplate = 0
        nodes.append(node)
        if tag != "hr":
            stack.append(len(nodes) - 1)
    flush()
    return nodes, blocks


def features(nodes: list[Node]) -> np.ndarray:
    """A row for each node: subtree statistics, tag and attribute tokens of it and its ancestors, depth, siblings."""
    own = np.array([(n.chars, n.linked, n.signs, n.blocks, n.size) for n in nodes], np.float64)
    total = own.copy()
    for at in range(len(nodes) - 1, 0, -1):
        total[nodes[at].parent] += total[at]
    said = np.array([(n.content, n.boilerplate) for n in nodes], np.float64)
    above = np.zeros_like(said)
    place = np.zeros((len(nodes), 2))
    for at, node in enumerate(nodes):
        if at:
            above[at] = above[node.parent] + said[node.parent]
        for order, child in enumerate(node.children):
            place[child] = len(node.children), order / len(node.children)
    parent = np.array([max(n.parent, 0) for n in nodes])
    chars = total[:, 0] + 1
    kinds = np.array([(n.tag[0] == "h" and n.tag[1:].isdigit(), n.tag == "p", n.tag in ("ul", "ol", "li"), n.tag in ("td", "table")) for n in nodes])
    return np.column_stack(
        [
            np.log(chars),
            np.log(own[:, 0] + 1),
            total[:, 1] / chars,
            100 * total[:, 2] / chars,
            chars / (total[:, 3] + 1),
            chars / total[:, 4],
            total[:, 0] / (total[parent, 0] + 1),
            total[:, 0] / (total[0, 0] + 1),
            [n.depth for n in nodes],
            place,
            said,
            above,
            kinds,
        ]
    )


class BoostedTrees:
    """Gradient-boosted trees of depth three for log-odds, on features cut into at most 32 bins."""

    DEPTH = 3

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = 60, rate: float = 0.3):
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 32)[1:-1])) for column in rows.T]
        binned, score = self._bin(rows), np.zeros(len(rows))
        self.trees = []
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-score))
            slope, bend = labels - chance, chance * (1 - chance)
            splits, node = [], np.zeros(len(rows), np.int64)
            for level in range(self.DEPTH):
                found = [self._split(binned[node == n], slope[node == n], bend[node == n]) for n in range(2**level)]
                splits.append(np.array(found))
                column, bound = splits[-1][node].T
                node = 2 * node + (binned[np.arange(len(rows)), column] > bound)
            gain, weight = (np.bincount(node, each, 2**self.DEPTH) for each in (slope, bend))
            leaves = rate * gain / (weight + 1)
            self.trees.append((splits, leaves))
            score += leaves[node]

    def _bin(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(cuts, column) for cuts, column in zip(self.cuts, rows.T)])

    @staticmethod
    def _split(binned: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[int, int]:
        """The feature and bin whose split gains most."""
        best = 0.0, 0, 32
        for column in range(binned.shape[1]):
            left, weight = (np.bincount(binned[:, column], each, 33).cumsum() for each in (slope, bend))
            gain = left**2 / (weight + 1) + (left[-1] - left) ** 2 / (weight[-1] - weight + 1) - left[-1] ** 2 / (weight[-1] + 1)
            if gain.max() > best[0] + 1e-9:
                best = gain.max(), column, int(gain.argmax())
        return best[1:]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        binned, score, every = self._bin(rows), np.zeros(len(rows)), np.arange(len(rows))
        for splits, leaves in self.trees:
            node = np.zeros(len(rows), np.int64)
            for split in splits:
                column, bound = split[node].T
                node = 2 * node + (binned[every, column] > bound)
            score += leaves[node]
        return score


def decode(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """Which nodes are kept: the choice with the highest total log-odds in which no kept node has a dropped ancestor."""
    best = [float(o) for o in odds]
    for at in range(len(nodes) - 1, 0, -1):
        best[nodes[at].parent] += max(0.0, best[at])
    kept = [True]
    for at in range(1, len(nodes)):
        kept.append(kept[nodes[at].parent] and best[at] > 0)
    return kept


def training_pages(count: int, seed: int = 1) -> Iterator[str]:
    """Made-up pages of many layouts, whose main text consists of words that begin with ``x``."""
    rng = random.Random(seed)

    def words(low: int, high: int, first: str = "") -> str:
        said = [first + "".join(rng.choice("abcdeilnorstu") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(low, high))]
        return " ".join(w + ("." if rng.random() < 0.08 else "," if rng.random() < 0.06 else "") for w in said) + rng.choice(["", "."])

    def box(tags: str, names: str, inner: str) -> str:
        tag, name = rng.choice(tags.split()), rng.choice(names.split())
        return f'<{tag} {rng.choice(["class", "id"])}="{name}">{inner}</{tag}>' if tag == "div" or rng.random() < 0.4 else f"<{tag}>{inner}</{tag}>"

    def links(low: int, high: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/">{words(1, 4)}</a></li>' for _ in range(rng.randint(low, high))) + "</ul>"

    def paragraphs(low: int, high: int, first: str = "") -> str:
        return "".join(f"<p>{words(1, rng.choice([8, 40, 150]), first)}</p>" for _ in range(rng.randint(low, high)))

    around = [
        lambda: box("nav div", "menu nav main-menu navigation", links(3, 9)),
        lambda: box("header div", "header site-header banner", f"<h1>{words(1, 4)}</h1>" + rng.choice(["", links(1, 4)])),
        lambda: box("aside div", "sidebar related widget recommended", f"<h3>{words(1, 3)}</h3>" + rng.choice([links(2, 6), paragraphs(1, 2)])),
        lambda: box("div", "ad ads advert sponsored promo", words(2, 25)),
        lambda: box("div", "cookie notice cookie-consent alert popup", f"<p>{words(4, 30)}</p>"),
        lambda: box("form div", "newsletter login search subscribe-form", f"<p>{words(2, 12)}</p><input>"),
        lambda: box("section div", "comments comment-list discussion", "".join(box("div", "comment reply", paragraphs(1, 3)) for _ in range(rng.randint(1, 6)))),
        lambda: box("div", "share social breadcrumbs pagination", links(2, 5)),
    ]
    for _ in range(count):
        some = lambda high: "".join(rng.choice(around)() for _ in range(rng.randint(0, high)))
        lists = lambda: "<ul>" + "".join(f"<li>{words(2, 15, 'x')}</li>" for _ in range(rng.randint(2, 5))) + "</ul>"
        body = f"<h1>{words(1, 12, 'x')}</h1>" * (rng.random() < 0.8) + paragraphs(1, 6, "x")
        for _ in range(rng.randint(0, 3)):
            body += rng.choice([lists, lambda: f"<h2>{words(1, 6, 'x')}</h2>", lambda: paragraphs(1, 4, "x"), lambda: some(1)])()
        article = box(rng.choice(["article", "main", "div"]), "content post entry article-body story text", body)
        footer = box("footer div", "footer site-footer copyright", words(3, 20))
        yield f"<html><body>{some(4)}{article}{some(3)}{footer}</body></html>"


def train_extractor(pages: int = 600) -> BoostedTrees:
    """Trees fitted on ``pages`` made-up pages: a node is main text if most of its text is."""
    rows, labels = [], []
    for page in training_pages(pages):
        nodes, blocks = parse(page)
        main = np.zeros(len(nodes))
        for at, text in blocks:
            main[at] += len(text) * (text[0] == "x")
        total = np.array([float(n.chars) for n in nodes])
        for at in range(len(nodes) - 1, 0, -1):
            main[nodes[at].parent] += main[at]
            total[nodes[at].parent] += total[at]
        rows.append(features(nodes))
        labels.append(main > total / 2)
    return BoostedTrees(np.concatenate(rows), np.concatenate(labels).astype(float))


def main_texts(trees: BoostedTrees, pages: list[str]) -> list[str]:
    """The main text of each page: its kept blocks in page order, one to a line."""
    parsed = [parse(page) for page in pages]
    if not parsed:
        return []
    odds = np.split(trees.log_odds(np.concatenate([features(nodes) for nodes, _ in parsed])), np.cumsum([len(n) for n, _ in parsed])[:-1])
    texts = []
    for (nodes, blocks), own in zip(parsed, odds):
        kept = decode(nodes, own)
        texts.append("\n".join(text for at, text in blocks if kept[at]))
    return texts


def main_text_column(spark: SparkSession, page: str) -> Column:
    """The main text of an HTML column; null and empty pages, and pages without main text, give an empty text."""
    trees = spark.sparkContext.broadcast(train_extractor())

    @F.arrow_udf(T.StringType())
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            texts: list[str] = []
            for start in range(0, len(pages), 200):
                texts += main_texts(trees.value, [page or "" for page in pages.slice(start, 200).to_pylist()])
            yield pa.array(texts, pa.string())

    return extract(page)
