"""HTML as a flat list of elements in page order, with the features that a classifier reads."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>/]++|/(?!>))*+/>"
    r"|<(?P<raw>script|style|title|textarea|iframe|noscript|template|svg)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?][^>]*+>",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br input".split())
#: A new element of the first kind ends an open one of these kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDS = frozenset("ul ol dl table tbody thead body article section main aside div".split())

#: Kinds of element that the classifier tells apart.
KINDS = ("article main", "p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption", "nav menu", "header footer", "aside", "form fieldset button select dialog", "ul ol li dl dt dd", "table tbody tr td th")
#: Words in class, id and role values that speak for the main text, and against it.
FOR_TEXT = frozenset("article content post entry story main body text blog news page prose".split())
AGAINST = frozenset(
    "nav menu footer header sidebar side aside ad ads advert advertisement sponsor sponsored promo banner cookie consent notice alert popup modal "
    "comment comments reply respond disqus share social related recommended breadcrumb breadcrumbs form search login subscribe newsletter signup widget toolbar tags meta copyright legal pagination pager".split()
)


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    tokens: list[str] = field(default_factory=list)


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The block elements of a page and its texts, each with the element that holds it.

    Inline elements belong to the block around them, except that text within links is marked by
    a negative element number, ``-1 - element``. A line break is white space; an empty text marks
    the end of a block.
    """
    elements, texts = [Element("", 0, 0)], []
    open_tags: list[tuple[str, int]] = [("", 0)]
    links, at = 0, 0

    def close(k: int) -> None:
        nonlocal links
        links -= sum(tag == "a" for tag, _ in open_tags[k:])
        if any(tag not in INLINE for tag, _ in open_tags[k:]):
            texts.append((open_tags[k][1], ""))
        del open_tags[k:]

    def say(text: str) -> None:
        if text:
            block = open_tags[-1][1]
            texts.append((-1 - block if links else block, html.unescape(text) if "&" in text else text))

    for m in _TAG.finditer(page):
        say(page[at : m.start()])
        at = m.end()
        if not (name := m["name"]):
            continue
        name = name.lower()
        if m["end"]:
            for k in range(len(open_tags) - 1, 0, -1):
                if open_tags[k][0] == name:
                    close(k)
                    break
            continue
        if name not in INLINE:
            ends = CLOSES.get(name, ())
            for k in range(len(open_tags) - 1, 0, -1):
                tag = open_tags[k][0]
                if tag == "p" or tag in ends:
                    close(k)
                    break
                if tag in HOLDS:
                    break
            tokens = [t.lower() for v in _ATTRIBUTE.findall(m["attributes"]) for t in _PART.findall(v)] if m["attributes"] else []
            parent = open_tags[-1][1]
            elements.append(Element(name, parent, elements[parent].depth + 1, tokens))
            texts.append((len(elements) - 1, ""))
            if name not in VOID:
                open_tags.append((name, len(elements) - 1))
        elif name == "br":
            say(" ")
        elif name not in VOID:
            open_tags.append((name, open_tags[-1][1]))
            links += name == "a"
    say(page[at:])
    return elements, texts


_KIND = {tag: k for k, tags in enumerate(KINDS) for tag in tags.split()}


def features(elements: list[Element], texts: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per element, and the length of the text that it holds itself."""
    n = len(elements)
    own, linked, stops = np.zeros((3, n))
    for block, text in texts:
        size = len(text) - text.count(" ") if text else 0
        if block < 0:
            block = -1 - block
            linked[block] += size
        own[block] += size
        stops[block] += text.count(".") + text.count(",")
    whole = np.stack([own, linked, stops, np.ones(n), np.zeros(n), np.zeros(n)], 1)
    kind = np.array([_KIND.get(e.tag, len(KINDS)) for e in elements])
    whole[:, 4] = kind == 1
    whole[:, 5] = kind == 6
    parent = np.array([e.parent for e in elements])
    for i in range(n - 1, 0, -1):
        whole[parent[i]] += whole[i]
    size, links, marks, nodes, paragraphs, items = whole.T
    good = np.array([sum(t in FOR_TEXT for t in e.tokens) for e in elements], float)
    bad = np.array([sum(t in AGAINST for t in e.tokens) for e in elements], float)
    inside = np.zeros((n, len(KINDS) + 1))
    inside[np.arange(n), kind] = 1
    above_good, above_bad, place, children = np.zeros((4, n))
    for i in range(1, n):
        p = parent[i]
        above_good[i], above_bad[i] = above_good[p] + good[p], above_bad[p] + bad[p]
        inside[i] = np.maximum(inside[i], 0.5 * (inside[p] > 0))
        place[i] = children[p]
        children[p] += 1
    rows = np.stack(
        [
            np.log1p(size), np.log1p(own), size / nodes, links / (size + 1), 100 * marks / (size + 1), np.log1p(nodes), np.log1p(paragraphs), items / nodes,
            np.array([e.depth for e in elements], float), place, children[parent], size / (size[parent] + 1), size / (size[0] + 1),
            links[parent] / (size[parent] + 1), np.log1p(size[parent]), good, bad, above_good, above_bad,
        ],
        1,
    )
    return np.concatenate([rows, inside], 1), own
