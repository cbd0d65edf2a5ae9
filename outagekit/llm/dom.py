"""A light reader for web pages: block elements and their text, with the features that tell articles from the rest.

Unclosed paragraphs and list items, stray end tags and mark-up that breaks off are read as browsers read them.
Scripts, styles, comments, drawings, controls and the page head hold no text.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import numpy as np

#: Quotes hold a value only right behind its equals sign.
_ATTRIBUTES = r"""(?:[^>=]+|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\Z))"
#: Elements whose content is read as plain characters up to their end tag, or else up to the end of the page.
_RAW = "script|style|noscript|iframe|textarea|title"
_TOKEN = re.compile(
    rf"{_COMMENT}|<({_RAW})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>"
    r"|</?[a-zA-Z!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
#: Elements left out as a whole, if they are closed.
_LEFT_OUT = frozenset("svg template select button".split())
_LEFT_OUT_TAG = re.compile(
    rf"{_COMMENT}|<({_RAW})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)|<(/?)({'|'.join(sorted(_LEFT_OUT))})(?=[\s/>])({_ATTRIBUTES})>",
    re.S | re.I,
)
#: What can stand in the page head; anything else ends it.
_IN_HEAD = frozenset("html head base basefont bgsound link meta template".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: An element that the start of one of these tags closes if it is still open.
_CLOSES = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}
_LISTS = frozenset(("ul", "ol", "dl", "table", "body"))
_KEEPS_PARAGRAPH = frozenset(("html", "head", "body", "tr", "td", "th", "tbody", "thead", "tfoot"))

#: Kinds of elements, in the order of the features that say which kind a node is.
TAG_KINDS = [
    ("article", "main"), ("p",), ("h1", "h2"), ("h3", "h4", "h5", "h6"), ("ul", "ol", "dl", "menu"), ("li", "dt", "dd"), ("table", "tbody", "tr", "td", "th"),
    ("nav",), ("header",), ("footer",), ("aside",), ("form", "fieldset", "dialog"), ("blockquote", "pre", "figure", "figcaption"), ("#text",),
]
#: Beginnings of words in class, id and role attributes, by what they say about an element.
ATTRIBUTE_KINDS = [
    ("article", "content", "entry", "main", "post", "story", "text", "prose", "body"),
    ("nav", "menu", "breadcrumb", "toc", "pagination", "pager", "tabs"),
    ("header", "masthead", "topbar", "footer", "foot", "copyright", "legal", "colophon", "contentinfo"),
    ("sidebar", "side", "aside", "widget", "related", "recommend", "more", "trending", "complementary"),
    ("ad", "ads", "advert", "adbox", "banner", "promo", "sponsor", "sponsored", "teaser"),
    ("cookie", "consent", "notice", "alert", "popup", "modal", "overlay", "gdpr", "message"),
    ("comment", "comments", "reply", "replies", "discussion", "disqus", "respond", "feedback"),
    ("share", "social", "follow", "newsletter", "subscribe", "signup", "login", "search", "form", "tags", "author", "byline"),
]
_KIND_OF_TAG = {tag: 1 << k for k, tags in enumerate(TAG_KINDS) for tag in tags}
_KIND_OF_WORD = {word: 1 << (len(TAG_KINDS) + k) for k, words in enumerate(ATTRIBUTE_KINDS) for word in words}
_KINDS = len(TAG_KINDS) + len(ATTRIBUTE_KINDS)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")
_STOPS = re.compile(r"[.!?;,:。，]")
_attribute_cache: dict[str, int] = {}


class Page(NamedTuple):
    parents: list[int]  # place of each node's parent; the root's is -1
    kinds: list[int]  # bits: kind of element, then kinds of attribute words
    texts: dict[int, str]  # by text node
    linked: dict[int, int]  # characters inside links, by text node


def _attribute_kinds(attributes: str) -> int:
    found = _attribute_cache.get(attributes)
    if found is None:
        found = 0
        for value in _NAMES.findall(attributes):
            for word in _WORDS.findall(value):
                word = word.lower()
                found |= _KIND_OF_WORD.get(word, 0) or _KIND_OF_WORD.get(word.rstrip("s"), 0)
        if len(_attribute_cache) > 50_000:
            _attribute_cache.clear()
        _attribute_cache[attributes] = found
    return found


def _ends_of_left_out(html: str) -> dict[int, int]:
    """Where the closed elements that are left out start and end. An end tag belongs to the last open start tag of its
    name, so an element that is never closed takes no text with it."""
    ends: dict[int, int] = {}
    starts: dict[str, list[int]] = {tag: [] for tag in _LEFT_OUT}
    for token in _LEFT_OUT_TAG.finditer(html):
        if token[3] is None:
            continue
        tag = token[3].lower()
        if not token[2]:
            if tag != "svg" or not token[4].endswith("/"):
                starts[tag].append(token.start())
        elif starts[tag]:
            ends[starts[tag].pop()] = token.end()
    return ends


def read_page(html: str) -> Page:
    parents, kinds, texts, linked = [-1], [0], {}, {}
    open_tags: list[tuple[str, int]] = [("#root", 0)]  # with the block node that text below belongs to
    pieces: list[str] = []
    in_link = link_chars = 0
    in_head = False

    def end_text() -> None:
        nonlocal link_chars
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                texts[len(parents)], linked[len(parents)] = text, link_chars
                parents.append(open_tags[-1][1])
                kinds.append(_KIND_OF_TAG["#text"])
            pieces.clear()
        link_chars = 0

    def close(depth: int) -> None:
        nonlocal in_link
        if any(tag not in _INLINE for tag, _ in open_tags[depth:]):
            end_text()
        in_link -= sum(tag == "a" for tag, _ in open_tags[depth:])
        del open_tags[depth:]

    def end_head() -> None:
        nonlocal in_head
        in_head = False
        _close_open(open_tags, "head", frozenset(), close)

    def add(text: str) -> None:
        nonlocal link_chars
        if in_head and text.strip():
            end_head()
        if text and not in_head:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            link_chars += len(text) if in_link else 0

    at = 0
    left_out: dict[int, int] | None = None
    while token := _TOKEN.search(html, at):
        add(html[at : token.start()])
        at = token.end()
        name = token[3]
        if name is None:
            continue
        tag = name.lower()
        if tag in _LEFT_OUT:
            if not token[2]:
                left_out = _ends_of_left_out(html) if left_out is None else left_out
                at = left_out.get(token.start(), at)
            continue
        if in_head and not token[2] and tag not in _IN_HEAD:
            end_head()
        if tag == "br":
            pieces.append(" ")
        if tag in _VOID:
            if tag == "hr":
                end_text()
            continue
        if token[2]:
            if tag == "head":
                in_head = False
            for depth in range(len(open_tags) - 1, 0, -1):
                if open_tags[depth][0] == tag:
                    close(depth)
                    break
                if tag in _INLINE and open_tags[depth][0] not in _INLINE:
                    break
            continue
        if tag in _INLINE:
            in_link += tag == "a"
            open_tags.append((tag, open_tags[-1][1]))
            continue
        if tag == "head":
            in_head = True
        end_text()
        if tag not in _KEEPS_PARAGRAPH:
            _close_open(open_tags, "p", _LISTS | {"td", "th", "div", "section", "article"}, close)
        if tag in _CLOSES:
            for other in {tag, _CLOSES[tag]}:
                _close_open(open_tags, other, _LISTS, close)
        parents.append(open_tags[-1][1])
        kinds.append(_KIND_OF_TAG.get(tag, 0) | (_attribute_kinds(token[4]) if "=" in token[4] else 0))
        open_tags.append((tag, len(parents) - 1))
    add(html[at:])
    end_text()
    return Page(parents, kinds, texts, linked)


def _close_open(open_tags: list[tuple[str, int]], tag: str, within: frozenset[str] | set[str], close) -> None:
    for depth in range(len(open_tags) - 1, 0, -1):
        if open_tags[depth][0] == tag:
            return close(depth)
        if open_tags[depth][0] in within:
            return None


def node_features(page: Page) -> np.ndarray:
    """A row for each node: its own kinds and its ancestors', then the density of text, links and punctuation
    in its subtree, its depth and its place among its siblings."""
    n = len(page.parents)
    parent = page.parents
    chars, links, stops, runs, nodes, children, paragraphs = ([0] * n for _ in range(7))
    for k, text in page.texts.items():
        chars[k], links[k], stops[k], runs[k] = len(text), page.linked[k], len(_STOPS.findall(text)), 1
    above, depth, order = [0] * n, [0] * n, [0] * n
    for k in range(1, n):
        p = parent[k]
        above[k] = above[p] | page.kinds[p]
        depth[k] = depth[p] + 1
        order[k] = children[p]
        children[p] += 1
    for k in range(n - 1, 0, -1):
        p = parent[k]
        chars[p] += chars[k]
        links[p] += links[k]
        stops[p] += stops[k]
        runs[p] += runs[k]
        nodes[p] += nodes[k] + 1
        paragraphs[p] += paragraphs[k] + (page.kinds[k] & 2 > 0)
    bits = np.array([page.kinds, above], np.int64).T[:, :, None] >> np.arange(_KINDS) & 1
    c, up = np.array(chars, float), np.array(parent)
    up[0] = 0
    some = np.maximum(c, 1)
    before = np.array([0, *np.cumsum([len(page.texts.get(k, "")) for k in range(n - 1)])], float)
    siblings = np.array(children, float)[up]
    rest = [
        np.log1p(c), np.array(links) / some, 100 * np.array(stops) / some, c / np.maximum(runs, 1), np.log1p(nodes), np.array(depth), np.array(order),
        np.array(order) / np.maximum(siblings, 1), siblings, c / np.maximum(c[up], 1), c / max(c[0], 1), before / max(c[0], 1), np.array(paragraphs), np.array(paragraphs)[up],
        (np.array(links) / some)[up], np.log1p(c)[up],
    ]
    return np.concatenate([bits.reshape(n, -1), np.stack(rest, axis=1)], axis=1).astype(np.float32)
