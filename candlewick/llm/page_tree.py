"""Web pages as trees of elements with their texts, and the numbers that describe each element."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np

_RAW = "script|style|noscript|template|textarea|iframe|svg|title|select"
_TOKEN = re.compile(
    # no part gives back what it took, so broken markup costs no more than one look ahead from each "<"
    rf"<!--.*?(?:-->|\Z)|<({_RAW})(?=[\s/>])[^>]*+>.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+>"
    r"|<(/?)([a-z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-z][^\s/<>]*+)([^<>]*+)>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"(?:^|\s)(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_NAME_PART = re.compile(r"[a-z]+|[A-Z][a-z]*")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run on inside a block; all others begin and end one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
    "time tt u var wbr button input".split()
)
#: Elements that end by themselves when one of the named elements starts.
_ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "head": {"body"}, "option": {"option"},
}
_FENCES = frozenset("table ul ol dl td th article section div main body html".split())


@dataclass
class Page:
    """Elements in page order, and texts with the element that holds each; ``None`` marks the edge of a block."""

    tags: list[str] = field(default_factory=lambda: ["#page"])
    parents: list[int] = field(default_factory=lambda: [-1])
    attributes: list[str] = field(default_factory=lambda: [""])
    texts: list[tuple[int, str] | None] = field(default_factory=list)


def _names(attributes: str) -> tuple[str, ...]:
    """Parts of the names in ``class``, ``id``, ``role`` and ``itemprop``, in lower case."""
    if "=" not in attributes:
        return ()
    found = " ".join(a or b or c for a, b, c in _ATTRIBUTE.findall(attributes))
    return tuple(dict.fromkeys(p.lower() for p in _NAME_PART.findall(found)))


def parse_page(html: str) -> Page:
    """Read a page, however broken: open elements end where they must, stray end tags are passed over."""
    page, stack, at = Page(), [0], 0
    tags, texts = page.tags, page.texts

    def add_text(text: str) -> None:
        if text and not (text.isspace() and (not texts or texts[-1] is None)):
            texts.append((stack[-1], unescape(text) if "&" in text else text))

    def close(depth: int) -> None:
        if any(tags[n] not in INLINE for n in stack[depth:]):
            texts.append(None)
        del stack[depth:]

    for token in _TOKEN.finditer(html):
        add_text(html[at:token.start()])
        at = token.end()
        tag = (token[3] or token[6] or "").lower()
        if not tag:
            continue
        if token[2] or token[5]:
            for depth in range(len(stack) - 1, 0, -1):
                if tags[stack[depth]] == tag:
                    close(depth)
                    break
                if tag in INLINE and tags[stack[depth]] not in INLINE:
                    break  # an inline end tag doesn't end the blocks around it
            continue
        if tag not in INLINE:
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = tags[stack[depth]]
                if open_tag == "p" or tag in _ENDED_BY.get(open_tag, ()):
                    close(depth)
                    break
                if open_tag in _FENCES:
                    break
            texts.append(None)
        if tag == "br":
            texts.append((stack[-1], " "))
        if tag in VOID:
            continue
        tags.append(tag)
        page.parents.append(stack[-1])
        page.attributes.append(token[4] or token[7] or "")
        stack.append(len(tags) - 1)
    add_text(html[at:])
    return page


def name_tokens(page: Page, node: int) -> tuple[str, ...]:
    """The tag and the attribute names of an element, as tokens."""
    return _tokens(page.tags[node], page.attributes[node])


@lru_cache(100_000)
def _tokens(tag: str, attributes: str) -> tuple[str, ...]:
    return (f"<{tag}>", *_names(attributes))


#: Columns of :func:`node_features`.
FEATURES = (
    "text", "link share", "elements per text", "stops per text", "share of page", "depth", "place in page", "children", "siblings", "place among siblings",
    "share of parent", "text of the sibling before", "text of the sibling after", "share in paragraphs", "share in list items", "link share of parent",
    "own names", "weakest name", "strongest name", "weakest name above", "strongest name above",
)


def node_features(page: Page, scores: dict[str, float]) -> np.ndarray:
    """One row of :data:`FEATURES` for each element; ``scores`` tells how much a name speaks for main text."""
    n = len(page.tags)
    parent, tags = page.parents, page.tags
    size, link, stops, para, item, rest = ([0] * n for _ in range(6))
    count, start = [1] * n, [-1] * n
    inside = [""] * n  # the nearest of these elements around each node
    for i in range(1, n):
        inside[i] = tags[i] if tags[i] in ("a", "p", "li") else inside[parent[i]]
    seen, holders = 0, {"a": link, "p": para, "li": item}
    for piece in page.texts:
        if piece is None:
            continue
        node, text = piece
        length = len(text) - text.isspace()
        if not length:
            continue
        size[node] += length
        stops[node] += text.count(".") + text.count(",")
        holders.get(inside[node], rest)[node] += length
        if start[node] < 0:
            start[node] = seen
        seen += length
    depth, children = [0] * n, [0] * n
    for i in range(1, n):
        depth[i] = depth[parent[i]] + 1
    for i in range(n - 1, 0, -1):
        p = parent[i]
        for total in (size, link, stops, para, item, count):
            total[p] += total[i]
        children[p] += 1
        if start[i] >= 0 and (start[p] < 0 or start[i] < start[p]):
            start[p] = start[i]
    place, before, after, last = [0] * n, [0] * n, [0] * n, {}
    for i in range(1, n):
        if (sibling := last.get(parent[i])) is not None:
            place[i], before[i], after[sibling] = place[sibling] + 1, size[sibling], size[i]
        last[parent[i]] = i
    named = [(0.0,) * 5] * n
    for i in range(n):
        own = [scores.get(t, 0.0) for t in name_tokens(page, i)]
        _, _, _, weakest, strongest = named[parent[i]] if i else named[0]
        low, high = min(own), max(own)
        named[i] = (sum(own), low, high, min(low, weakest), max(high, strongest))
    above = np.array([0, *parent[1:]])
    size, link, stops, para, item, count, start, depth, children, place, before, after = np.array(
        [size, link, stops, para, item, count, start, depth, children, place, before, after], float
    )
    share, text = link / np.maximum(size, 1), np.maximum(size, 1)
    return np.column_stack([
        np.log1p(size), share, count / (size + 1), stops / (size + 1), size / max(seen, 1), depth, start / max(seen, 1), np.log1p(children), children[above],
        place / np.maximum(children[above], 1), size / text[above], np.log1p(before), np.log1p(after), para / text, item / text, share[above], named,
    ])
