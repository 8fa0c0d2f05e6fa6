"""Parse a batch of HTML pages into block-level DOM trees, stored as arrays with one entry per node."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

# Block-level HTML elements grouped by semantic role. All other elements are treated as inline.
TAG_GROUPS = {
    "generic": "div section center details summary hgroup address fieldset legend",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "quote": "blockquote pre figure figcaption",
    "article": "article",
    "main": "main",
    "header": "header",
    "form": "form",
    "furniture": "nav aside footer menu dialog",
}
# Keywords in class, id and role attributes that hint at an element's semantic role.
HINT_GROUPS = {
    "content": "article content post entry story main text body prose",
    "header": "header masthead head top meta byline",
    "furniture": """nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar topbar footer foot
        contentinfo copyright legal sidebar side aside rail widget complementary related recommended popular trending
        teaser tags ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies
        consent gdpr notice alert popup modal dialog share sharing social newsletter subscribe signup login search""",
    "comments": "comment comments commentlist cmt reply replies respond responses discussion thread feedback reviews",
}
TAG_BITS = {name: 1 << position for position, name in enumerate(TAG_GROUPS)}
HINT_BITS = {
    name: 1 << position for position, name in enumerate(HINT_GROUPS, len(TAG_GROUPS))
}

# Elements whose content is not rendered as page text, and void elements, which have no content.
NON_CONTENT_TAGS = frozenset(
    "script style title noscript template svg iframe object canvas select textarea button".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tag -> open elements it implicitly closes. Any block element also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_BLOCK_TAG_TO_BIT = {
    tag: TAG_BITS[name] for name, tags in TAG_GROUPS.items() for tag in tags.split()
}
_HINT_WORD_TO_BIT = {
    word: HINT_BITS[name]
    for name, words in HINT_GROUPS.items()
    for word in words.split()
}
_ATTRIBUTE_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(frozen=True)
class Nodes:
    """Block elements and their text nodes, in document order and concatenated across pages.

    Each page's first node is its root and is its own parent. ``marks`` is a bitmask of TAG_BITS and HINT_BITS. Only
    text nodes have text; ``link_chars`` counts its characters inside links. ``levels`` groups non-root nodes by depth.
    """

    pages: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    marks: np.ndarray
    link_chars: np.ndarray
    texts: list[str]
    levels: list[np.ndarray]

    @classmethod
    def of(cls, documents: Iterable[str | None]) -> "Nodes":
        rows = []
        for html in documents:
            parser = _BlockParser(rows)
            # Treat marked sections as comments, as browsers do; HTMLParser would otherwise fail on them.
            parser.feed((html or "").replace("<![", "<! ["))
            parser.finish()
        *numeric_columns, texts = zip(*rows)
        parents, depths, flags, link_chars = map(np.array, numeric_columns)
        levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )[1:]
        return cls(
            np.cumsum(depths == 0) - 1,
            parents,
            depths,
            flags,
            link_chars,
            list(texts),
            levels,
        )

    def gather(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate values bottom-up over each node's subtree."""
        values = values.copy()
        for level in reversed(self.levels):
            combine.at(values, self.parents[level], values[level])
        return values

    def inherit(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate values top-down over each node and its ancestors."""
        values = values.copy()
        for level in self.levels:
            values[level] = combine(values[level], values[self.parents[level]])
        return values


class _BlockParser(HTMLParser):
    """Parse one possibly malformed page, appending (parent, depth, flags, link_chars, text) for each node."""

    def __init__(self, rows: list[tuple]):
        super().__init__()
        self._rows = rows
        # Stack of open elements: (tag, index of the block node that owns its text, whether it is invisible).
        self._open = [("", len(rows), False)]
        self._open_tags = Counter()
        self._run, self._link_chars = [], 0
        rows.append((len(rows), 0, 0, 0, ""))

    def finish(self) -> None:
        # If the page is truncated inside a tag or comment, do not emit the unparsed remainder as text.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._end_run()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in ("html", "head", "body"):
            return
        flags, hidden = _parse_attributes(attrs) if attrs else (0, False)
        if tag in _BLOCK_TAG_TO_BIT:
            if not self._open[-1][2] or self._open[-1][0] == "p":
                self.handle_endtag("p")
            while self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open[-1][0])
        _, node, invisible = self._open[-1]
        invisible = invisible or hidden or tag in NON_CONTENT_TAGS
        if tag in _BLOCK_TAG_TO_BIT and not invisible:
            self._end_run()
            self._rows.append(
                (node, self._rows[node][1] + 1, _BLOCK_TAG_TO_BIT[tag] | flags, 0, "")
            )
            node = len(self._rows) - 1
        self._open.append((tag, node, invisible))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1][1] != self._open[-2][1]:
                self._end_run()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._run.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data)

    def _end_run(self) -> None:
        if self._run:
            node = self._open[-1][1]
            text = " ".join("".join(self._run).split())
            if text:
                self._rows.append(
                    (
                        node,
                        self._rows[node][1] + 1,
                        0,
                        min(self._link_chars, len(text)),
                        text,
                    )
                )
            self._run, self._link_chars = [], 0


def _parse_attributes(attributes: list[tuple[str, str | None]]) -> tuple[int, bool]:
    """Return an element's HINT_BITS bitmask and whether it is hidden."""
    flags, hidden = 0, False
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop"):
            for word in _ATTRIBUTE_WORD_PATTERN.findall(value or ""):
                flags |= _HINT_WORD_TO_BIT.get(word.lower(), 0)
        elif (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            hidden = True
    return flags, hidden
