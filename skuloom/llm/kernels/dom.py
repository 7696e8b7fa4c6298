"""Parse HTML pages into trees of block elements, stored as one set of flat arrays per batch."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

# In annotated pages, this attribute is "1" on main content and "0" elsewhere. Descendants inherit it.
ANNOTATION_ATTRIBUTE = "data-main"

# Block element tags by kind. Bare text between blocks is also a node, and unlisted elements are inline.
BLOCK_KINDS = {
    "text": "",
    "division": "div center details fieldset hgroup",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 summary legend caption",
    "quotation": "blockquote pre",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "figure": "figure figcaption",
    "section": "section",
    "article": "article",
    "main": "main",
    "header": "header",
    "form": "form",
    "margin": "nav aside footer menu dialog address search",
}

# Attributes that sites use to name an element. ``aria-label`` is also used if it is too short to be a title.
_NAME_ATTRIBUTES = ("class", "id", "role", "itemprop", "data-testid", "data-component")
_LABEL_WORDS = 3

# Keywords in those attributes, by hint category: English, then German, French, Spanish and Polish.
HINTS = {
    "content": "article articlebody content entry post story prose hentry blogpost",
    "body": "main body text primary copy",
    "header": "header head masthead top topbar hdr hd brand branding logo",
    "comment": """
        comment comments cmt reply replies respond responses discussion disqus thread feedback reactions
        kommentar commentaire comentario komentarz""",
    "aside": "sidebar side aside rail widget widgets secondary complementary",
    "clutter": """
        nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pager pagination toolbar skip links
        footer foot ftr contentinfo copyright legal colophon imprint
        ad ads adv advert adverts advertisement advertising adsbygoogle adslot adbox sponsor sponsored promo promotion
        banner cookie cookies consent gdpr notice notification alert alertdialog dialog popup modal overlay disclaimer
        share sharing social follow related recommended recommendations popular trending teaser teasers
        newsletter subscribe subscription signup login search form paywall tags byline meta
        werbung anzeige publicite publicidad anuncio reklama stopka""",
}

_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(BLOCK_KINDS.values()) for tag in tags.split()
}
_HINT_BY_WORD = {
    word: 1 << bit for bit, words in enumerate(HINTS.values()) for word in words.split()
}
_BOILERPLATE_HINTS = (
    _HINT_BY_WORD["ad"] | _HINT_BY_WORD["comment"] | _HINT_BY_WORD["sidebar"]
)

# Void elements, elements that render no body text, and form controls.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "template svg canvas object video audio select datalist button".split()
)
_CONTROL_TAGS = frozenset("input select textarea button".split())

# Open elements that each start tag implicitly closes, because their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_IMPLIED_END_TAGS = {
    tag: frozenset(["p", *_IMPLIED_END_TAGS.get(tag, "").split()])
    for tag in _KIND_BY_TAG
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"""<(?:(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}>(.*?)(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
        |!--.*?(?:-->|\Z)
        |[!?][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_HINT = re.compile(
    "|".join(
        sorted((word for word in _HINT_BY_WORD if len(word) > 5), key=len, reverse=True)
    )
)
_GENERATED_NAME = re.compile(r"(?<![a-zA-Z0-9])[a-zA-Z]*+\d++[a-zA-Z][a-zA-Z0-9]*+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RELEVANT_ATTRIBUTE = re.compile(
    rf"(?:{'|'.join(_NAME_ATTRIBUTES)}|aria-label|style|{ANNOTATION_ATTRIBUTE})\s*=|hidden",
    re.IGNORECASE,
)
_DEFAULT_ATTRIBUTES = (0, "", False, None)


class Forest(NamedTuple):
    """The nodes of a batch of pages in document order. Only leaves have text, and each page's root has parent -1."""

    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    hints: np.ndarray
    style: np.ndarray
    is_marked: np.ndarray
    n_link_chars: np.ndarray
    n_inline: np.ndarray
    n_controls: np.ndarray
    texts: list[str]
    titles: list[str]


_DEPTH, _MARKED, _LINK_CHARS, _INLINE, _N_CONTROLS = map(
    Forest._fields.index,
    ("depth", "is_marked", "n_link_chars", "n_inline", "n_controls"),
)


def _extract_hints(names: str) -> int:
    """Return a bitmask of hint categories. Long keywords also match as substrings, as in "commentlist"."""
    words = _NAME_WORD.findall(_GENERATED_NAME.sub("", names)) + _LONG_HINT.findall(
        names.lower()
    )
    return sum({_HINT_BY_WORD.get(word.lower(), 0) for word in words})


def _read_attributes(raw_attrs: str) -> tuple[int, str, bool, bool | None]:
    """Return an element's hint bitmask, class, hidden flag and annotation (None if absent)."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    names = [attrs.get(name, "") for name in _NAME_ATTRIBUTES]
    label_words = attrs.get("aria-label", "").split()
    hints = _extract_hints(
        " ".join(names + label_words if len(label_words) <= _LABEL_WORDS else names)
    )
    hidden = (
        "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")) is not None
    )
    return (
        hints,
        attrs.get("class", ""),
        hidden,
        attrs[ANNOTATION_ATTRIBUTE] == "1" if ANNOTATION_ATTRIBUTE in attrs else None,
    )


class _TreeBuilder:
    """Appends one page's nodes to shared lists. Tolerates unclosed elements and unmatched end tags."""

    def __init__(
        self,
        nodes: list[list[int]],
        texts: list[str],
        attribute_cache: dict[str, tuple],
    ):
        self._nodes = nodes
        self._texts = texts
        self._known = attribute_cache
        self._styles, self._n_open = {}, Counter()
        self._pieces, self._n_link_chars = [], 0
        # Stack of open elements: (tag, nearest node, that node's tag, is hidden, is inside a link).
        self._open = [("", len(nodes), "", False, False)]
        nodes.append([-1, 0, _KIND_BY_TAG["div"], 0, 0, False, 0, 0, 0])
        texts.append("")

    def _add_node(
        self, kind: int, hints: int, style: int, annotation: bool | None
    ) -> int:
        parent = self._open[-1][1]
        parent_row = self._nodes[parent]
        is_marked = parent_row[_MARKED] if annotation is None else annotation
        self._nodes.append(
            [parent, parent_row[_DEPTH] + 1, kind, hints, style, is_marked, 0, 0, 0]
        )
        self._texts.append("")
        return len(self._nodes) - 1

    def _end_run(self, closing: bool) -> None:
        """Flush buffered text to the current node if it is closing with no children, otherwise to a new leaf."""
        if text := " ".join("".join(self._pieces).split()):
            node = self._open[-1][1]
            if not closing or node != len(self._nodes) - 1:
                node = self._add_node(0, 0, 0, None)
            self._texts[node] = text
            self._nodes[node][_LINK_CHARS] = min(self._n_link_chars, len(text))
        self._pieces, self._n_link_chars = [], 0

    def _close(self, tag: str) -> None:
        while self._n_open[tag]:
            open_tag, node = self._open[-1][:2]
            if self._pieces and node != self._open[-2][1]:
                self._end_run(closing=True)
            self._open.pop()
            self._n_open[open_tag] -= 1
            if open_tag == tag:
                return

    def _start(self, tag: str, raw_attrs: str) -> None:
        while self._open[-1][2] in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open[-1][2])
        _, node, block_tag, hidden, in_link = self._open[-1]
        if tag in _CONTROL_TAGS:
            self._nodes[node][_N_CONTROLS] += 1
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (raw_attrs.endswith("/") and tag in _SKIPPED_TAGS)
        ):
            if tag in ("br", "hr") and not hidden:
                self._pieces.append(" ")
            return
        if raw_attrs and raw_attrs not in self._known:
            self._known[raw_attrs] = (
                _read_attributes(raw_attrs)
                if _RELEVANT_ATTRIBUTE.search(raw_attrs)
                else _DEFAULT_ATTRIBUTES
            )
        hints, classes, hidden_by_attrs, annotation = self._known.get(
            raw_attrs, _DEFAULT_ATTRIBUTES
        )
        if "-" in tag:
            hints |= _extract_hints(tag)
        hidden = hidden or hidden_by_attrs or tag in _SKIPPED_TAGS
        if not hidden and (
            tag in _KIND_BY_TAG
            or "-" in tag
            or (hints & _BOILERPLATE_HINTS and not self._n_open["pre"])
        ):
            if self._pieces:
                self._end_run(closing=False)
            style = self._styles.setdefault((tag, classes), len(self._styles) + 1)
            node = self._add_node(
                _KIND_BY_TAG.get(tag, _KIND_BY_TAG["div"]), hints, style, annotation
            )
            block_tag = tag if tag in _KIND_BY_TAG else block_tag
        else:
            self._nodes[node][_INLINE] += 1
        self._open.append(
            (
                tag,
                node,
                block_tag,
                hidden,
                in_link or (tag == "a" and "href" in raw_attrs.lower()),
            )
        )
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        # The end tag of an inline element never closes a block.
        if (
            tag in _KIND_BY_TAG
            or "-" in tag
            or self._open[-1][3]
            or self._open[-1][0] == tag
        ):
            self._close(tag)
        elif (
            self._n_open[tag]
            and self._open[-1][0] not in _KIND_BY_TAG
            and self._open[-2][0] == tag
        ):
            self._close(tag)

    def read(self, html: str) -> str:
        """Build the page's tree and return its title."""
        parts = [None] * 5 + _TOKEN.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        title = ""
        for raw_tag, raw_text, slash, tag, raw_attrs, text in zip(*[iter(parts)] * 6):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
            elif raw_tag and raw_tag.lower() == "title":
                title = title or " ".join(_unescape_text(raw_text).split())
            elif raw_tag and raw_tag.lower() in _CONTROL_TAGS:
                self._nodes[self._open[-1][1]][_N_CONTROLS] += 1
            if text and not self._open[-1][3]:
                self._pieces.append(_unescape_text(text))
                if self._open[-1][4]:
                    self._n_link_chars += len(text) + 1
        while len(self._open) > 1:
            self._close(self._open[-1][0])
        self._end_run(closing=False)
        return title


def _unescape_text(text: str) -> str:
    """Decode HTML character references, including numeric ones too long for ``int`` to parse."""
    if "&" not in text:
        return text
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


def parse_pages(pages: Iterable[str | None]) -> Forest:
    """Parse pages into a forest, skipping scripts, styles, comments and hidden elements. Nulls are treated as empty."""
    nodes, texts, attribute_cache = [], [], {}
    titles = [
        _TreeBuilder(nodes, texts, attribute_cache).read(html or "") for html in pages
    ]
    return Forest(*np.ascontiguousarray(np.array(nodes, np.int64).T), texts, titles)
