"""Extract product cards from possibly malformed HTML.

Each page is split on tags and scanned in a single pass, without building a DOM tree. Pages repeat
a few tags thousands of times, so each distinct tag is parsed only once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa

CARD_FIELDS = pa.schema(
    {
        "card_no": pa.int32(),
        "sku_raw": pa.string(),
        "card_name": pa.string(),
        "description": pa.string(),
        "specs": pa.list_(pa.string()),
    }
)

# HTML elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | script(?=[\s/>]).*?(?:</script\s*>|\Z)
           | style(?=[\s/>]).*?(?:</style\s*>|\Z)
           | ( /?[a-z] (?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+ ) (?:>|\Z)
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


def _parse_tag(
    tag: str, markup: dict[str, str]
) -> tuple[str, bool, bool, set[str], str]:
    """Return a tag's name, whether it opens an element, whether it closes one, its roles and its SKU."""
    (name, *_), *raw_attrs = _ATTRIBUTE.findall(tag)
    name = name.lower()
    opens = not tag.startswith("/")
    attributes = {key.lower(): unescape("".join(value)) for key, *value in raw_attrs}
    classes = attributes.get("class", "").split()
    roles = {
        role
        for role in ("card", "name", "description", "specs")
        if markup[role] in classes
    }
    closes = (
        not opens
        or name in _VOID_TAGS
        or (tag.endswith("/") and not (raw_attrs and raw_attrs[-1][3].endswith("/")))
    )
    return name, opens, closes, roles, attributes.get(markup["sku"], "").strip()


def read_cards(html: str, markup: dict[str, str]) -> Iterator[tuple]:
    """Yield the ``CARD_FIELDS`` values for each card on a page, in document order.

    An end tag closes the innermost matching open element and its descendants. Unmatched end tags are ignored.
    """
    tokens = _MARKUP.split(html)
    text_nodes, tags = tokens[::2], tokens[1::2]
    parsed_tags = {tag: _parse_tag(tag, markup) for tag in set(tags) - {None}}
    cards, open_counts = [], Counter()
    # One entry per open element: its tag name, its span of text nodes, its enclosing cards, and
    # the subset of those cards whose specs section contains it.
    stack = [("", None, (), ())]
    for next_text_idx, tag in enumerate(tags, 1):
        if tag is None:
            continue
        name, opens, closes, roles, sku = parsed_tags[tag]
        if opens:
            _, _, enclosing_cards, spec_cards = stack[-1]
            span = [next_text_idx, None]
            for card in spec_cards if name == "li" else ():
                card["items"].append(span)
            for card in enclosing_cards:
                for role in roles:
                    card.setdefault(role, span)
            if "card" in roles:
                cards.append({"sku": sku, "items": []})
                enclosing_cards = (*enclosing_cards, cards[-1])
            stack.append(
                (
                    name,
                    span,
                    enclosing_cards,
                    enclosing_cards if "specs" in roles else spec_cards,
                )
            )
            open_counts[name] += 1
        while closes and open_counts[name]:
            closed_name, span, _, _ = stack.pop()
            open_counts[closed_name] -= 1
            span[1], closes = next_text_idx, closed_name != name

    def get_text(span: list | None) -> str | None:
        return span and "".join(
            [unescape(node).strip() for node in text_nodes[span[0] : span[1]]]
        )

    for card_no, card in enumerate(cards, 1):
        yield card_no, card["sku"], get_text(card.get("name")), get_text(
            card.get("description")
        ), [*map(get_text, card["items"])]


def explode_pages(
    batches: Iterable[pa.RecordBatch], markup: dict[str, str]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per card, with all page columns except ``html`` followed by ``CARD_FIELDS``."""
    for pages in batches:
        rows = [
            (i, *card)
            for i, html in enumerate(pages["html"])
            for card in read_cards(html.as_py() or "", markup)
        ]
        if rows:
            page_indices, *values = zip(*rows)
            cards = pages.drop_columns(["html"]).take(list(page_indices))
            for field, column in zip(CARD_FIELDS, values):
                cards = cards.append_column(field, pa.array(column, field.type))
            yield cards
