"""Generate synthetic HTML pages from source text, with main content and boilerplate labeled."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from html import escape

import pyarrow as pa

from skuloom.llm.kernels.dom import ANNOTATION_ATTRIBUTE, parse_pages
from skuloom.llm.kernels.texts import Batches, slice_batches

WORDS_PER_SOURCE = 2000
_WORD_CHARS = 24

# Maps each page component to its HTML5 element and common CSS class names.
_PARTS = {
    "menu": ("nav", "nav menu main-menu navbar top-nav breadcrumbs pagination"),
    "header": ("header", "header site-header masthead top-bar branding"),
    "footer": ("footer", "footer site-footer page-foot legal copyright"),
    "sidebar": ("aside", "sidebar side-col right-rail widget-area secondary"),
    "advert": ("div", "ad ad-slot advert sponsored-content promo-box banner text-ad"),
    "notice": ("div", "cookie-notice consent alert notice-text modal paywall"),
    "links": ("aside", "related related-posts share social-links post-tags popular"),
    "form": ("form", "newsletter search-box subscribe login comment-form"),
    "comments": ("section", "comments comment-list discussion responses post-comments"),
    "comment": ("article", "comment comment-body reply"),
    "byline": ("div", "byline post-meta entry-meta"),
    "heading": ("header", "entry-header article-head title"),
    "article": ("article", "article post entry story content main-content post-body"),
    "body": ("div", "entry-content article-body story-text text prose"),
    "main": ("main", "main content primary main-column"),
    "wrapper": ("div", "wrapper container page row layout site-content has-sidebar"),
}
_NEUTRAL_NAMES = "box block col inner panel module unit item card area".split()


class Layout:
    """A random page layout. The rates of semantic HTML5 elements and descriptive class names vary by seed."""

    def __init__(self, seed: int, words: Sequence[str]):
        self._dice = random.Random(seed)
        self._words = words
        self._semantic, self._telling = self._dice.choice(
            [0, 0, 0.6, 1, 1]
        ), self._dice.choice([0, 0, 0.6, 1, 1])
        self._classes = {}

    def _chance(self, probability: float) -> bool:
        return self._dice.random() < probability

    def _size(self, low: int, high: int) -> int:
        return int(low * ((high + 1) / low) ** self._dice.random())

    def _phrase(self, low: int, high: int) -> str:
        start = self._dice.randrange(len(self._words))
        words = (
            self._words[i % len(self._words)]
            for i in range(start, start + self._size(low, high))
        )
        return escape(" ".join(words))

    def _sentences(self, low: int, high: int) -> str:
        return self._phrase(low, high) + "." * self._chance(0.85)

    def _link(self, low: int = 1, high: int = 3) -> str:
        return f'<a href="/">{self._phrase(low, high)}</a>'

    def _some(self, *choices: tuple) -> list[str]:
        """Sample each ``(probability, builder)`` pair independently and return the built parts in random order."""
        parts = [
            builder() for probability, builder in choices if self._chance(probability)
        ]
        self._dice.shuffle(parts)
        return parts

    def _box(
        self, part: str, *children: str, main: bool | None = False, tag: str = "div"
    ) -> str:
        element, class_names = _PARTS[part]
        if part not in self._classes:
            neutral_name = self._dice.choice(
                ["", self._dice.choice(_NEUTRAL_NAMES), f"c{self._dice.randrange(99)}"]
            )
            class_name = (
                self._dice.choice(class_names.split())
                if self._chance(self._telling)
                else neutral_name
            )
            self._classes[part] = (
                self._chance(self._semantic) and element != "div",
                class_name,
            )
        is_semantic, class_name = self._classes[part]
        tag = element if is_semantic else tag
        label = "" if main is None else f' {ANNOTATION_ATTRIBUTE}="{int(main)}"'
        return f'<{tag} class="{class_name}"{label}>{"".join(children)}</{tag}>'

    def _caption(self, probability: float = 0.6) -> str:
        level = self._dice.randint(2, 4)
        return (
            f"<h{level}>{self._phrase(1, 4)}</h{level}>"
            if self._chance(probability)
            else ""
        )

    def _link_list(self, max_words: int) -> str:
        links = [
            self._link(1 + max_words // 4, max_words) for _ in range(self._size(2, 12))
        ]
        template = self._dice.choice(
            ["<li>{}</li>", "<li>{}</li>", "{} ", "{} | ", "<div>{}</div>", "<p>{}</p>"]
        )
        return ("<ul>{}</ul>" if template.startswith("<li>") else "{}").format(
            "".join(map(template.format, links))
        )

    def _blurb(self, max_words: int, suffix: str = "") -> str:
        text = self._sentences(3, max_words) + (
            f" {self._link()}" if self._chance(0.35) else ""
        )
        return self._dice.choice(["{}{}", "<p>{}</p>{}"]).format(text, suffix)

    def _menu(self) -> str:
        return self._box("menu", self._link_list(2))

    def _header(self) -> str:
        tag = self._dice.choice(["div", "div", "h1", "h2", "span"])
        site_name = f"<{tag}>{self._link() if self._chance(0.6) else self._phrase(1, 3)}</{tag}>"
        parts = self._some(
            (0.6, self._menu), (0.2, self._form), (0.3, lambda: self._blurb(14))
        )
        return self._box("header", site_name, *parts)

    def _footer(self) -> str:
        legal = self._dice.choice(["{}", "<p>{}</p>"]).format(
            "&copy; " * self._chance(0.7) + self._sentences(3, 40)
        )
        parts = self._some(
            (0.95, lambda: legal), (0.5, self._menu), (0.2, lambda: self._blurb(50))
        )
        return self._box("footer", *parts)

    def _advert(self) -> str:
        return self._box(
            "advert", self._link(3, 20) if self._chance(0.4) else self._blurb(40)
        )

    def _notice(self) -> str:
        return self._box(
            "notice",
            self._caption(0.15),
            self._blurb(70, "<button>OK</button>" * self._chance(0.6)),
        )

    def _form(self) -> str:
        label = self._dice.choice(
            [
                "",
                f"<label>{self._phrase(1, 8)}</label>",
                f"<p>{self._sentences(4, 40)}</p>",
            ]
        )
        return self._box(
            "form",
            self._caption(0.3),
            label,
            "<input>" * self._size(1, 3),
            "<button>Go</button>",
        )

    def _links(self) -> str:
        if self._chance(0.7):
            return self._box(
                "links", self._caption(), self._link_list(self._dice.choice([2, 10]))
            )
        tag = self._dice.choice(["div", "li", "article"])
        template = self._dice.choice(["<h3>{}</h3><p>{}</p>", "{}<p>{}</p>", "{} {}"])
        teasers = (
            template.format(self._link(3, 9), self._sentences(6, 40))
            for _ in range(self._size(2, 6))
        )
        return self._box(
            "links",
            self._caption(),
            *(f"<{tag}>{teaser}</{tag}>" for teaser in teasers),
        )

    def _sidebar(self) -> str:
        def build_about() -> str:
            text = self._caption() + "".join(
                f"<p>{self._sentences(8, 90)}</p>" for _ in range(self._size(1, 3))
            )
            return self._dice.choice(["{}", "<div>{}</div>"]).format(text)

        parts = self._some(
            (0.7, self._links),
            (0.55, build_about),
            (0.3, self._advert),
            (0.2, self._form),
        )
        return self._box("sidebar", *(parts or [build_about()]))

    def _comments(self) -> str:
        formats = [
            "<div>{}</div><p>{}</p>",
            "<b>{}</b><p>{}</p>",
            "<p><b>{}</b> {}</p>",
            "<h4>{}</h4><div>{}</div>",
        ]
        template = self._dice.choice(
            [
                *formats,
                "<span>{}</span> {}",
                "<p>{1}</p>",
                "<p>{1}</p><small>{0}</small>",
            ]
        )
        build_author = self._dice.choice([self._link, self._phrase])
        tag = self._dice.choice(["div", "div", "li"])
        reply = self._link(1, 1) * self._chance(0.3)
        texts = (
            template.format(build_author(1, 4), self._sentences(5, 120)) + reply
            for _ in range(self._size(1, 14))
        )
        comments_html = "".join(self._box("comment", text, tag=tag) for text in texts)
        comments_html = f"<ol>{comments_html}</ol>" if tag == "li" else comments_html
        return self._box(
            "comments", self._caption(), comments_html, *self._some((0.3, self._form))
        )

    def _paragraph(self, max_words: int) -> str:
        if not self._chance(0.25):
            return self._sentences(
                1 if self._chance(0.2) else min(6, max_words // 4), max_words
            )
        inline = (
            self._link(1, 5) if self._chance(0.6) else f"<em>{self._phrase(1, 8)}</em>"
        )
        return f"{self._phrase(2, max_words // 2)} {inline} {self._sentences(2, max_words // 2)}"

    def _insert(self) -> str:
        """Generate a block of article content other than a paragraph."""
        lines = [self._paragraph(30) for _ in range(self._size(2, 6))]
        table_rows = "".join(
            f"<tr><td>{self._phrase(1, 5)}</td><td>{line}</td></tr>" for line in lines
        )
        heading = f"<h2>{self._phrase(1, 14)}</h2>"
        quote_template = self._dice.choice(
            [
                "<blockquote>{}</blockquote>",
                "<blockquote><p>{}</p></blockquote>",
                "<pre>{}</pre>",
            ]
        )
        bullet_list = "<ul>" + "".join(f"<li>{line}</li>" for line in lines) + "</ul>"
        figure = f"<figure><img><figcaption>{lines[0]}</figcaption></figure>"
        common_blocks = [
            heading,
            bullet_list,
            quote_template.format(self._paragraph(120)),
        ]
        return self._dice.choice(
            [*common_blocks, *common_blocks, f"<table>{table_rows}</table>", figure]
        )

    def _interruption(self) -> str:
        """Generate in-article boilerplate, with the markup or links needed to distinguish it from content."""
        if self._telling == 1 and self._chance(0.4):
            part = self._dice.choice(["advert", "notice"])
            tag = self._dice.choice(["div", "div", "p", "span"])
            return self._box(part, self._sentences(2, 50), tag=tag)
        if self._chance(0.3):
            return (
                self._advert()
                if self._telling == 1
                else self._box("advert", self._link(3, 16))
            )
        extra_builders = [self._sidebar] * (max(self._semantic, self._telling) == 1)
        return self._dice.choice(
            [self._links, self._links, self._form, *extra_builders]
        )()

    def _article(self, title: str) -> str:
        template = self._dice.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "<div><p>{}</p></div>", "{}<br><br>"]
        )
        max_words = self._dice.choice([4, 25, 80, 80, 200, 200, 500])
        insert_rate = self._dice.choice([0, 0.1, 0.35])
        blocks = [template.format(self._paragraph(max_words))]
        for _ in range(self._size(1, 24) - 1):
            blocks.append(
                self._insert()
                if self._chance(insert_rate)
                else template.format(self._paragraph(max_words))
            )
        if template == "<p>{}</p>" and len(blocks) > 2 and self._chance(0.15):
            blocks.insert(
                self._dice.randint(1, len(blocks)),
                self._box("advert", self._sentences(3, 30)),
            )
        for _ in range(self._dice.choice([0, 0, 1, 2])):
            blocks.insert(self._dice.randint(1, len(blocks)), self._interruption())
        if self._chance(0.18):
            step, tag = self._dice.randint(2, 6), self._dice.choice(["section", "div"])
            groups = (
                "".join(blocks[i : i + step]) for i in range(0, len(blocks), step)
            )
            gaps = ("".join(self._some((0.3, self._interruption))) for _ in blocks)
            blocks = [
                f'<{tag} class="part">{self._caption(0.3)}{body}</{tag}>{gap}'
                for body, gap in zip(groups, gaps)
            ]
        if self._chance(0.3):
            blocks = [self._box("body", *blocks, main=None)]

        tag = self._dice.choice(["h1"] * 3 + ["h2"])
        header = [f'<{tag} {ANNOTATION_ATTRIBUTE}="1">{title}</{tag}>'] * self._chance(
            0.85
        )
        if self._telling == 1 and self._chance(0.3):
            header.append(
                self._box(
                    "byline", self._phrase(2, 8), tag=self._dice.choice(["div", "p"])
                )
            )
        header = [self._box("heading", *header)] if self._chance(0.15) else header
        footer = self._some(
            (0.2, self._links),
            (0.1 * bool(self._telling), self._comments),
            (0.05, self._form),
        )
        footer += self._some((0.15 * (self._semantic == 1), self._footer))
        if self._chance(0.1):
            return "".join(header) + self._box("article", *blocks, *footer, main=True)
        return self._box("article", *header, *blocks, *footer, main=True)

    def _wrapped(self, part: str, children: list[str], probability: float) -> list[str]:
        return [self._box(part, *children)] if self._chance(probability) else children

    def _cell(self, content: str) -> str:
        """Wrap content in a layout table cell. A single ``div`` is converted to a ``td`` instead of being wrapped."""
        if (
            content.count("<div") == 1
            and content.startswith("<div")
            and content.endswith("</div>")
        ):
            return f"<td{content.removeprefix('<div').removesuffix('</div>')}</td>"
        return f"<td>{content}</td>"

    def html(self) -> str:
        """Render the annotated page. A small fraction of pages have no article or only an article."""
        title = self._phrase(1, 30)
        head = f"<head><title>{self._dice.choice([title, title, f'{title} | Site', 'Site'])}</title></head>"
        if self._chance(0.04):
            paragraphs = [
                f'<p {ANNOTATION_ATTRIBUTE}="1">{self._paragraph(200)}</p>'
                for _ in range(self._size(1, 6))
            ]
            top = f'<h1 {ANNOTATION_ATTRIBUTE}="1">{title}</h1>' * self._chance(0.5)
            return head + (
                self._article(title) if self._chance(0.4) else top + "".join(paragraphs)
            )
        omit_article = max(self._semantic, self._telling) == 1 and self._chance(0.06)
        main_column = "" if omit_article else self._article(title)
        if self._chance(0.85):
            before = self._some((0.15, self._menu), (0.25, self._advert))
            after = self._some(
                (0.5, self._comments),
                (0.3, self._links),
                (0.2, self._advert),
                (0.15, self._form),
            )
            main_column = "".join(
                self._wrapped("main", [*before, main_column, *after], 0.5)
            )
        columns = [
            main_column,
            *self._some((0.5, self._sidebar), (0.1, self._sidebar), (0.1, self._menu)),
        ]
        self._dice.shuffle(columns)
        top = self._some(
            (0.65, self._header),
            (0.55, self._menu),
            (0.25, self._notice),
            (0.15, self._advert),
        )
        bottom = self._some((0.9, self._footer), (0.2, self._notice), (0.1, self._form))
        if not self._semantic and self._chance(0.2):
            rows = (["".join(top)], columns, ["".join(bottom)])
            return f"{head}<table>{''.join('<tr>' + ''.join(map(self._cell, row)) for row in rows)}</table>"
        body = self._wrapped(
            "wrapper", [*top, *self._wrapped("wrapper", columns, 0.4), *bottom], 0.3
        )
        return head + "".join(self._wrapped("wrapper", body, 0.1))


def source_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Extract a bounded number of non-link words from each page in ``text`` as space-separated ``words``."""
    for batch in slice_batches(batches):
        source_texts = []
        for html in batch["text"].to_pylist():
            dom = parse_pages([html])
            words = " ".join(
                text
                for text, link_chars in zip(dom.texts, dom.n_link_chars)
                if not link_chars
            ).split()
            source_texts.append(
                " ".join(word[:_WORD_CHARS] for word in words[:WORDS_PER_SOURCE])
            )
        yield pa.record_batch({"words": pa.array(source_texts, pa.string())})


def generate_pages(
    batches: Batches, sources: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Generate one ``html`` page per row, seeded by ``id`` and filled with one of the ``source_words`` texts."""
    for batch in batches:
        pages = [
            Layout(seed, sources[seed % len(sources)].split()).html()
            for seed in batch["id"].to_pylist()
        ]
        yield pa.record_batch({"html": pa.array(pages, pa.string())})
