"""Synthetic pages whose layout, article body and boilerplate vary independently."""

import random
from html import escape

LAYOUTS = {
    "semantic": (
        "<header>{brand}<nav>{menu}</nav></header>{notice}<main><article>{title}{body}</article>{comments}</main>"
        "<aside>{side}</aside><footer>{legal}</footer>"
    ),
    "named": (
        '<div id="top">{brand}<div class="menu">{menu}</div></div>{notice}<div class="row">'
        '<div class="sidebar">{side}</div><div class="content">{title}{body}</div></div>{comments}'
        '<div class="footer">{legal}</div>'
    ),
    "numbered": (
        '<div class="b1">{brand}{menu}</div>{notice}<div class="b2"><div class="b3">{title}{body}</div>'
        '<div class="b4">{side}</div></div>{comments}<div class="b5">{legal}</div>'
    ),
    "bare": (
        "<div>{brand}{menu}</div>{notice}<div><div>{side}</div><div>{title}{body}</div>{comments}</div>"
        "<div>{legal}</div>"
    ),
    "table": (
        "{notice}<table><tr><td colspan=2>{brand}{menu}</td></tr><tr><td width=160>{side}</td>"
        "<td>{title}{body}</td></tr><tr><td colspan=2>{comments}</td></tr><tr><td colspan=2>{legal}</td></tr></table>"
    ),
    "comments inside": (
        '<nav>{menu}</nav><article class="post">{title}<div class="entry">{body}</div>{comments}</article>'
        "<aside>{side}</aside><footer>{legal}</footer>{notice}"
    ),
    "misleading wrapper": (
        '<div class="page has-sidebar nav-open"><div class="navbar">{menu}</div>{notice}<div class="layout with-ads">'
        '<div class="story comments-open">{title}{body}</div>{comments}<div class="rail">{side}</div></div>'
        '<div class="bottom">{legal}</div></div>'
    ),
    "one form": (
        '<form id="form1" method="post"><input type="hidden" name="state"><div id="hdr">{brand}{menu}</div>{notice}'
        '<div id="pnl">{title}{body}</div>{comments}<div id="right">{side}</div><div id="ftr">{legal}</div></form>'
    ),
    "sections": (
        "<section>{brand}{menu}</section>{notice}<section>{title}{body}</section>{comments}<section>{side}</section>"
        "<section>{legal}</section>"
    ),
}
BODIES = (
    "paragraphs",
    "unclosed",
    "divisions",
    "breaks",
    "rich",
    "wrapped",
    "split",
    "linked",
    "short",
)
COMMENTS = ("none", "named", "articles", "list", "unnamed", "one long")
NOTICES = ("none", "named", "unnamed")
SIDEBARS = ("links", "teasers", "about")
CHOICES = {
    "frame": tuple(LAYOUTS),
    "body": BODIES,
    "comments": COMMENTS,
    "notice": NOTICES,
    "side": SIDEBARS,
}


class MixedPage:
    """A synthetic page with its ``html``, expected ``article`` text and ``traits`` sampled from ``CHOICES``."""

    def __init__(self, seed, words):
        self._dice = random.Random(seed)
        self._words = words
        self.traits = {
            name: self._dice.choice(options) for name, options in CHOICES.items()
        }
        headline, (body, blocks) = self._text(3, 9), self._body(self.traits["body"])
        layout_html = LAYOUTS[self.traits["frame"]].format(
            brand=f'<a href="/">{self._markup(1, 2)}</a>',
            menu=self._links(1, 1),
            notice=self._notice(self.traits["notice"]),
            title=f"<h1>{escape(headline)}</h1>",
            body=body,
            comments=self._comments(self.traits["comments"]),
            side=self._side(self.traits["side"]),
            legal=f"<p>&copy; 2024 {self._markup(4, 25)}</p>{self._links(1, 2)}",
        )
        self.html = f"<html><head><title>{escape(headline)} | site</title></head><body>{layout_html}</body></html>"
        self.article = " ".join([headline, *blocks])

    def _text(self, min_words, max_words):
        start = self._dice.randrange(len(self._words) - max_words)
        return " ".join(
            self._words[start : start + self._dice.randint(min_words, max_words)]
        )

    def _markup(self, min_words, max_words):
        return escape(self._text(min_words, max_words))

    def _several(self, make_fragment, min_count=2, max_count=7):
        return "".join(
            make_fragment() for _ in range(self._dice.randint(min_count, max_count))
        )

    def _links(self, min_words, max_words):
        return (
            "<ul>"
            + self._several(
                lambda: f'<li><a href="/p">{self._markup(min_words, max_words)}</a></li>',
                3,
            )
            + "</ul>"
        )

    def _body(self, kind):
        rng = self._dice
        texts = (
            [self._text(1, 12)]
            if kind == "short"
            else [self._text(8, 90) + "." for _ in range(rng.randint(2, 9))]
        )
        templates = {
            "unclosed": "<p>{}",
            "divisions": "<div>{}</div>",
            "breaks": "{}<br><br>",
        }
        template = {**templates, "wrapped": '<div class="blk"><p>{}</p></div>'}.get(
            kind, "<p>{}</p>"
        )
        parts = [(template.format(escape(text)), [text]) for text in texts]

        def insert_block(template, *texts):
            parts.insert(
                rng.randint(1, len(parts)),
                (template.format(*map(escape, texts)), texts),
            )

        if kind == "rich":
            insert_block(
                "<ul><li>{}</li><li>{}</li><li>{}</li></ul>",
                *(self._text(1, 9) for _ in range(3)),
            )
            insert_block(
                "<table><tr><th>{}<th>{}<tr><td>{}<td>{}</table>",
                *(self._text(1, 2) for _ in range(4)),
            )
            insert_block("<blockquote><p>{}</p></blockquote>", self._text(5, 30))
            insert_block(
                "<h2>{}</h2><pre><code>{}</code></pre>",
                self._text(1, 5),
                self._text(3, 20),
            )
        elif kind == "linked":
            insert_block(
                '<p>{} <a href="/x">{}</a> {}</p>',
                self._text(1, 6),
                self._text(2, 10),
                self._text(1, 6),
            )
        elif kind == "split":
            insert_block(
                f'<div class="advert"><p>{self._markup(8, 30).replace("{", "").replace("}", "")}</p></div>'
            )
        return "".join(html for html, _ in parts), [
            text for _, texts in parts for text in texts
        ]

    def _comments(self, kind):
        section_template, comment_template = {
            "none": ("", ""),
            "named": (
                '<div id="comments"><h3>{}</h3>{}</div>',
                '<div class="comment"><b>{}</b><p>{}.</p></div>',
            ),
            "articles": (
                "<section><h2>{}</h2>{}</section>",
                "<article><header>{}</header><p>{}.</p></article>",
            ),
            "list": (
                '<div class="responses"><h4>{}</h4><ol>{}</ol></div>',
                "<li><cite>{}</cite> {}.</li>",
            ),
            "unnamed": (
                "<div><h3>{}</h3>{}</div>",
                '<div><a href="/u">{}</a> <time>2024-05-01</time><p>{}.</p></div>',
            ),
            "one long": (
                '<section class="comments"><h2>{}</h2>{}</section>',
                "<p><b>{}</b> {}.</p>",
            ),
        }[kind]
        count_range, length_range = (
            ((1, 1), (100, 400)) if kind == "one long" else ((1, 8), (5, 80))
        )
        posts = self._several(
            lambda: comment_template.format(
                self._markup(1, 2), self._markup(*length_range)
            ),
            *count_range,
        )
        return section_template.format(self._markup(1, 2), posts)

    def _notice(self, kind):
        templates = {
            "named": '<div class="cookie-bar"><p>{}.</p></div>',
            "unnamed": "<div><p>{}.</p><button>OK</button></div>",
        }
        return templates.get(kind, "").format(self._markup(10, 45))

    def _side(self, kind):
        def make_teaser():
            return f'<div><h4><a href="/t">{self._markup(3, 7)}</a></h4><p>{self._markup(10, 35)}</p></div>'

        heading = f"<h3>{self._markup(1, 2)}</h3>"
        if kind == "teasers":
            return heading + self._several(make_teaser, 2, 4)
        return (
            heading
            + (f"<p>{self._markup(20, 60)}.</p>" if kind == "about" else "")
            + self._links(2, 7)
        )
