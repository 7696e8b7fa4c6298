"""Synthetic sites whose templates do not overlap with the extractor's training layouts."""

import random

from tests.llm.support import generate_prose

_TEMPLATES = {
    "blog": """<div id="page" class="hfeed no-sidebar"><div id="masthead"><p class="site-title">{link}</p><p>{short}</p>
        </div><div class="navigation">{menu}</div><div id="primary"><div class="post type-post tag-news category-social">
        <h1 class="entry-title">{title}</h1><div class="entry-content">{first}<div class="sharedaddy share">{menu}</div>
        {second}</div></div><div id="comments"><h3>{short}</h3><ol>{items}</ol>{form}</div></div>
        <div id="colophon">{long}</div></div>""",
    "news": """<div role="dialog">{long}<button>Accept</button></div><header>{link}<nav>{menu}</nav></header><main>
        <article><h1>{title}</h1>{first}<aside class="promo"><p>{long}</p></aside>{second}</article>
        <section><h2>Readers</h2>{posts}</section></main><aside>{teasers}</aside><footer><p>{long}</p>{menu}</footer>""",
    "generated names": """<div class="css-1a9x"><div class="css-8ad2">{menu}</div><div class="css-77fe">
        <div class="css-0b3c"><h1>{title}</h1>{first}{second}</div><div class="css-d41e">{teasers}</div></div>
        <div class="css-5e5e">{talk}</div><div class="css-9c01">{menu}<p>&copy; {short}</p></div></div>""",
    "no names": """<div>{menu}</div><div><p>{long} {link}</p></div><div><h1>{title}</h1>{first}{second}</div>
        <div><h3>{short}</h3>{talk}</div><div>{short} {link}</div>""",
    "frames of old": """<center><table width="100%"><tr><td colspan="3"><font size="5">{short}</font></td></tr><tr>
        <td valign="top">{menu}</td><td valign="top"><h2>{title}</h2>{first}{second}</td><td>{teasers}</td></tr></table>
        <hr><small>&copy; {short}</small></center>""",
    "one big form": """<form id="aspnetForm"><input type="hidden"><div id="top">{menu}<input></div><div id="mainContent">
        <h1>{title}</h1>{first}{second}</div><div id="rightRail"><p>{long}</p></div><div id="foot">{long}</div></form>""",
    "split body": """<nav>{menu}</nav><div class="layout"><h1>{title}</h1><div class="story-body">{first}</div>
        <div class="advertisement"><p>{long}</p></div><div class="story-body">{second}</div></div>
        <div class="newsletter"><p>{long}</p>{form}</div><footer>{long}</footer>""",
    "no headline": """<div class="menu">{menu}</div><div class="cookie-bar"><p>{long}</p></div><div class="text">
        <p>{title}</p>{first}{second}</div><div class="comments"><p>{long}</p><p>{long}</p><p>{long}</p></div>
        <div class="sidebar"><div class="content"><p>{long}</p><p>{long}</p></div></div><div class="footer">{long}</div>""",
    "bare body": """<header><h1>{short}</h1></header><nav>{menu}</nav><h2>{title}</h2>{first}{second}{form}
        <footer>{long}</footer>""",
    "articles as comments": """<nav>{menu}</nav><div id="content"><div class="post"><h2>{title}</h2>{first}{second}</div>
        <div class="discussion">{posts}</div></div><footer>{short}</footer>""",
    "labelled parts": """<div aria-label="Main menu">{menu}</div><div aria-label="How social media share ads">
        <h1>{title}</h1>{first}<section aria-label="Advertisement"><p>{long}</p></section>{second}
        <section aria-label="Comments"><p>{long}</p><p>{long}</p></section></div><div data-testid="footer">{long}</div>""",
    "custom elements": """<site-nav>{menu}</site-nav><blog-post><h1>{title}</h1>{first}<ad-slot><p>{long}</p></ad-slot>
        {second}<comment-list><p>{long}</p><p>{long}</p></comment-list></blog-post><site-footer>{long}</site-footer>""",
    "other languages": """<div class="kopf">{short}</div><div class="menue">{menu}</div><div class="inhalt">
        <h1>{title}</h1>{first}<div class="werbung"><p>{long}</p></div>{second}
        <div class="kommentare"><p>{long}</p><p>{long}</p></div></div><div class="stopka"><p>{long}</p></div>""",
    "more talk than article": """<div class="a">{menu}</div><div class="b"><h1>{title}</h1>{first}{second}</div>
        <div class="c">{talk}{talk}{talk}</div><div class="d">&copy; {short}</div>""",
}
SITE_NAMES = list(_TEMPLATES)


class _TemplateFiller(dict):
    """A ``format_map`` mapping that generates new random content for each missing placeholder."""

    def __init__(self, rng, **values):
        super().__init__(values)
        self._dice = rng

    def words(self, min_words, max_words):
        return generate_prose(
            self._dice.random(), self._dice.randint(min_words, max_words)
        )

    def _several(self, template):
        return "".join(
            template.format_map(self) for _ in range(self._dice.randint(2, 6))
        )

    def __missing__(self, name):
        return {
            "short": lambda: self.words(2, 6),
            "long": lambda: self.words(15, 70) + ".",
            "link": lambda: f'<a href="/x">{self.words(1, 4)}</a>',
            "menu": lambda: f"<ul>{self._several('<li>{link}</li>')}</ul>",
            "form": lambda: f"<form><label>{self.words(3, 12)}</label><textarea></textarea><input type=submit></form>",
            "items": lambda: self._several(
                '<li class="comment"><cite>{short}</cite><p>{long}</p><p>{long}</p></li>'
            ),
            "posts": lambda: self._several(
                "<article><header>{short}</header><p>{long}</p></article>"
            ),
            "talk": lambda: self._several(
                "<div><strong>{short}</strong><p>{long}</p></div>"
            ),
            "teasers": lambda: self._several(
                "<div><h4>{link}</h4><p>{short} {short}</p></div>"
            ),
        }[name]()


def make_page_and_article(site, seed):
    """Generate a page for the given site and return its HTML and the article's text blocks."""
    rng = random.Random(seed)
    filler = _TemplateFiller(rng)
    blocks, html = [filler.words(3, 10)], []
    for i in range(rng.randint(2, 9)):
        template = rng.choice(
            ["<p>{}</p>"] * 6 + ["<h3>{}</h3>", "<ul><li>{}</li></ul>"] * (i > 0)
        )
        blocks.append(
            filler.words(5, 110) + "."
            if template == "<p>{}</p>"
            else filler.words(2, 9)
        )
        html.append(template.format(blocks[-1]))
    filler.update(
        title=blocks[0],
        first="".join(html[: len(html) // 2]),
        second="".join(html[len(html) // 2 :]),
    )
    return (
        f"<html><head><title>{blocks[0]}</title></head><body>{_TEMPLATES[site].format_map(filler)}</body></html>",
        blocks,
    )
