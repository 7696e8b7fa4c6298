"""Tests for main text extraction. The pages defined here are synthetic, with layouts not seen in training."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from skuloom.llm import queries
from skuloom.llm.corpus import read_corpus_table
from skuloom.llm.kernels.boosting import fit_trees
from skuloom.llm.kernels.dom import parse_pages
from skuloom.llm.kernels.dom_features import PageTrees, node_features
from skuloom.llm.kernels.layouts import Layout
from skuloom.llm.main_text import MainTextExtractor, generate_annotated_layouts
from tests.llm.mixed_sites import MixedPage
from tests.llm.sites import SITE_NAMES, make_page_and_article
from tests.llm.support import CLASHING_COLUMNS, generate_prose, table
from tests.support import assert_rows_equal, get_physical_plan, stored, collect_tuples

TITLE, FIRST, SECOND, THIRD = "Salt and light", *(
    generate_prose(seed, n) + "." for seed, n in ((1, 70), (2, 45), (3, 90))
)
OTHER_PARAGRAPHS = [generate_prose(seed, 35) + "." for seed in range(10, 16)]
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>'
    for word in "Home World Sport Culture Contact".split()
)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
COMMENTS_HTML = "".join(
    f'<div class="k9"><span class="k2">reader{n}</span><p>{OTHER_PARAGRAPHS[n]}</p></div>'
    for n in range(4)
)

SITES = {
    "html5": f"""<header><h1><a href="/">Daily</a></h1><nav><ul>{LINKS}</ul></nav></header><main><article>
        <header><h1>{TITLE}</h1></header><p>{FIRST}<aside><p>{OTHER_PARAGRAPHS[5]}</p></aside><p>{SECOND}<p>{THIRD}
        <footer>Filed under <a href="/x">salt</a></footer></article><section id="comments"><h2>Comments</h2>{COMMENTS_HTML}
        </section></main><footer><p>{OTHER_PARAGRAPHS[4]}</p></footer>""",
    "class names": f"""<div id="cookieBanner"><p>{OTHER_PARAGRAPHS[0]}</p></div><ul class="mainMenu">{LINKS}</ul>
        <div id="wrap"><div class="post"><h1>{TITLE}</h1><p>{FIRST}</p><div class="ad-inline">{OTHER_PARAGRAPHS[1]}</div>
        <blockquote>{SECOND}</blockquote><p>{THIRD}</p><div class="share"><a href="#">Share</a></div></div>
        <div class="sidebar"><h3>About</h3><p>{OTHER_PARAGRAPHS[2]}</p><p>{OTHER_PARAGRAPHS[3]}</p></div></div><div id="footer">Daily</div>""",
    "meaningless names": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2">{OTHER_PARAGRAPHS[4]}<button>OK</button></div>
        <div class="x3"><div class="x4">{ARTICLE_HTML}</div><div class="x5"><h3>4 replies</h3>{COMMENTS_HTML}</div></div>
        <div class="x6">&copy; Daily. {OTHER_PARAGRAPHS[5]}</div>""",
    "table": f"""<table><tr><td colspan=2><a href="/">Daily</a><tr><td><ul>{LINKS}</ul><td><h2>{TITLE}</h2>
        {FIRST}<br><br>{SECOND}<br><br>{THIRD}<tr><td colspan=2>&copy; Daily</table>""",
    "form and hidden text": f"""<div>{ARTICLE_HTML}<p style="display: none">{OTHER_PARAGRAPHS[0]}</p>
        <form><p>{OTHER_PARAGRAPHS[1]}</p><input name="mail"><button>Join</button></form></div>""",
    "nothing else": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def extractor(spark, data_dir):
    return MainTextExtractor.fit(
        generate_annotated_layouts(read_corpus_table(spark, data_dir, "pages"))
    )


def run_extractor(spark, extractor, *pages):
    extracted_df = extractor.extract(
        table(
            spark,
            "pages",
            [(page_id, "url", html) for page_id, html in enumerate(pages)],
        )
    )
    return [text for _, text in collect_tuples(extracted_df, "page_id", "text")]


def test_exact_match_rate_on_unseen_mixed_layouts(spark, data_dir, extractor):
    words = " ".join(
        record["text"] or "" for record in stored(data_dir, "documents")[:300]
    ).split()
    pages = [MixedPage(seed, words) for seed in range(3000)]
    texts = run_extractor(spark, extractor, *(page.html for page in pages))
    is_exact = np.array(
        [text == page.article for text, page in zip(texts, pages, strict=True)]
    )
    is_short = np.array([page.traits["body"] == "short" for page in pages])
    assert is_exact[~is_short].mean() >= 0.99 and is_exact[is_short].mean() >= 0.9


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>wo<b>r</b>d<br>next\n\t&nbsp;one<p>two", ["word next one", "two"]),
        ("<div>before<p>inside</p>after</div>", ["before", "inside", "after"]),
        (
            "<P title='a>b'>&lt;i&gt; &amp;amp; &#x1F642; &eacute; 1 < 2</P>",
            ["<i> &amp; 🙂 é 1 < 2"],
        ),
        (
            '<script>"</p><p>no"</script><!-- <p>no --><style>p{}</style><p>yes<span hidden>no</span>',
            ["yes"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></span></div>d<p", ["a", "b", "c", "d"]),
        ("<b><p>bold</b> and plain</p><svg/>shown", ["bold and plain", "shown"]),
        ("<p>&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(7),
)
def test_parsed_text_matches_browser_rendering(html, blocks):
    assert list(filter(None, parse_pages([html]).texts)) == blocks


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(["<div>", "</div>", "<p>", "x"]), max_size=9), st.randoms()
)
def test_decode_finds_minimum_cost_consistent_selection(tokens, rng):
    trees = PageTrees(parse_pages(["".join(tokens)]))
    nodes = np.flatnonzero(trees.chars > 0)
    parent = trees.parent
    log_odds = np.random.default_rng(rng.randrange(1 << 32)).normal(size=len(parent))

    def is_consistent(selected):
        parents_of_selected = {parent[node] for node in selected if node}
        return all(
            parent[node] in selected
            and (trees.own_chars[node] or node in parents_of_selected)
            for node in selected
        )

    def compute_cost(selected):
        scored_nodes = (node for node in nodes if not node or parent[node] in selected)
        return sum(
            abs(log_odds[node])
            for node in scored_nodes
            if (node in selected) != (log_odds[node] > 0)
        )

    candidates = (
        set(nodes[list(mask)]) for mask in product([False, True], repeat=len(nodes))
    )
    decoded = set(np.flatnonzero(trees.decode(log_odds)))
    assert is_consistent(decoded) and compute_cost(decoded) == pytest.approx(
        min(map(compute_cost, filter(is_consistent, candidates)))
    )


@pytest.mark.parametrize("root_odds, is_kept", [(0.5, False), (0.9, True)])
def test_decode_propagates_descendant_conflict_cost_to_all_ancestors(
    root_odds, is_kept
):
    trees = PageTrees(parse_pages(["<div><div>x"]))
    assert trees.decode(np.array([root_odds, 2.0, -0.7])).tolist() == [is_kept] * 3


def test_page_features_are_independent_of_batching():
    batched_features = node_features(PageTrees(parse_pages([None, *SITES.values()])))
    assert (
        batched_features
        == np.hstack(
            [
                node_features(PageTrees(parse_pages([page])))
                for page in [None, *SITES.values()]
            ]
        )
    ).all()


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(1).integers(0, 32, (6, 6000), np.uint8)
    labels = (features[0] > 9) ^ (features[3] > 20)
    trees = fit_trees(features[:, :4000], labels[:4000].astype(float), 40)
    assert ((trees.log_odds(features[:, 4000:]) > 0) == labels[4000:]).mean() > 0.99


@pytest.mark.parametrize("site", SITES)
def test_extracts_article_from_each_site_layout(spark, extractor, site):
    page = f"<html><head><title>{TITLE} - Daily</title></head><body>{SITES[site]}</body></html>"
    assert run_extractor(spark, extractor, page) == [
        f"{TITLE} {FIRST} {SECOND} {THIRD}"
    ]


@pytest.mark.parametrize("site", SITE_NAMES)
def test_exact_match_rate_on_unseen_site_templates(spark, extractor, site):
    pages, articles = zip(*(make_page_and_article(site, seed) for seed in range(100)))
    assert (
        sum(
            text == " ".join(blocks)
            for text, blocks in zip(run_extractor(spark, extractor, *pages), articles)
        )
        >= 95
    )


def test_precision_and_recall_on_held_out_layouts(extractor):
    trees = PageTrees(
        parse_pages(
            Layout(-seed, generate_prose(seed, 500).split()).html()
            for seed in range(10**6, 10**6 + 500)
        )
    )
    predictions = trees.decode(extractor.trees.log_odds(node_features(trees)))
    labels = trees.forest.is_marked > 0
    true_positive_chars = trees.own_chars[predictions & labels].sum()
    assert (
        true_positive_chars / trees.own_chars[predictions].sum() > 0.98
        and true_positive_chars / trees.own_chars[labels].sum() > 0.98
    )


def test_query_returns_article_text_for_every_sample_page(spark, data_dir):
    def extract_article(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = stored(data_dir, "pages")
    expected = [
        page | {"text": (text := extract_article(page["html"])), "n_chars": len(text)}
        for page in pages
    ]
    result_df = queries.page_main_text(spark, data_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_rows_equal(result_df, expected, ["page_id", "url", "text", "n_chars"])


def test_custom_annotations_determine_extracted_text(spark):
    def make_page(seed, annotation=""):
        return f"<article><p>{generate_prose(seed, 50)}</p></article><aside {annotation}>{generate_prose(seed, 9)}</aside>"

    annotated_df = table(
        spark,
        "pages",
        [(seed, "url", make_page(seed, 'data-main="1"')) for seed in range(60)],
    )
    assert run_extractor(
        spark, MainTextExtractor.fit(annotated_df, n_trees=10), make_page(99)
    ) == [generate_prose(99, 9)]
    with pytest.raises(ValueError, match="marked"):
        MainTextExtractor.fit(table(spark, "pages", [(1, "url", make_page(1))]))


def test_handles_long_deeply_nested_and_boilerplate_only_pages(spark, extractor):
    paragraphs = [generate_prose(seed, 40) for seed in range(5000)]
    long_page = (
        f"<nav><ul>{LINKS}</ul></nav><article><p>{'<p>'.join(paragraphs)}</article>"
    )
    nested_page = f"<nav><ul>{LINKS}</ul></nav>{'<div>' * 3000}<article>{ARTICLE_HTML}"
    boilerplate_page = f"<nav><ul>{LINKS}</ul></nav><footer>&copy; Daily</footer>"
    expected = [" ".join(paragraphs), f"{TITLE} {FIRST} {SECOND} {THIRD}", "", FIRST]
    assert (
        run_extractor(spark, extractor, long_page, nested_page, boilerplate_page, FIRST)
        == expected
    )


def test_handles_edge_case_rows_and_empty_tables(spark, extractor):
    records = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", " <!-- "),
        *[(3, "u", f"<article><p>🙂 {FIRST}")] * 2,
    ]
    pages_df = table(spark, "pages", records).withColumns(
        dict.fromkeys([*CLASHING_COLUMNS, "text", "blocks"], lit(1))
    )
    expected = [
        (None, "u", "", 0),
        (1, None, "", 0),
        (2, "u", "", 0),
        *[(3, "u", f"🙂 {FIRST}", len(FIRST) + 2)] * 2,
    ]
    assert (
        collect_tuples(extractor.extract(pages_df), "page_id", "url", "text", "n_chars")
        == expected
    )
    empty_df = table(spark, "pages", [])
    assert (
        MainTextExtractor.fit(
            generate_annotated_layouts(empty_df, n_layouts=50), n_trees=5
        )
        .extract(empty_df)
        .count()
        == 0
    )
