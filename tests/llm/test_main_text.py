"""Test the min-cut solver against brute force, and main text extraction on synthetic pages."""

import html
import itertools
import random
import re

import pytest

from pricelake.llm.html_blocks import parse_page
from pricelake.llm.main_text import (
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
)
from pricelake.llm.min_cut import solve_min_cut
from pricelake.llm.queries import page_texts, read_corpus_table
from tests.builders import values
from tests.llm.corpora import generate_text, make_df, with_conflicting_columns

BLOCKS = [
    "A title",
    generate_text(1, 70),
    "Short.",
    "A heading",
    generate_text(2, 50),
    "one",
    "two",
    generate_text(3, 30),
]
ARTICLE = (
    "<h1>{}</h1><p>{}<p>{}</p><h2>{}</h2><p>{}<ul><li>{}<li>{}</ul><p>{}</p>".format(
        *BLOCKS
    )
)
SECTIONS = ARTICLE.replace("</h1>", "</header><section>").replace(
    "<h2>", "</section><section><h2>"
)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
    + "</ul>"
)
COOKIE_NOTICE = "<p>We use cookies to improve your visit. Read our privacy policy.</p>"
COMMENT = f"<p>{generate_text(4, 90)}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{ARTICLE}
        <footer>By someone</footer></article><section id="comments"><article>{COMMENT}</article>
        </section></main><aside>{COMMENT}</aside><footer>© Site</footer>""",
    "named": f"""<div id="topBar">{MENU}</div><div class="cookie-box">{COOKIE_NOTICE}</div>
        <div class="page has-sidebar"><div class="post-body">{ARTICLE}</div><div class="sidebar">
        <div class="content">{COMMENT}</div></div></div><div class="comment">{COMMENT}</div>""",
    "unmarked": f"""<div class="x1">{MENU}</div><div class="x2">{COOKIE_NOTICE}</div><div class="x3">
        <div class="x4">{ARTICLE}</div><div class="x5"><div><b>Reader</b>{COMMENT}</div>
        <div><b>Reader</b>{COMMENT}</div></div></div><div>© Site. All rights reserved.</div>""",
    "long unmarked comments": f"<div>{MENU}</div><div>{ARTICLE}</div><div>{COMMENT * 6}</div>",
    "announced comments": f"<div>{ARTICLE}</div><div><h3>31 comments</h3>{COMMENT * 31}</div>",
    "comments within": f"<article>{ARTICLE}<h2>Comments (2)</h2>{COMMENT * 2}</article>",
    "comments as articles": f"<article>{ARTICLE}</article><article>{COMMENT * 2}</article>",
    "named site header": f"""<div class="main-header"><h1>Site</h1>{MENU}</div>
        <div id="main">{ARTICLE}</div>""",
    "run-together names": f"""<div class="mainmenu">{COOKIE_NOTICE}</div>
        <div class="main with-sidebar">{ARTICLE}</div><ol id="commentlist">{COMMENT * 40}</ol>""",
    "wrapped paragraphs": "<div>{}</div><div>{}</div>".format(
        MENU, "".join(f"<div><p>{block}</p></div>" for block in BLOCKS)
    ),
    "line breaks": f"<table><tr><td>{'<br><br>'.join(BLOCKS)}<td>{MENU}{generate_text(5, 16)}</table>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td colspan=2>© Site</table>",
    "inside a form": f"<form><div>{MENU}</div><div>{ARTICLE}</div><button>Send</button></form>",
    "advert within": "<article>{}</article>".format(
        ARTICLE.replace(
            "<h2>", f'<div class="ad">{COMMENT}</div><form>Sign up now.</form><h2>'
        )
    ),
    "split": f"<nav>{MENU}</nav><article><header>{SECTIONS}</section></article>",
}


@pytest.fixture(scope="module", params=["prior", "fitted"])
def classifier(request, spark, data_root) -> BlockClassifier:
    if request.param == "prior":
        return BlockClassifier()
    return fit_block_classifier(read_corpus_table(spark, data_root / "sf0.01", "pages"))


@pytest.mark.parametrize("seed", range(60))
def test_min_cut_matches_brute_force(seed):
    rng, n = random.Random(seed), seed % 9
    node_scores = [rng.randint(-6, 6) for _ in range(n)]
    pairs = itertools.combinations(range(n), 2)
    edges = [(*pair, rng.randint(0, 4)) for pair in pairs if rng.random() < 0.4]

    def compute_cost(labels) -> tuple[int, int]:
        cut_weight = sum(weight for u, v, weight in edges if labels[u] != labels[v])
        return cut_weight - sum(itertools.compress(node_scores, labels)), sum(labels)

    best_labels = min(itertools.product([False, True], repeat=n), key=compute_cost)
    assert tuple(solve_min_cut(node_scores, edges)) == best_labels


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(classifier, layout):
    page = (
        f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}</body></html>"
    )
    assert classifier.main_text(page).split("\n\n") == BLOCKS


@pytest.mark.parametrize("tag", ["h2", "div"])
@pytest.mark.parametrize(
    "layout", ["unmarked", "long unmarked comments", "comments as articles"]
)
def test_detects_non_h1_headline_from_page_title(classifier, layout, tag):
    body = LAYOUTS[layout].replace("h1>", f"{tag}>")
    page = f"<svg><title>Icon</title></svg><title>A Title &ndash; Site</title>{body}"
    assert classifier.main_text(page).split("\n\n") == BLOCKS


def test_excludes_logo_when_title_is_only_site_name(classifier):
    page = f"<title>The Site</title><div><div>The Site</div>{MENU}</div><div>{ARTICLE}</div>"
    assert classifier.main_text(page).split("\n\n") == BLOCKS


def test_classifies_ambiguous_block_by_neighbours():
    ambiguous = (
        '<p>For more of it see <a href="/x">the long report on this matter</a></p>'
    )
    among_text = (
        f"<div><p>{generate_text(1)}</p>{ambiguous}<p>{generate_text(2)}</p></div>"
    )
    among_links = (
        f"<div><p>{generate_text(1)}</p><ul>{MENU}{ambiguous}{MENU}</ul></div>"
    )
    assert BlockClassifier().main_text(ambiguous) == ""
    assert "long report" in BlockClassifier().main_text(among_text)
    assert "long report" not in BlockClassifier().main_text(among_links)


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p> a\n\t<b>b</b>c<br>d </p>", ["a bc d"]),
        ("a<br> <br>b", ["a", "b"]),
        (
            "&lt;p&gt; &amp;amp; &eacute;&#233;&#xE9;&nbsp;1 < 2",
            ["<p> &amp; ééé 1 < 2"],
        ),
        ('<script>"</p>"</SCRIPT >a<style>p{}</style><!-- <p>x -->b<!-- open', ["ab"]),
        ("<p title=\"a>b\" x='>'>a</div></p><![bad[ x ]]>b<script>c", ["a", "b"]),
        (
            'a<span hidden>x</span><i style="display: none">x</i><svg/>b<select><option>x',
            ["ab"],
        ),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(7),
)
def test_blocks_contain_only_visible_text(source, blocks):
    assert [block.text for block in parse_page(source).blocks] == blocks


def test_malformed_html_does_not_raise():
    rng = random.Random(6)
    fragments = re.findall(r"<[^>]*>|[^<]{1,20}", "".join(LAYOUTS.values()))
    fragments += [*"<>\"'=&", "<!--", "<a b='"]
    for _ in range(300):
        BlockClassifier().main_text("".join(rng.choices(fragments, k=80)))


def test_handles_edge_case_and_very_long_pages(spark):
    long_page = "<article>" + "<p>Some words here.</p>" * 20_000 + "</article>"
    nested_page = "<div>" * 20_000 + generate_text(1)
    sources = [
        None,
        "",
        f"<nav>{MENU}</nav>",
        "<a " * 20_000,
        long_page,
        nested_page,
        nested_page,
    ]
    null_id_df = make_df(
        spark, "page_id long, html string", [(None, s) for s in sources]
    )
    pages_df = with_conflicting_columns(null_id_df, "TEXT")
    extracted_df = extract_main_text(pages_df, fit_block_classifier(pages_df))
    paragraphs = "\n\n".join(["Some words here."] * 20_000)
    assert values(extracted_df, "text") == [
        *[""] * 4,
        paragraphs,
        generate_text(1),
        generate_text(1),
    ]
    assert extract_main_text(
        pages_df.limit(0), fit_block_classifier(pages_df.limit(0))
    ).isEmpty()


def test_max_blocks_caps_training_weight_of_large_page(spark):
    def fit_weights(num_paragraphs: int) -> tuple[float, ...]:
        sources = [
            LAYOUTS["semantic"],
            "<article>" + "<p>Some words here.</p>" * num_paragraphs,
        ]
        pages_df = make_df(spark, "page_id long, html string", enumerate(sources))
        return fit_block_classifier(pages_df, max_blocks=50).weights

    assert (
        fit_weights(5000) == pytest.approx(fit_weights(50)) != BlockClassifier().weights
    )


def test_extracts_exact_article_text_from_sample_pages(spark, data_root):
    export = str(data_root / "sf0.1")
    html_by_id = dict(
        values(read_corpus_table(spark, export, "pages"), "page_id", "html")
    )
    for row in page_texts(spark, export).collect():
        article = re.search(
            "<article>(.*)</article>", html_by_id.pop(row.page_id), re.S
        )[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected = "\n\n".join(filter(None, blocks))
        assert (row.text, row.n_chars) == (expected, len(expected))
    assert not html_by_id
