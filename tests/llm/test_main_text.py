"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import random
import re
from itertools import product

import pytest

from gridlume.llm import queries
from gridlume.llm.main_text import (
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from gridlume.llm.min_cut import min_cut_source_side
from gridlume.sources.tables import scan_table
from tests.llm.corpora import (
    sorted_rows,
    random_sentence,
    read_stored_rows,
    with_clashing_columns,
)
from tests.llm.sites import MARKUP_STYLES, SiteGenerator
from tests.rows import to_sorted_tuples

FIRST, SECOND, OTHER = (random_sentence(random.Random(seed), 40) for seed in range(3))
ARTICLE = f"<h1>Headline</h1><p>{FIRST}</p><p>Yes.</p><h2>Part</h2><ul><li>one<li>two</ul><p>{SECOND}</p>"
ARTICLE_TEXT = "\n\n".join(["Headline", FIRST, "Yes.", "Part", "one", "two", SECOND])
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Section {number}</a></li>' for number in range(5)
    )
    + "</ul>"
)
COMMENTS = f"<div><b>A reader</b><p>{OTHER}</p></div>" * 4

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS}</header><main><article>{ARTICLE}<aside>{OTHER}</aside></article>
        <section id="comments"><article>{COMMENTS}</article></section></main><footer>{OTHER}</footer>""",
    "classes": f"""<div class="cookieNotice">{OTHER}</div><div class="post-content">{ARTICLE}
        <div class="ad-slot">{OTHER}</div><form><p>{OTHER}</p><button>Send</button></form></div>
        <div id="sidebar"><p>{OTHER}</p></div>""",
    "no hints": f"<div><div>{LINKS}</div><div>{ARTICLE}</div><div><div>All rights reserved.</div>{LINKS}</div></div>",
    "unmarked comments": f"<div><p>We use cookies.</p></div><div>{ARTICLE}</div><div><h3>Views</h3>{COMMENTS}</div>",
    "teasers": f"<main><article>{ARTICLE}</article><div><article><h2>Next</h2><p>{OTHER}</p></article></div></main>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>Contact us</table>",
    "misleading names": f"""<body class="nav-open"><form><div class="with-sidebar"><nav>{LINKS}</nav>
        <article class="has-comments">{ARTICLE}""",
    "hidden": f"""<article>{ARTICLE}<p hidden>{OTHER}</p><div style="display: none"><p>{OTHER}</div>
        <svg>x</svg></article>""",
    "inline adverts": f"""<cookie-banner>{OTHER}</cookie-banner><article>{ARTICLE}<ins class="adsbygoogle">{OTHER}</ins>
        <span class="share"><span>Tell</span> {OTHER}</span><ad-slot>{OTHER}</ad-slot></article>""",
    "labelled adverts": f"""<article>{ARTICLE}<div aria-label="Advertisement"><p>{OTHER}</p></div>
        <div data-ad-slot="7"><p>{OTHER}</p></div><div><p>Anzeige</p><p>{OTHER}</p></div></article>""",
    "topics as classes": f'<div class="post tag-cookies category-ads">{ARTICLE}</div><div>{COMMENTS}</div>',
    "announced comments": f"<div>{ARTICLE}<h2>2 comments</h2><p>{OTHER}</p><h3>A reader</h3><p>{OTHER}</p></div>",
    "nested comments": f"<article>{ARTICLE}<section>{f'<article><p>{OTHER}</p></article>' * 4}</section></article>",
    "listed comments": f"<div>{ARTICLE}</div><ul>{f'<li><p>{OTHER}</p></li>' * 9}</ul>",
    "anonymous comments": f"<div>{ARTICLE}</div><div>{f'<div><p>{OTHER}</p></div>' * 9}</div>",
}

# Articles whose markup is easy to misclassify, with their expected text blocks.
MISLEADING_MARKUP_CASES = {
    "ids that spell out headings": (
        f"""<article><h1>Headline</h1><p>{FIRST}</p><h2 id="social-effects">Social effects</h2><p>{SECOND}</p>
        <section id="related-work"><h2>Related work</h2><p>{OTHER}</p></section></article>""",
        [FIRST, "Social effects", SECOND, "Related work", OTHER],
    ),
    "headers of sections": (
        f"""<article><h1>Headline</h1><p>{FIRST}</p><h2 class="part-header">One</h2><p>{SECOND}</p>
        <section><header><h2>Two</h2></header><p>{OTHER}</p></section></article>""",
        [FIRST, "One", SECOND, "Two", OTHER],
    ),
    "a box around each paragraph": (
        f'<article><h1>Headline</h1><div><p>{FIRST}</p></div><div><p><a href="/">See</a> this, too.</p></div>',
        [FIRST, "See this, too."],
    ),
    "a body in two parts": (
        f"""<div><h1>Headline</h1><div class="a"><p>{FIRST}<p>{SECOND}</div><aside>{OTHER}</aside>
        <div class="b"><p>{OTHER}<p>The end.</div></div>""",
        [FIRST, SECOND, OTHER, "The end."],
    ),
    "a body that opens with an empty advert": (
        f"<div><h1>Headline</h1><div><p>Advertisement<p>{FIRST}<p>{SECOND}<p>{OTHER}</div></div>",
        [FIRST, SECOND, OTHER],
    ),
    "a short second section": (
        f"<section><h1>Headline</h1><p>{FIRST}</section><section><h2>Next</h2><p>{SECOND}</section>",
        [FIRST, "Next", SECOND],
    ),
    "one word beside a sidebar": (
        f"<div>{OTHER}</div><div><h1>Headline</h1><p>word</p></div><div><h3>About</h3><p>{FIRST}<p>{SECOND}</div>",
        ["word"],
    ),
    "one marked word above a footer": (
        f"<article><h1>Headline</h1><p>word</article><div><p>{OTHER}</div>",
        ["word"],
    ),
}


@pytest.fixture(scope="module")
def fitted(spark, sample_dir):
    return fit_block_classifier(scan_table(spark, sample_dir, "pages"))


def test_min_cut_finds_minimum_cost_labelling():
    rng = random.Random(0)
    for _ in range(200):
        terminal_weights = [rng.randint(-9, 9) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 6)) for _ in range(9)]

        def compute_cost(labels) -> int:
            unary_cost = sum(
                max(-weight if label else weight, 0)
                for weight, label in zip(terminal_weights, labels)
            )
            return unary_cost + sum(
                capacity for u, v, capacity in edges if labels[u] != labels[v]
            )

        assert compute_cost(min_cut_source_side(terminal_weights, edges)) == min(
            map(compute_cost, product([False, True], repeat=7))
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(fitted, layout):
    assert fitted != BlockClassifier()
    assert [
        extract_page_text(LAYOUTS[layout], classifier)
        for classifier in (fitted, BlockClassifier())
    ] == [ARTICLE_TEXT] * 2


@pytest.mark.parametrize("disguise", MISLEADING_MARKUP_CASES)
def test_extracts_exact_article_despite_misleading_markup(fitted, disguise):
    markup, blocks = MISLEADING_MARKUP_CASES[disguise]
    assert extract_page_text(f"<nav>{LINKS}</nav>{markup}", fitted).split("\n\n") == [
        "Headline",
        *blocks,
    ]


def test_site_name_and_tagline_do_not_replace_the_article(fitted):
    markup = f"<div><h1>Site</h1><p>All the news.</div><nav>{LINKS}</nav><div><h2>Headline</h2><p>{FIRST}<p>{SECOND}"
    assert extract_page_text(markup, fitted).endswith(
        "\n\n".join(["Headline", FIRST, SECOND])
    )


@pytest.mark.parametrize("style", MARKUP_STYLES)
def test_precision_and_recall_on_unseen_random_templates(fitted, style):
    correct_chars = actual_chars = expected_chars = 0
    for seed in range(200):
        markup, expected = SiteGenerator(style, seed).page()
        actual = extract_page_text(markup, fitted).split("\n\n")
        correct_chars += sum(len(block) for block in actual if block in expected)
        actual_chars = actual_chars + sum(map(len, actual))
        expected_chars = expected_chars + sum(map(len, expected))
    assert (
        correct_chars >= 0.98 * actual_chars and correct_chars >= 0.995 * expected_chars
    )


def test_strips_all_markup_from_random_malformed_html():
    rng = random.Random(0)
    tags = (
        "a article div form h1 h2 header li main nav p section table td title".split()
    )
    parts = [
        *(f"<{tag}>" for tag in tags),
        *(f"</{tag}>" for tag in tags),
        '<a href="/">',
        '<div class="ad">',
    ]
    parts += [
        '<span class="menu">',
        "<span hidden>",
        "</span>",
        '<h2 id="">',
        "Comments",
    ]
    for _ in range(3000):
        assert "<" not in extract_page_text(
            "".join(rng.choices([*parts, *["Word", FIRST] * 5], k=rng.randrange(40)))
        )


def test_smoothing_classifies_ambiguous_block_by_its_neighbours():
    page = (
        f'<div><p>{FIRST}</p><p><a href="/x">a cited study</a></p><p>{SECOND}</p></div>'
    )
    assert "a cited study" in extract_page_text(page)
    assert "a cited study" not in extract_page_text(page, BlockClassifier(smoothness=0))


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("<p> a &amp;\n\t b&#233; &lt;p&gt; <i>c</i>d<br>e </p>", "a & bé <p> cd e"),
        (
            '<p title="a > b">1 < 2<script>if (a < b) x = "</p>"</script><!-- <p>no --></b></div> 3',
            "1 < 2 3",
        ),
        ("<P>one<P>two<hr>three<style>p { margin: 0", "one\n\ntwo\n\nthree"),
        ('<p>shown<span hidden> not</span> and <a href="cut', "shown and"),
        (
            "<p>a<span hidden><span>b</span>c</span><svg><svg></svg><text>d</text></svg>e<b hidden>f<p>g",
            "ae\n\ng",
        ),
        ('<p>a<script src=/lib/>b</script>c<script src="d"/>e', "ace"),
    ],
)
def test_handles_html_entities_whitespace_and_malformed_markup(body, expected):
    assert extract_page_text(f"<article>{body}") == expected


def test_extracts_exact_articles_from_sample_data(spark, sample_dir):
    expected = []
    for page_id, markup in read_stored_rows(sample_dir, "pages", "page_id", "html"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page_id, text, len(text)))
    assert to_sorted_tuples(
        queries.html_extraction(spark, sample_dir), "page_id", "text", "n_chars"
    ) == sorted(expected)


def test_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + FIRST
    long_html = "<article>" + f"<p>{FIRST}" * 20_000
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, LINKS, ""),
        (None, FIRST, FIRST),
        (4, nested_html, FIRST),
        (4, nested_html, FIRST),
    ]
    cases += [(5, long_html, "\n\n".join([FIRST] * 20_000))]
    pages = with_clashing_columns(
        spark.createDataFrame(cases, "page_id long, html string, text string")
    )
    extracted = extract_main_text(
        pages.withColumn("text", pages.key), fit_block_classifier(pages)
    )
    assert sorted_rows(extracted.select("page_id", "text")) == sorted_rows(
        (case[0], case[2]) for case in cases
    )


def test_empty_input(spark):
    pages = spark.createDataFrame([], "html string")
    assert (fit_block_classifier(pages), extract_main_text(pages).count()) == (
        BlockClassifier(),
        0,
    )
