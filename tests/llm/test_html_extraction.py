"""Tests for main-text extraction on hand-written HTML pages."""

import html
import re
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from factorlake.llm import html_extraction, queries
from factorlake.llm.html_extraction import (
    Extractor,
    best_stretch,
    extract_main_text,
    fit_extractor,
)
from factorlake.llm.html_tokens import tokenize_page
from tests.builders import column, rows, table
from tests.llm.corpora import generate_text, sample_rows, with_conflicting_columns

FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
NOISE = generate_text(3, 120)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"<h1>The title</h1>{BODY}"
EXPECTED_TEXT = f"The title\n\n{FIRST}\n\n{SECOND}\n\nEnd."
MENU = "<ul>" + "<li><a href='/x'>Some page</a>" * 6 + "</ul>"

LAYOUTS = {
    "declared": f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{ARTICLE}</article><footer>{NOISE}</footer>",
    "long_comments": f"<article>{ARTICLE}<section id=comments><article><p>{NOISE}</p></article></section></article>",
    "unnamed_comments": f"<main><article>{ARTICLE}</article><article><p>{NOISE}</p></article></main>",
    "named_divs": f"<div class='cookie-bar'><p>{NOISE}</div><div class=post>{ARTICLE}</div><div id=sideBar>{NOISE}",
    "unnamed_divs": f"<div>{MENU}</div><div>{ARTICLE}</div><div><p>{generate_text(4, 25)}</p></div><div>Imprint</div>",
    "flat": f"<body>{MENU}<div>Buy now</div>{ARTICLE}<div><a href=/a>About</a> us</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td><p>{generate_text(5, 9)}</table>",
    "wrapped_in_a_form": f"<form><div class='page sidebar-left'>{MENU}<article>{ARTICLE}</article></div></form>",
    "misnamed_wrapper": f"<div class=sidebar-left><article>{ARTICLE}</article></div><div id=comments>{NOISE}</div>",
    "titled_comments": f"<article>{ARTICLE}<section class=comments><h1>Comments</h1><p>{NOISE}</section></article>",
    "interrupted": f"<main><h1>The title</h1><p>{FIRST}<aside>{NOISE}</aside><div class=ad>Buy</div><p>{SECOND}"
    "<form><label>Mail</label><button>Send</button></form><p>End.</main>",
    "own_header": f"<article><header><h1>The title</h1></header><div><p>{FIRST}</div><p>{SECOND}<p>End.",
    "line_breaks": f"<div>{MENU}</div><div><h1>The title</h1>{FIRST}<br><br>{SECOND}<br> <br/><p>End.</div>",
    "hidden": f"<title>x</title><script>'<p>{NOISE}</p>'</script><!-- <p>{NOISE} --><p hidden>{NOISE}</p>{ARTICLE}",
    "headed_comments": f"<div>{ARTICLE}</div><div><h3>2 Comments</h3><div><b>Jo</b> wrote:<p>{NOISE}</p></div></div>",
    "headed_comments_inside": f"<article>{ARTICLE}<section><h2>Comments (1)</h2><p>{NOISE}</p></section></article>",
    "nested_comments": f"<article>{ARTICLE}<section><article><p>{NOISE}</p></article></section></article>",
    "article_in_an_article": f"<article><article>{ARTICLE}</article></article>",
    "several_titles": f"<div><h1>Site</h1>{MENU}</div><div>{ARTICLE}</div><div><h1>About</h1><p>{generate_text(4, 45)}</div>",
    "wordy_masthead": f"<div class=header><h1>Site</h1><p>{NOISE}</p></div><article>{ARTICLE}</article>",
    "for_screen_readers": f"<article>{ARTICLE}<div aria-hidden=true>x</div><div aria-label=Advertisement>{NOISE}</div>",
    "invisible": f"<article>{ARTICLE}<div style='visibility: hidden'><p>{NOISE}</p></div></article>",
    "unclosed_menu": f"<nav>{MENU}<article>{ARTICLE}</article><footer>{NOISE}</footer>",
    "slash_in_a_value": f"<script src=a/b/>'<p>{NOISE}</p>'</script>{ARTICLE}",
    "misnamed_beside_comments": f"<div class='post comments-open'>{ARTICLE}</div><div id=comments><p>{NOISE}</p></div>",
    "header_of_a_post": f"<div class=post><header><h1>The title</h1></header><p>{FIRST}<p>{SECOND}<p>End.</div>",
    "body_in_a_widget": f"<article><h1>The title</h1><div class=builder-widget-container>{BODY}</div></article>",
    "post_in_a_widget": f"<div>{MENU}</div><div class='widget Blog'><h3>The title</h3>{BODY}</div>",
    "page_in_a_form": f"<form><div>{MENU}</div><div><h2>The title</h2>{BODY}</div></form>",
    "named_sections": f"<article><h1>The title</h1><section id=related-work><p>{FIRST}</section>"
    f"<section id=discussion><p>{SECOND}</section><p>End.</article>",
    "entries": f"<main><h1>The title</h1><article><p>{FIRST}</article><article><p>{SECOND}<p>End.</article></main>",
    "neutral_links": f"<article><h1>The title</h1><div class=bar><a href=a>Post</a> <a href=b>Mail</a></div><p>{FIRST}"
    f"<div class=more>{MENU}</div><p>{SECOND}<p>End.</p>{MENU}</article>",
}


@pytest.fixture(scope="module")
def fitted(spark, sample):
    return fit_extractor(queries.read_corpus_table(spark, sample, "pages"))


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_stretch_finds_maximum_subarray(scores):
    max_sum = max(
        (sum(scores[a:b]) for a, b in combinations(range(len(scores) + 1), 2)),
        default=0,
    )
    assert sum(scores[best_stretch(scores)]) == max(max_sum, 0)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_each_layout(fitted, layout):
    assert (
        fitted.main_text(LAYOUTS[layout])
        == Extractor().main_text(LAYOUTS[layout])
        == EXPECTED_TEXT
    )


def test_handles_pages_without_h1_or_main_content(fitted):
    page_without_h1 = f"<div>{MENU}</div><div>{ARTICLE.replace('h1', 'h2')}</div><div><p>{generate_text(4, 12)}</p></div>"
    assert (fitted.main_text(page_without_h1), fitted.main_text(MENU)) == (
        EXPECTED_TEXT,
        "",
    )


def test_preserves_content_containing_boilerplate_keywords(fitted):
    page = f"<article>{ARTICLE}<h2 id=side-effects>Side effects</h2><pre><span class=comment># note</span></pre>"
    page += "<h2>Comments</h2><p>They start with a hash.</p></article>"
    assert (
        fitted.main_text(page)
        == f"{EXPECTED_TEXT}\n\nSide effects\n\n# note\n\nComments\n\nThey start with a hash."
    )


def test_preserves_inline_span_with_boilerplate_like_class(fitted):
    page = f"<article>{ARTICLE}<p>Closed at <span class=share-price>412 pence</span> on Monday</article>"
    assert fitted.main_text(page) == f"{EXPECTED_TEXT}\n\nClosed at 412 pence on Monday"


def word_precision_and_recall(extractor, pages):
    extracted, expected = (
        [Counter(text.split()) for text in texts]
        for texts in (map(extractor.main_text, pages), [EXPECTED_TEXT])
    )
    true_positives = sum(
        (word_counts & expected[0]).total() for word_counts in extracted
    )
    return (
        true_positives / sum(word_counts.total() for word_counts in extracted),
        true_positives / len(pages) / expected[0].total(),
    )


def strip_semantic_markup(page):
    """Replace ``article`` and ``main`` tags with ``div``, and remove ``class`` and ``id`` attributes."""
    return re.sub(
        r" (class|id)=('[^']*'|[^ >]*)",
        "",
        re.sub(r"(</?)(article|main)", r"\1div", page),
    )


def test_precision_and_recall_without_semantic_markup(fitted):
    # Keep the boilerplate short: without a class or id, a block longer than the article is indistinguishable from one.
    pages = [
        strip_semantic_markup(page.replace(NOISE, generate_text(3, 25)))
        for page in LAYOUTS.values()
    ]
    assert min(word_precision_and_recall(fitted, pages)) >= 0.9


def test_extraction_requires_both_weights_and_maximum_subarray_scan(
    fitted, monkeypatch
):
    assert (
        sum(Extractor({}).main_text(page) == EXPECTED_TEXT for page in LAYOUTS.values())
        == 0
    )
    assert (
        sum(
            map(
                fitted.score,
                tokenize_page(f"<article>{ARTICLE}{MENU}</article>")[-26:-1],
            )
        )
        < 0
    )
    monkeypatch.setattr(html_extraction, "best_stretch", lambda scores: slice(None))
    assert any(fitted.main_text(page) != EXPECTED_TEXT for page in LAYOUTS.values())


def test_words_score_positive_and_tags_negative(fitted):
    for token in tokenize_page(" ".join(LAYOUTS.values())) + tokenize_page(
        LAYOUTS["flat"]
    ):
        assert (
            fitted.score(token) < 0
            if token.text is None
            else (fitted.score(token) > 0) == (token.words > 0)
        )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = """<ARTICLE><P title="a > b">  R&amp;D &lt;b&gt; caf&eacute; &#233;&#xE9; &amp;amp;\n\t1 < 2 </P><p> </p>
        <p>un<b>break</b>able <a href=x>link</a><br>next<ul><li>one<li>two</ul></ARTICLE>"""
    assert (
        Extractor().main_text(page)
        == "R&D <b> café éé &amp; 1 < 2\n\nunbreakable link next\n\none\n\ntwo"
    )


def test_learns_weights_from_labelled_pages():
    def make_labelled_page(seed):
        lines = [generate_text(seed + n, 4) for n in range(5)]
        return "".join(
            f"<div>{line}</div>" for line in lines
        ) + f"<p>{generate_text(-seed, 9)}</p>", "\n\n".join(lines)

    trained_extractor = fit_extractor(
        table(
            "html string, truth string",
            [make_labelled_page(10 * n) for n in range(1, 200)],
        ),
        "truth",
    )
    held_out_page, expected = make_labelled_page(5000)
    assert (
        trained_extractor.main_text(held_out_page)
        == expected
        != Extractor().main_text(held_out_page)
    )


def test_handles_empty_malformed_and_large_pages():
    long_text = generate_text(6, 300_000)
    pages = [
        None,
        "",
        "<",
        "<p",
        "<!--",
        "<script>x",
        f"<nav>{NOISE}</nav>",
        "plain",
        "plain",
        f"<p>{long_text}",
    ]
    pages += [
        "<div>" * 30_000 + "<p>deep" + "</b>" * 30_000,
        "<p>&#" + "9" * 5000 + ";",
        '<a x="' * 30_000,
    ]
    df = with_conflicting_columns(
        table("page_id long, html string", enumerate(pages)), "text", "key", "label"
    )
    texts = column(extract_main_text(df, fit_extractor(df)), "text", "page_id")
    assert texts == [
        "",
        "",
        "<",
        "",
        "",
        "",
        "",
        "plain",
        "plain",
        long_text,
        "deep",
        "�",
        "",
    ]
    assert rows(extract_main_text(df.limit(0), fit_extractor(df.limit(0)))) == []


def test_extracts_article_text_from_sample_pages(spark, sample):
    def extract_article_text(page):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    pages = sample_rows(sample, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert rows(queries.page_texts(spark, sample)) == sorted(expected)
