"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from claimtide.llm.crf import ChainCrf, ChainItem, fit_chain_crf
from claimtide.llm.html_blocks import extract_text_blocks
from claimtide.llm.main_text import fit_main_text_model
from claimtide.llm.page_layouts import generate_synthetic_pages
from tests.llm.support import make_documents, with_conflicting_columns

FIRST_PARAGRAPH = "The harbour reopened on Monday, after a week in which no ferry could leave the island."
SECOND_PARAGRAPH = (
    "Traders expect prices to settle once the first two cargo ships have been unloaded."
)
COMMENT_TEXT = "I have taken that ferry for twenty years and never saw anything like it, believe me."
ARTICLE_TEXT = f"Harbour opens {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
MENU_HTML = '<a href="/">Home</a> <a href="/news">News</a>'

HANDWRITTEN_PAGES = [
    f"""<header><h1>Island Post</h1><nav>{MENU_HTML}</nav></header><main><article>
    <h1>Harbour opens</h1><p>{FIRST_PARAGRAPH}<div class="ad-slot"><p>{COMMENT_TEXT}</p></div><p>{SECOND_PARAGRAPH}
    <section id="comments"><article><p>{COMMENT_TEXT}</p></article></section></article></main>
    <aside><p>{COMMENT_TEXT}</aside><footer>&copy; Island Post</footer>""",
    f"""<div id="topNav">{MENU_HTML}</div><div class="cookieBanner">We use cookies. {COMMENT_TEXT}</div>
    <div class="post"><h2>Harbour opens</h2><div class="entry-content"><p>{FIRST_PARAGRAPH}</p>
    <p>{SECOND_PARAGRAPH}</p></div></div><div class="comments"><div class="comment"><p>{COMMENT_TEXT * 4}</p></div>
    </div><form><p>{COMMENT_TEXT}</p><input><button>Send</button></form>""",
    f"""<table><tr><td class="menu">{MENU_HTML}<td><h1>Harbour opens</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}
    <td class="sidebar">{COMMENT_TEXT}</table><div class="foot">Copyright Island Post</div>""",
    f"""<div>{MENU_HTML}</div><div><h1>Harbour opens</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</div>
    <div>&copy; Island Post. All rights reserved.</div>""",
    f"<h1>Harbour opens</h1><p>{FIRST_PARAGRAPH}</p><p hidden>{COMMENT_TEXT}</p><p>{SECOND_PARAGRAPH}</p>",
    f"""<nav>{MENU_HTML}</nav><article><header><h1>Harbour opens</h1></header>
    <section><p>{FIRST_PARAGRAPH}</p><p class="advert">{COMMENT_TEXT}</p></section><section><p>{SECOND_PARAGRAPH}</p></section>
    <aside>{COMMENT_TEXT}</aside><footer>Filed under ferries</footer></article>
    <section><h2>2 comments</h2><div><b>Ann</b><p>{COMMENT_TEXT}</p></div></section>""",
    ARTICLE_TEXT,
]


@pytest.fixture(scope="module")
def pages(spark, sample_data):
    return spark.read.parquet(f"{sample_data}/pages.parquet")


@pytest.fixture(scope="module")
def model(pages):
    return fit_main_text_model(
        generate_synthetic_pages(with_conflicting_columns(pages))
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&nbsp;\n x</p>", ["a&b <i> é x"]),
        (
            "<p>un<b>broken</b><br>one<p>two</p></p></div>tail",
            ["unbroken one", "two", "tail"],
        ),
        ('<title>t</title><script>"</p>"</script><style>p{}</style><!-- c -->x', ["x"]),
        ("<div>before<ul><li>one<li>two</ul>after", ["before", "one", "two", "after"]),
        ("<svg><title>icon</title><text>y</text></svg><![odd]>x<p hidden>y", ["x"]),
    ],
)
def test_extracts_text_blocks(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(6)
    for _ in range(30):
        weights, transitions = rng.normal(size=6), rng.normal(size=(2, 2, 2))
        chain = [
            ChainItem([str(i)], link) for i, link in enumerate(rng.integers(2, size=6))
        ]
        scores = {
            labels: weights @ labels
            + sum(
                transitions[chain[i].link, labels[i - 1], labels[i]]
                for i in range(1, 6)
            )
            for labels in product((0, 1), repeat=6)
        }
        crf = ChainCrf(dict(zip("012345", weights.tolist())), transitions.tolist())
        assert tuple(crf.viterbi(chain)) == max(scores, key=scores.get)


def test_crf_learns_labels_determined_by_transitions():
    def make_example(rng):
        chain, labels = [], [rng.random() < 0.5]
        for link in rng.choices((0, 1), k=rng.randrange(8)):
            chain.append(ChainItem([], link))
            labels.append(labels[-1] != bool(link))
        return [ChainItem([str(labels[0])], 0), *chain], labels

    rng = random.Random(7)
    crf = fit_chain_crf(*zip(*(make_example(rng) for _ in range(100))), link_kinds=2)
    assert all(
        crf.viterbi(chain) == labels
        for chain, labels in (make_example(rng) for _ in range(50))
    )


def test_extracts_article_text_from_sample_pages(pages, model):
    for page, text in pages.select("html", model.extract("html")).collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        assert text == " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())


@pytest.mark.parametrize("page", HANDWRITTEN_PAGES, ids=range(len(HANDWRITTEN_PAGES)))
def test_extracts_article_text_from_handwritten_pages(model, page):
    assert model.main_text(page) == ARTICLE_TEXT


def test_exact_match_rate_on_holdout_layouts(pages, model):
    def get_labelled_text(page):
        return " ".join(
            block.text
            for block in extract_text_blocks(page)
            if block.element.is_labelled_main
        )

    holdout_pages = generate_synthetic_pages(pages, count=500, seed=1).collect()
    assert (
        np.mean(
            [
                model.main_text(page) == get_labelled_text(page)
                for (page,) in holdout_pages
            ]
        )
        > 0.8
    )


def test_handles_edge_case_pages(spark, model):
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav><footer>&copy; Island Post</footer>": "",
        f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}": " ".join(
            [FIRST_PARAGRAPH] * 20_000
        ),
        f"{'<div>' * 50_000}<article><p>{FIRST_PARAGRAPH}{'</section>' * 50_000}": FIRST_PARAGRAPH,
    }
    edge_case_df = make_documents(spark, enumerate([*expected, *expected]))
    actual = edge_case_df.select("text", model.extract("text")).collect()
    assert len(actual) == 2 * len(expected)
    assert all(text == expected[page] for page, text in actual)
