"""Tests for main-text extraction from HTML. The sites and pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from spotcast.llm import queries
from spotcast.llm.html_blocks import parse_blocks
from spotcast.llm.html_extraction import extract_main_text
from spotcast.llm.suffix_array import suffix_intervals
from spotcast.llm.tables import SCHEMAS
from spotcast.sources.tables import create_local_dataframe
from tests.llm.support import LONG_TEXT, generate_text, sample_rows
from tests.support import collect_rows

LEGAL = generate_text(-1, 90)
OFFER = generate_text(-2, 14)
QUOTE = generate_text(-3, 60)
SEMANTIC_HTML = """<!DOCTYPE html><title>Tab</title><style>p {}</style><script>x = "</p>no"</script>
<body class="has-sidebar"><header><h1>Site</h1></header>
<nav><ul><li><a href=/>Home<li>News</ul></nav>
<div id="cookieNotice">We use cookies</div><form><label>Search</label><input></form>
<main><article class="post tag-social"><header><h1>Fish &amp; chips</h1><p>By a cook</header>
<p><b>Salt,<br>then&nbsp;vine<i>gar</i> &#x2014;   1 &lt; 2
<p>Second <!-- no --><button>Like</button>one
<div class="ad-slot">Buy now</div><ul><li>Cod<li><a href=/h>Haddock</a></ul><p hidden>Secret</p>
<h2 id="comments-on-batter">Batter</h2><figure><figcaption>Supper</figcaption></figure>
<section class="comments"><article><p>First! And a much longer remark than the recipe itself is,
going on and on and on and on.</p></article></section></article><aside>Also read</aside></main>
<div>Printed today<footer>&copy; Site"""
HTML_FRAGMENTS = [
    *re.findall("<[^>]*>|[^<]+", SEMANTIC_HTML),
    "<",
    "<![x",
    "&#",
    "<td>",
]


def make_unstructured_page(seed: int, offer: str = "") -> str:
    """Build a page with no semantic markup and a legal notice longer than its article."""
    article = f"<div class=a><p>{generate_text(seed, 25)}<p>{generate_text(seed + 500, 25)}</div>"
    return f"<div class=b>{offer}</div>{article}<div class=c>{LEGAL}</div>"


def expected_article(seed: int) -> str:
    """Return the expected main text for ``make_unstructured_page``."""
    return f"{generate_text(seed, 25)}\n\n{generate_text(seed + 500, 25)}"


def make_page_with_shared_quote(seed: int) -> str:
    """Build an article that shares a quotation and an unlabelled offer block with other pages."""
    return f"<article><p>{generate_text(seed, 9)}<p>{QUOTE}<div class=x>{OFFER}</div></article>"


# Maps each test case to the (url, html, expected main text) of its pages.
CASES = {
    "a template goes, and so does an offer on just two pages of a large host": [
        (
            f"https://big.test/{n}",
            make_unstructured_page(n, OFFER if n in (10, 69) else ""),
            expected_article(n),
        )
        for n in range(10, 70)
    ],
    "other hosts and repeated rows teach nothing": [
        (url, make_unstructured_page(70), f"{expected_article(70)}\n\n{LEGAL}")
        for url in (*["http://lone.test/"] * 3, None, "no host")
    ],
    "a page that is all template is empty": [
        ("//BIG.test:80", f"<div class=c>{LEGAL}</div>", "")
    ],
    "a copied article stays": [
        (
            f"https://big.test/{n}",
            f"<!-- {n} -->{make_unstructured_page(71)}",
            expected_article(71),
        )
        for n in (1, 2)
    ],
    "the body of an article element keeps what others quote": [
        (
            f"http://quotes.test/{n}",
            make_page_with_shared_quote(n),
            f"{generate_text(n, 9)}\n\n{QUOTE}",
        )
        for n in (80, 81, 82)
    ],
    "a disclaimer in the body of every article goes": [
        (
            f"http://legal.test/{n}",
            f"<article><p>{generate_text(n, 25)}<p>{LEGAL}<p>{generate_text(n + 500, 25)}</article>",
            expected_article(n),
        )
        for n in range(100, 130)
    ],
    "an article that fills its host stays": [
        (f"http://mirror.test/{n}", f"<!-- {n} --><article><p>{QUOTE}</article>", QUOTE)
        for n in range(12)
    ],
    "markup rules out what does not repeat": [
        (
            "https://cook.test/",
            SEMANTIC_HTML,
            "Fish & chips\n\nSalt, then vinegar — 1 < 2\n\nSecond one\n\nCod\n\nHaddock\n\nBatter"
            "\n\nSupper",
        )
    ],
    "null, empty and long pages": [
        *[("http://odd.test/", page, "") for page in (None, "", "<p> </p>")],
        (
            "http://odd.test/",
            LONG_TEXT.replace("\n", "<p>"),
            LONG_TEXT.replace("\n", "\n\n"),
        ),
    ],
}


@pytest.fixture(scope="module")
def extracted(spark):
    """Map (url, html) to main text, with partition coalescing disabled so each host spans several tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(None, url, page) for case in CASES.values() for url, page, _ in case]
    pages = create_local_dataframe(session, rows, SCHEMAS["pages"])
    actual = collect_rows(
        extract_main_text(pages.withColumns({"repeats": lit(1), "text": lit(2)}))
    )
    assert len(actual) == len(rows)
    return {(url, page): text for _, url, page, _, text in actual}


@pytest.mark.parametrize("case", CASES)
def test_extracts_main_text(extracted, case):
    assert [extracted[page[:2]] for page in CASES[case]] == [
        page[2] for page in CASES[case]
    ]


def test_empty_input_returns_no_rows(spark):
    assert not extract_main_text(
        create_local_dataframe(spark, [], SCHEMAS["pages"])
    ).collect()


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=30), st.integers(1, 9))
def test_suffixes_are_sorted_and_grouped_by_prefix(tokens, depth):
    order, intervals = suffix_intervals(np.array(tokens), depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in range(len(tokens))]
    assert list(order) == sorted(range(len(tokens)), key=prefixes.__getitem__)
    assert list(intervals) == [
        sorted(set(prefixes)).index(prefixes[offset]) + 1 for offset in order
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_non_empty_normalized_blocks(fragments):
    texts = [block.text for block in parse_blocks("".join(fragments))]
    assert all(text and text == " ".join(text.split()) for text in texts)


def test_main_texts_query_extracts_sample_articles(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</h1>|<p>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    expected_texts = [
        extract_article(row["html"]) for row in sample_rows(sample_dir, "pages")
    ]
    actual = collect_rows(queries.main_texts(spark, sample_dir), "page_id")
    assert [row[2:] for row in actual] == [(text, len(text)) for text in expected_texts]
