"""Tests for main-text extraction on synthetic pages, some deliberately malformed."""

from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import create_df, values
from tests.llm.support import sort_rows, generate_text, with_conflicting_columns
from tickvault.llm.html_lines import Region, extract_text_lines
from tickvault.llm.page_differencing import lcs_mask, extract_main_text

SCHEMA = "page_id bigint, url string, html string"


def extract_page_texts(spark, pages):
    return values(
        extract_main_text(
            with_conflicting_columns(create_df(spark, SCHEMA, pages).coalesce(2))
        ),
        "page_id",
        "text",
    )


@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_lcs_mask_selects_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    subsequence = np.array(left, int)[
        lcs_mask(np.array(left, int), np.array(right, int))
    ]
    right_iter = iter(right)
    assert len(subsequence) == lcs_length(0, 0) and all(
        item in right_iter for item in subsequence
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<P>a<b>b</b>\n c<br>d<p>e&amp;f&nbsp;&#x1F600;&lt;p&gt;</div>g",
            ["ab c d", "e&f 😀<p>", "g"],
        ),
        (
            '<title>t</title><script>var p = "</p>";</script><!-- <p>x --><style>p{}</STYLE>a < b',
            ["a < b"],
        ),
        (
            '<p title="a > b" class=x>text<img src=a/><button>Buy</button> on<svg><g/>x</svg>.',
            ["text on."],
        ),
        (
            "<ul><li class=ad>x<li>y</ul><p class=cookie-notice>x<div>z</div><p hidden>x",
            ["y", "z"],
        ),
        (
            "<header>x</header><article><header>head</header><form>x</form></article>",
            ["head"],
        ),
        ("<form><nav>x</nav><div id=content>wrapped</div></form>", ["wrapped"]),
        (
            "<div class=sidebar-left><aside><article>x</aside><article>y<p class=ad>x</article>x",
            ["y"],
        ),
        ("<div class='has-sidebar loaded'>kept</div><a href='", ["kept"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\N{REPLACEMENT CHARACTER}"]),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000 + "<a " * 50_000, ["deep"]),
    ],
    ids=range(10),
)
def test_extracts_non_boilerplate_blocks(page, blocks):
    assert [
        line.text
        for line in extract_text_lines(page)
        if line.region != Region.FURNITURE
    ] == blocks


def generate_article(seed):
    return " ".join(generate_text(seed, 30).split())


def test_differencing_removes_template_without_semantic_markup(spark, at_both_sizes):
    def make_page(section, article_id):
        body = f"<div>Welcome to {section}</div><div>{generate_article(article_id)}</div><p>End of {article_id}</p><p>© {section}</p>"
        return article_id, f"https://hot.example/{section}/{article_id}", body

    pages = [
        make_page(("news", "recipes", "sport")[article_id % 3], article_id)
        for article_id in range(150)
    ]
    unpaired_page = (500, "https://other.example/news/1", pages[0][2])
    assert extract_page_texts(spark, [*pages, unpaired_page]) == [
        *[
            (article_id, f"{generate_article(article_id)} End of {article_id}")
            for article_id in range(150)
        ],
        (500, f"Welcome to news {generate_article(0)} End of 0 © news"),
    ]


def test_duplicates_across_urls_are_compared_with_distinct_page(spark):
    def make_html(article_id, session=0):
        return f"<!--{session}--><div>Welcome</div><div>{generate_article(article_id)}</div><div>All rights reserved</div>"

    duplicates = [
        (session, f"https://a.example/1?session={session}", make_html(1, session))
        for session in range(10, 60)
    ]
    actual = extract_page_texts(
        spark, [*duplicates, (2, "https://a.example/2", make_html(2))]
    )
    assert actual == [
        (2, generate_article(2)),
        *[(session, generate_article(1)) for session in range(10, 60)],
    ]


def test_near_duplicates_are_compared_with_page_adjacent_to_their_run(
    spark, at_both_sizes
):
    def make_page(page_id, host, section, article_id):
        body = f"<div>Welcome to {section}</div><div>{generate_article(article_id)}</div><div>{page_id}</div><div>© {section}</div>"
        return (
            page_id,
            f"https://{host}.example/{section}/{article_id}?visit={page_id}",
            body,
        )

    leading_run = [make_page(page_id, "a", "news", 1) for page_id in range(100, 105)]
    trailing_run = [make_page(page_id, "a", "sport", 4) for page_id in range(200, 400)]
    isolated_run = [make_page(page_id, "b", "news", 5) for page_id in range(500, 503)]
    assert extract_page_texts(
        spark,
        [
            *leading_run,
            make_page(2, "a", "news", 2),
            make_page(3, "a", "sport", 3),
            *trailing_run,
            *isolated_run,
        ],
    ) == [
        *[
            (article_id, f"{generate_article(article_id)} {article_id}")
            for article_id in (2, 3)
        ],
        *[(page_id, f"{generate_article(1)} {page_id}") for page_id, *_ in leading_run],
        *[
            (page_id, f"{generate_article(4)} {page_id}")
            for page_id, *_ in trailing_run
        ],
        *[
            (page_id, f"Welcome to news {generate_article(5)} {page_id} © news")
            for page_id, *_ in isolated_run
        ],
    ]


def test_markup_removes_dynamic_boilerplate_and_preserves_shared_content(spark):
    def make_html(article_id):
        return (
            f"<nav><a href=/>Menu {article_id}</a></nav><div>Teaser {article_id}</div><article><h1>Title {article_id}</h1>"
            f"<p>{generate_article(article_id)}<p>A shared quotation.</p><div>Print this page</div><aside>Also {article_id}</aside>"
            f"<section id=comments><article><p>{generate_article(-article_id - 9)}</article></section></article><footer>{article_id}"
        )

    pages = [
        (article_id, f"http://site.example/{article_id}", make_html(article_id))
        for article_id in range(3)
    ]
    assert extract_page_texts(spark, pages) == [
        (n, f"Title {n} {generate_article(n)} A shared quotation.") for n in range(3)
    ]


def test_handles_duplicates_nulls_and_very_long_pages(spark):
    def make_html(text, comment=""):
        return f"<!--{comment}--><p>Top</p><p>{text}</p>"

    lines = [f"line {i}" for i in range(30_000)]
    cases = [
        (
            1,
            "http://a.example/x/1",
            make_html(generate_article(1)),
            generate_article(1),
        ),
        *[
            (
                2,
                "http://a.example/x/2",
                make_html(generate_article(2)),
                generate_article(2),
            )
        ]
        * 2,
        (
            2,
            "http://a.example/x/2?print",
            make_html(generate_article(2), "copy"),
            generate_article(2),
        ),
        (None, "http://a.example/x/3", make_html("<p>".join(lines)), " ".join(lines)),
        (4, "http://a.example/x/2!", None, ""),
        (5, "http://a.example/x/2!", "", ""),
        (6, None, make_html(generate_article(6)), f"Top {generate_article(6)}"),
    ]
    assert extract_page_texts(spark, [case[:3] for case in cases]) == sort_rows(
        (case[0], case[3]) for case in cases
    )
    assert extract_page_texts(spark, []) == []
