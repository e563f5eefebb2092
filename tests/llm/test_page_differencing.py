"""Tests for main text extraction. The pages and reader comments are synthetic."""

import re
from functools import cache
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flocklens.llm import queries
from flocklens.llm.html_lines import LineRole, extract_text_lines
from flocklens.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_sample_rows,
    make_web_pages,
)
from tests.support import rows, sample_dir

LINES = st.lists(st.integers(0, 4), max_size=14)


def extract_page_texts(spark, pages, **options):
    extracted = extract_main_text(make_web_pages(spark, pages), **options)
    return [text for _, text in rows(extracted, "page_id", "text")]


@settings(max_examples=400, deadline=None)
@given(LINES, LINES)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        matched = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(matched, lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = longest_common_subsequence(np.array(left), np.array(right)).tolist()
    right_iter = iter(right)
    assert len(indices) == lcs_length(0, 0) and indices == sorted(set(indices))
    assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a <b>b</b>c\n &amp;lt; &#233;<br>d<p>1 < 2", "a bc &lt; é d 1 < 2"),
        ("<title>t</title><script>s='</p>'</script><!-- <p>c --><p title='>'>a", "a"),
        (
            "<header>h</header><article><header><h1>t</h1></header>a<footer>f</article>x",
            "t a",
        ),
        (
            "<form><div class='sidebar-layout'><main><p>a<aside>s</aside></main></div></form>",
            "a",
        ),
        (
            "<article><p>a</p><div id=comments><article><p>first!</article></div></article>",
            "a",
        ),
        (
            "<p>a <span class=ad>buy</span>b<p class='cookie-notice'>n<p>c<form>f</form>",
            "a b c",
        ),
        (
            "<ul><li><a href=/>home</a></ul><div>see <a href=/x>this</a> page</div>",
            "see this page",
        ),
        (
            "<div class='has-sidebar'><p hidden>h<p>a</div></b><svg/>b<script>never closed",
            "a b",
        ),
        (
            "<form><div class=menu>m</div><h1>title</h1><p>a<div id=ad>b</div></form>",
            "title a",
        ),
        (
            "<div class=sidebar><article>teaser</article></div><div>the text</div>",
            "the text",
        ),
        (f"<p>&#{'9' * 5000};", "\ufffd"),
    ],
    ids=range(11),
)
def test_parses_html_leniently(html, text):
    assert (
        " ".join(
            line.text
            for line in extract_text_lines(html)
            if line.role != LineRole.FURNITURE
        )
        == text
    )


def test_parses_large_malformed_html_in_linear_time():
    assert (
        len(extract_text_lines("<div><b>x</i>" * 50_000 + "<a b='" * 50_000)) == 50_000
    )


def test_differencing_removes_section_boilerplate_without_markup_hints(
    spark, as_if_large
):
    def make_page(host, section, n):
        lines = [
            f"{host} top",
            f"{section} links",
            generate_text(n, 6),
            "Follow us",
            generate_text(-n, 9),
            "Legal",
        ]
        return f"http://{host}/{section}/{n}", "".join(
            f"<div>{line}</div>" for line in lines
        )

    site_sections = [("big.test", "news"), ("big.test", "shop")] * 150 + [
        ("small.test", "news")
    ] * 2
    pages = [
        make_page(host, section, n + 1)
        for n, (host, section) in enumerate(site_sections)
    ]
    expected = [
        f"{generate_text(n + 1, 6)} {generate_text(-n - 1, 9)}"
        for n in range(len(pages))
    ]
    assert extract_page_texts(spark, pages, use_markup=False) == expected


def test_removes_site_wide_notice_but_preserves_quotation(spark):
    bodies = [
        f"<p>own {n}<p>{'quoted' if n in (3, 4) else n}<p>Thank you" for n in range(8)
    ]
    pages = [
        (f"x://a.test/{n}", f"<article>{body}</article>")
        for n, body in enumerate(bodies)
    ]
    assert extract_page_texts(spark, pages) == [
        f"own {n} {'quoted' if n in (3, 4) else n}" for n in range(8)
    ]


def test_preserves_text_of_duplicates_and_pages_without_neighbours(spark):
    urls = [
        "x://a.test/1",
        "x://a.test/1?again",
        "x://a.test/2",
        "x://b.test/1",
        None,
        "no host",
    ]
    assert extract_page_texts(spark, [(url, "<p>same<p>text") for url in urls]) == [
        "same text"
    ] * len(urls)


@pytest.mark.parametrize("tag, copies", [("div", 9), ("article", 1), ("article", 300)])
def test_duplicate_pages_do_not_count_as_neighbours(spark, as_if_large, tag, copies):
    page_numbers = [*range(6), *[3] * copies]
    pages = [
        (f"x://a.test/{n}?visit={visit}", f"<{tag}><p>own {n}<p>Thank you</{tag}>")
        for visit, n in enumerate(page_numbers)
    ]
    assert extract_page_texts(spark, pages) == [f"own {n}" for n in page_numbers]


def test_handles_edge_case_rows(spark):
    pages = [(f"x://a.test/{n}", html) for n, html in enumerate(EDGE_CASE_TEXTS)]
    assert extract_page_texts(spark, pages) == [
        " ".join((html or "").split()) for html in EDGE_CASE_TEXTS
    ]
    duplicates_df = make_web_pages(
        spark, [("x://a.test/", "<p>a")] * 3, ids=[1, 1, None]
    )
    conflicting_df = duplicates_df.withColumns(
        {name: F.lit(0) for name in ("text", "page", "shared")}
    )
    assert rows(extract_main_text(conflicting_df), "page_id", "text") == [
        (1, "a"),
        (1, "a"),
        (None, "a"),
    ]
    assert extract_page_texts(spark, []) == []


def test_extracts_article_text_from_sample_pages(spark):
    def build_expected_row(page):
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return page["page_id"], page["url"], text, len(text)

    data_dir = sample_dir("sf0.1")
    result = queries.page_texts(spark, data_dir).drop("n_shared_lines")
    assert rows(result) == sorted(
        map(build_expected_row, read_sample_rows(data_dir, "pages"))
    )
