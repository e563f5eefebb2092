import pytest
from pyspark.sql import functions as F

from flocklens.llm import queries
from flocklens.llm.queries_sql import URL_RULE_MATCHES
from flocklens.llm.url_templates import ALLOW, BLOCK, Rule, filter_urls
from tests.llm.corpus import query_duckdb, make_web_pages
from tests.support import assert_same_rows, rows, sample_dir


def test_template_labels_propagate_to_unlabelled_pages(spark, as_if_large):
    section_labels = {"news": "good", "blog": "good", "casino": "bad", "pills": "bad"}
    pages = [
        (f"http://a.test/{s}/{n}.html", v)
        for s, v in section_labels.items()
        for n in range(20)
    ]
    pages += [(f"http://b.test/user/{'x' * n}/links", "bad") for n in range(1, 31)]
    pages += [(f"http://b.test/user/{'y' * n}/posts", "good") for n in range(1, 31)]
    unlabelled = [
        "a.test/casino/77.html",
        "a.test/pills/78.html",
        "a.test/news/79.html",
    ]
    unlabelled += [
        "b.test/user/new/links",
        "b.test/user/new/posts",
        "c.test/casino/1.html",
    ]
    pages = make_web_pages(
        spark, [*((f"https://{url}?q=1", None) for url in unlabelled), *pages]
    )

    verdicts = filter_urls(pages, is_bad=F.col("html") == "bad").filter("page_id < 6")
    assert rows(verdicts, "page_id", "verdict", "template") == [
        (0, BLOCK, "/*4/{n}.html"),
        (1, BLOCK, "/*4/{n}.html"),
        (2, ALLOW, "/*0/{n}.html"),
        (3, BLOCK, "/user/*/links"),
        (4, ALLOW, "/user/*/posts"),
        (5, ALLOW, "/*/*"),
    ]
    host_prior = (0 + 4 * 0.5) / (40 + 4)
    purities = dict(rows(verdicts, "page_id", "purity"))
    assert (purities[0], purities[5]) == pytest.approx(
        ((40 + 4 * host_prior) / 44, 0.5)
    )
    plan = verdicts._jdf.queryExecution().executedPlan().toString()
    assert not any(
        op in plan for op in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )


def test_edge_case_urls_use_longest_matching_rule(spark):
    urls = [
        *[
            None,
            "",
            "example.org/es/",
            "://",
            "http://example.org",
            "http://example.org?/es/",
        ],
        *[
            "HTTP://WWW.Example.ORG/es/1#/x",
            "x://É.example.org/en/12",
            "x://notexample.org/es/",
        ],
        *[
            "x://org/",
            "x://a.com/DE/",
            "x://a.com:80/de/",
            "x://a.com/de/\n?u=x://b.org/",
        ],
        "x://a.com/fr/" + "deep/" * 500,
    ]
    pages = make_web_pages(spark, [(url, None) for url in urls]).withColumn(
        "host", F.lit("clash")
    )
    verdicts = filter_urls(pages, queries.URL_RULES).toArrow()
    expected = query_duckdb(URL_RULE_MATCHES, pages=pages.drop("host"))
    assert_same_rows(verdicts.select(expected.column_names), expected)
    blocked_ids = [
        page_id
        for page_id, verdict in rows(verdicts, "page_id", "verdict")
        if verdict == BLOCK
    ]
    assert blocked_ids == [6, 7, 12]


def test_handles_duplicate_rows_tied_rules_and_empty_input(spark):
    rules = [Rule(BLOCK, "a.test", "/"), Rule(ALLOW, "test", "/xy")]
    pages = make_web_pages(spark, [("x://a.test/xy", None)] * 3, ids=[1, 1, None])
    verdicts = rows(filter_urls(pages, rules), "page_id", "verdict")
    assert verdicts == [(1, BLOCK), (1, BLOCK), (None, BLOCK)]
    assert filter_urls(make_web_pages(spark, [])).isEmpty()


def test_verdicts_match_sql_on_sample_pages(spark):
    data_dir = sample_dir("sf0.01")
    expected = query_duckdb(
        URL_RULE_MATCHES, pages=queries.read_table(spark, data_dir, "pages")
    )
    assert_same_rows(
        queries.url_verdicts(spark, data_dir).select(expected.column_names), expected
    )
