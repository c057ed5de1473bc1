import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_matches_sql
from tests.llm.corpora import with_conflicting_columns
from txrisk.errors import OptionError
from txrisk.frames import create_local_df
from txrisk.llm import queries
from txrisk.llm.statements import URL_VERDICTS_SQL
from txrisk.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_rule_index,
    apply_url_rules,
)

# Synthetic test cases: (URL, site rule expected to take precedence, expected verdict).
CASES = [
    ("https://A.Example.NET/en/x?y=/de/", "example.net/en/", ALLOW),
    ("https://example.net/EN/", "net/", BLOCK),
    ("https://notexample.net/en/", "net/", BLOCK),
    ("http://net/", "net/", BLOCK),
    ("http://example.net", None, ALLOW),
    ("http://example.net?x=/en/", None, ALLOW),
    ("http://example.net:8080/", None, ALLOW),
    ("http://internet/", None, ALLOW),
    ("http://example.net.example.com/de/#net/", "example.com/de/", BLOCK),
    ("http://example.org/to/http://example.net/", None, ALLOW),
    ("http://casino-win.example.org/fr/1", "org/fr/", ALLOW),
    ("http://casino-win.example.org/en/1", None, BLOCK),
    ("http://roads.example.org/casino", None, ALLOW),
    ("http://É.example.com/de/\n" + "long/" * 100_000, "example.com/de/", BLOCK),
    ("example.net/", None, ALLOW),
    ("", None, ALLOW),
    (None, None, ALLOW),
]


def make_pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, url string")
    )


def test_query_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        queries.url_filter(spark, small_data), small_data, URL_VERDICTS_SQL
    )


def test_handles_edge_case_urls_and_duplicate_rows(spark, tmp_path):
    rows = [(page_id, url) for page_id, (url, _, _) in enumerate(CASES)]
    make_pages(spark, [*rows, rows[0], (None, rows[1][1]), (None, None)]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    result_df = queries.url_filter(spark, str(tmp_path))
    verdicts = {row.page_id: (row.rule, row.verdict) for row in result_df.collect()}
    assert [verdicts[page_id] for page_id, _ in rows] == [case[1:] for case in CASES]
    assert_matches_sql(result_df, tmp_path, URL_VERDICTS_SQL)


def test_handles_wildcards_tokenless_rules_and_ties(spark):
    rules = [
        UrlRule(BLOCK, "*track*"),
        UrlRule(BLOCK, "example.org", "/*/Cart^"),
        UrlRule(ALLOW, "tie.example", "/"),
        UrlRule(BLOCK, "tie.example", "/"),
    ]
    urls = [
        "x://mytracker.io/",
        "x://a.io/track",
        "x://example.org/a/b/Cart",
        "x://example.org/a/Carts",
        "x://tie.example/",
    ]
    result = (
        apply_url_rules(make_pages(spark, enumerate(urls)), rules)
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict for row in result] == [BLOCK, ALLOW, BLOCK, ALLOW, BLOCK]


def test_rule_is_indexed_by_least_frequent_token(spark):
    tokens_df = create_local_df(
        spark, [("com",)] * 5 + [("example",)] * 4 + [("de",)] * 2, "token string"
    )
    rules = [
        UrlRule(BLOCK, "example.com", "/de/"),
        UrlRule(BLOCK, "example.com", "/de"),
    ]
    token_by_rule = {
        row.rule: row.token for row in build_rule_index(rules, tokens_df).collect()
    }
    assert token_by_rule == {"example.com/de/": "de", "example.com/de": "example"}


@given(st.text("ab.-*^", max_size=6), st.text("aB/.*^", max_size=6), st.data())
def test_matching_url_contains_all_rule_tokens(host, path, data):
    rule = UrlRule(BLOCK, host, path and f"/{path}")
    url = re.sub(r"[*^]|$", lambda _: data.draw(st.text("ab.", max_size=2)), rule.text)
    if re.search(rule.expression().replace(r"\z", r"\Z"), url):
        assert set(rule.tokens()) <= set(re.findall("[a-z0-9]+", url.lower()))


def test_handles_empty_pages_and_empty_rules(spark):
    assert apply_url_rules(make_pages(spark, []), queries.SITE_RULES).collect() == []
    assert apply_url_rules(
        make_pages(spark, [(1, "x://a/b")]), [], BLOCK
    ).collect() == [(1, "a", "/b", None, None, BLOCK)]


def test_rejects_malformed_rule():
    with pytest.raises(OptionError):
        UrlRule(BLOCK, "example.com/de")
