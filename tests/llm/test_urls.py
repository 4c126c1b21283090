"""Tests for URL rules against the reference SQL and for vocabulary matching on synthetic URLs."""

from __future__ import annotations

import pytest

from reelmart.llm.queries import url_verdicts
from reelmart.llm.urls import UrlRule, UrlVocabulary, classify_urls
from tests.llm.support import to_multiset, run_reference_sql, table

PAGES_SCHEMA = "page_id long, url string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "no-scheme.net/",
        "://",
        "http://net",
        "http://net/",
        "http://internet/",
        "HTTP://A.Example.NET/en/X",
    ),
    *(
        "http://example.net/EN/",
        "http://example.net:80/en/",
        "http://É.org/fr/?a=/b#c",
        "http://a.org?x=/fr/",
    ),
    *(
        "x?to=http://b.example.com/de/a://c",
        "http://notexample.com/de/",
        "http://a.net/\nb",
        "http://a.net/" + "x" * 2_000_000,
    ),
]


def test_rules_match_reference_sql(spark, sample, tmp_path):
    rows = [*enumerate(EDGE_CASE_URLS), (None, "http://a.net/"), (1, "")]
    table(spark, rows, PAGES_SCHEMA).select("page_id", "url").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    for corpus in (sample, str(tmp_path)):
        verdicts_df = url_verdicts(spark, corpus).selectExpr(
            "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
        )
        assert to_multiset(verdicts_df) == run_reference_sql(
            "url_rules", corpus, "pages"
        )


def test_blocks_on_one_strict_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://a.example/XXX/1": ("block", 1, 0, ["xxx"]),
        "http://a.example/?q=%77arez": ("block", 1, 0, ["warez"]),
        "http://casino777-win.example/": ("block", 0, 2, ["casino", "win"]),
        "free-bets": ("block", 0, 2, ["bets", "free"]),
        "http://casino.example/casino": ("allow", 0, 2, ["casino"]),
        "http://sussex.example/winter/freedom/alphabet/éxxx": ("allow", 0, 0, []),
        None: ("allow", 0, 0, []),
    }
    classified_df = classify_urls(
        table(spark, enumerate(expected), PAGES_SCHEMA)
    ).select("verdict", "strict_hits", "soft_hits", "terms")
    assert classified_df.collect() == list(expected.values())


def test_rules_override_vocabulary_and_block_on_ties(spark):
    rules = [
        UrlRule("allow", "a.example"),
        UrlRule("allow", "b.example"),
        UrlRule("block", "b.example"),
    ]
    pages_df = table(
        spark, enumerate(["http://a.example/xxx", "http://b.example/"]), PAGES_SCHEMA
    )
    assert classify_urls(pages_df, rules).select("verdict").collect() == [
        ("allow",),
        ("block",),
    ]
    assert to_multiset(
        classify_urls(pages_df, vocabulary=UrlVocabulary((), ())).select("verdict")
    ) == {("allow",): 2}
    assert classify_urls(table(spark, [], PAGES_SCHEMA), rules).isEmpty()
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("deny", "example")
