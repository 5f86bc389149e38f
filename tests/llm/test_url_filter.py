"""Tests for URL filtering by site rules and vocabulary. All URLs are synthetic."""

import re

import pytest

from airside.llm import queries
from airside.llm.url_filter import Vocabulary, classify_urls
from airside.sources.tables import create_small_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import physical_plan, read_rows, collect_sorted_rows


def run_url_filter(spark, urls, *columns, **options) -> list[tuple]:
    pages_df = with_conflicting_columns(
        create_small_df(spark, enumerate(urls), "page_id long, url string"),
        "host",
        "Verdict",
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            classify_urls(pages_df, **options), "page_id", *columns
        )
    ]


def test_parses_host_and_path(spark):
    cases = {
        None: ("", ""),
        "": ("", ""),
        "example.net/en/": ("", ""),
        "://": ("", ""),
        "HTTP://Ann@WWW.Éxample.NET:80/En/a?b/#c": ("ann@www.Éxample.net:80", "/En/a"),
        "x://a?b://c/d": ("a", ""),
        "x\n://a\nB#/c": ("a\nb", ""),
        "file:///" + "p/" * 50_000: ("", "/" + "p/" * 50_000),
    }

    assert run_url_filter(spark, cases, "host", "path") == list(cases.values())


def test_longest_matching_rule_takes_precedence_over_vocabulary(spark):
    cases = {
        "http://net/": ("net/", "block"),
        "http://a.net": (None, "allow"),
        "http://planet/": (None, "allow"),
        "http://casino.example.net/en/x": ("example.net/en/", "allow"),
        "http://myexample.net/en/": ("net/", "block"),
        "http://example.net/EN/": ("net/", "block"),
        "http://a.b.example.com/de/": ("example.com/de/", "block"),
        "http://casino.example.com/en/": (None, "block"),
        None: (None, "allow"),
    }

    assert run_url_filter(
        spark, cases, "rule", "verdict", rules=queries.SITE_RULES
    ) == list(cases.values())


def test_block_rule_takes_precedence_on_tie(spark):
    rules = {"a.test/": "block", "test/x/": "allow"}

    assert (
        run_url_filter(spark, ["http://a.test/x/"] * 2, "verdict", rules=rules)
        == [("block",)] * 2
    )


def test_terms_match_whole_words_and_single_soft_term_does_not_block(spark):
    vocabulary = Vocabulary(
        ["porn", "free-money"], {"sex": 3.0, "free": 0.5, "win": 0.5, "bets": 1.5}
    )
    cases = {
        "http://essex.test/sextant/popcorn": ("allow", [], [], 0),
        "http://a.test/PORN2": ("block", ["porn"], [], 1),
        "http://a.test/%70orn": ("block", ["porn"], [], 1),
        "http://sex.test/sex?sex": ("allow", [], ["sex"], 3),
        "http://free.test/win": ("allow", [], ["free", "win"], 2),
        "free_bets": ("block", [], ["bets", "free"], 2),
        "http://a.test/free-money": ("block", ["free-money"], ["free"], 2),
    }
    columns = "verdict", "strict_terms", "soft_terms", "n_hits"

    assert run_url_filter(spark, cases, *columns, vocabulary=vocabulary) == list(
        cases.values()
    )


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    assert run_url_filter(spark, [], "verdict") == []
    assert run_url_filter(
        spark, ["http://porn.test/"], "verdict", vocabulary=Vocabulary([], {})
    ) == [("allow",)]
    with pytest.raises(ValueError, match="must allow or block"):
        run_url_filter(spark, [], rules={"test/": "maybe"})


def test_classifies_pages_without_reading_html_or_shuffling(spark, small_data):
    def find_longest_rule(url: str) -> str | None:
        host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
        parts = {
            rule: re.split("(?=/)", f".{rule}", maxsplit=1)
            for rule in queries.SITE_RULES
        }
        matches = [
            rule
            for rule, (suffix, prefix) in parts.items()
            if f".{host}".endswith(suffix) and path.startswith(prefix)
        ]
        return max(matches, key=len, default=None)

    verdicts_df = queries.url_verdicts(spark, small_data)

    expected = sorted(
        (row["page_id"], find_longest_rule(row["url"].lower()))
        for row in read_rows(small_data, "pages")
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "rule") == expected
    assert not re.search("html|Exchange", physical_plan(verdicts_df))
