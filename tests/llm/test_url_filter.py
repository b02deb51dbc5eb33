import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from framelytics.llm import queries
from framelytics.llm.segmentation import most_likely_words
from framelytics.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_rules, filter_urls
from tests.comparing import in_order, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import read_sample_rows, table

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "http://WWW.Example.COM/en/a#b",
    "http://a.www.example.com/en/",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://com/",
    "ftp://É.net/fr/\n?u=http://b.com/",
    "http://" + "ab" * 3000 + ".org/" + "x/" * 3000,
]


def make_pages_df(spark, rows):
    return table(spark, rows, "page_id", "url", "html")


def reference_rule_match(page_id, url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        r
        for r in queries.URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return page_id, host, path, rule and rule.host + rule.path, rule and rule.verdict


def assert_follows_rules(result_df, rows):
    actual = collect_sorted_tuples(
        result_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert [(*row[:4], row[3] and row[4]) for row in actual] == in_order(
        reference_rule_match(*row[:2]) for row in rows
    )
    assert {row[4] for row in actual} == {ALLOW, BLOCK}


def all_splits(text):
    return (
        [
            [text[:i], *rest]
            for i in range(1, len(text) + 1)
            for rest in all_splits(text[i:])
        ]
        if text
        else [[]]
    )


@given(
    st.text("ab", max_size=8),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.integers(1, 500)),
)
@settings(deadline=None)
def test_viterbi_finds_most_likely_segmentation(text, word_counts):
    total = sum(word_counts.values())

    def log_likelihood(words):
        return sum(
            math.log(word_counts.get(word, 0.1 ** len(word)) / (total + 2))
            for word in words
        )

    words = most_likely_words(text, word_counts, total)
    assert "".join(words) == text and log_likelihood(words) == pytest.approx(
        max(map(log_likelihood, all_splits(text)))
    )


def test_classifier_generalizes_rules_to_unseen_hosts(spark):
    # The URLs are synthetic. Path words are prefixed with a slash and are separate features from host words.
    examples = {
        "http://luckycasino.bad/playnow": ("lucky casino bad /play /now", BLOCK),
        "http://casinobonus.bad/": ("casino bonus bad", BLOCK),
        "http://citylibrary.good/news": ("city library good /news", ALLOW),
        "http://citynews.good/": ("city news good", ALLOW),
        "http://library.good/2024": ("library good", ALLOW),
        "http://bonuscasinonow.org/play": ("bonus casino now org /play", None),
        "http://newslibrary.org/": ("news library org", None),
    }
    html = "<p class='luckycasino'>Lucky casino bonus, play now. City library news</p><script>citynews</script>"
    rows = [(i, url, html) for i, url in enumerate(examples)]
    result = filter_urls(
        make_pages_df(spark, rows), [UrlRule(BLOCK, "bad"), UrlRule(ALLOW, "good")]
    )
    result = collect_sorted_tuples(
        result, "page_id", "verdict", "host_words", "block_probability"
    )
    assert [row[1:3] for row in result[5:]] == [
        (BLOCK, "bonus casino now org"),
        (ALLOW, "news library org"),
    ]

    feature_counts = {
        v: Counter(
            " ".join(words for words, label in examples.values() if label == v).split()
        )
        for v in (ALLOW, BLOCK)
    }
    vocabulary = feature_counts[ALLOW] + feature_counts[BLOCK]
    for (words, _), (*_, probability) in zip(examples.values(), result, strict=True):
        allow_score, block_score = (
            prior
            * math.prod(
                (counts[w] + 1) / (counts.total() + len(vocabulary))
                for w in words.split()
                if w in vocabulary
            )
            for prior, counts in (
                (3 + 1, feature_counts[ALLOW]),
                (2 + 1, feature_counts[BLOCK]),
            )
        )
        assert probability == pytest.approx(
            block_score / (allow_score + block_score), abs=1e-6
        )


def test_handles_edge_case_urls_and_duplicate_pages(spark):
    rows = [(i, url, None) for i, url in enumerate(EDGE_CASE_URLS)]
    rows += [
        *[(50, "http://example.com/en/", "<script><!--")] * 2,
        (None, "http://a.net/es/", ""),
    ]
    assert_follows_rules(
        filter_urls(make_pages_df(spark, rows), queries.URL_RULES), rows
    )


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule(ALLOW, "a.b", "/"), UrlRule(BLOCK, "b", "/c/")]
    assert collect_sorted_tuples(
        apply_rules(make_pages_df(spark, [(1, "x://a.b/c/", "")]), rules), "rule"
    ) == [("b/c/",)]


def test_sample_page_verdicts_follow_rules(spark, data_dir):
    assert_follows_rules(
        queries.url_verdicts(spark, data_dir),
        read_sample_rows(data_dir, "pages", ("page_id", "url")),
    )


def test_handles_empty_input(spark):
    assert not collect_dicts(filter_urls(make_pages_df(spark, []), []))
