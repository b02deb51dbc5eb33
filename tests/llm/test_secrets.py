import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from framelytics.llm import queries
from framelytics.llm.secrets import (
    FORMAT_RULES,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from framelytics.llm.trigrams import (
    MATCH_ALL,
    AllOf,
    AnyOf,
    search,
    build_trigram_index,
    build_trigram_query,
)
from framelytics.runtime import materialize
from tests.comparing import in_order, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assign_doc_ids,
    uses_python_udf,
    read_sample_rows,
    table,
)

REFERENCE_RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
    *((rule.kind, rule.pattern, 0, 0) for rule in FORMAT_RULES),
]

# All credentials below are fake test values.
TEXTS_WITH_SECRETS = [
    "😀İ PassWord' : 'madeup1' and APIKEY=madeup2, api_key = short",
    "token:token:madeup3 secret=madeup4",
    "AKIA" + "X" * 16 + " AKIA" + "X" * 15 + " akia" + "X" * 16,
    'token = "' + "ab12" * 10 + '" ' + "f" * 23 + " " + "f" * 24,
    "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----",
    "ghp_" + "x" * 36 + " xoxb-" + "x" * 12 + " Bearer " + "x" * 20,
    "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx at db://user:madeup@host",
    "ſecret=madeup5 to\u212aen=madeup6",
]


def reference_spans(text, rules=REFERENCE_RULES):
    matches = [
        (match.start(), i, kind, match.end())
        for i, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_spans(df):
    return in_order(
        (row["doc_id"], [tuple(span.values()) for span in row["spans"]])
        for row in collect_dicts(df)
    )


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(text, term) for term in query.terms
    )


def test_builds_trigram_queries_for_simple_patterns():
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf(("aki", "kia"))
    assert build_trigram_query("(abc|xy[zZ]).*one+") == AnyOf(("abc", "xyz"))
    assert (
        build_trigram_query("[0-9a-f]{24,}")
        == build_trigram_query("abc|x")
        == build_trigram_query("(abc)*d")
        == MATCH_ALL
    )
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


REGEX_FRAGMENTS = [
    "abc",
    "B",
    "é",
    ".",
    r"\d",
    "[ab]",
    "[^a]",
    "[a-c]",
    "c?",
    "(ab|cde)",
    "(a.c|bcd)",
    "(abc)*",
    "(ab){2,}",
]


@given(
    st.lists(st.sampled_from([*REGEX_FRAGMENTS, "b{0,2}", "|"]), max_size=6).map(
        "".join
    ),
    st.data(),
)
@settings(deadline=None, max_examples=150)
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        data.draw(st.from_regex(re.compile(pattern, re.ASCII))),
        build_trigram_query(pattern),
    )


def test_spans_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "Secret",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "0123456789",
        "abcdef",
        "é",
        "\n",
    ]
    random_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)]
    long_text = "ü token=madeup " * 5000
    rows = [
        *assign_doc_ids(
            [*TEXTS_WITH_SECRETS, *EDGE_CASE_TEXTS, *random_texts, long_text]
        ),
        *[(0, TEXTS_WITH_SECRETS[0])] * 2,
        (0, "clean"),
        (None, TEXTS_WITH_SECRETS[2]),
    ]
    expected = in_order((doc_id, reference_spans(text)) for doc_id, text in rows)
    assert collect_spans(find_secrets(table(spark, rows))) == expected
    assert {kind for _, spans in expected for kind, _, _ in spans} == {
        rule.kind for rule in RULES
    }


def test_materialized_index_returns_only_candidates_and_supports_new_rules(spark):
    docs = table(
        spark,
        [
            (-1, "a PIN-12"),
            (63, "pin- none"),
            (64, "pin in-"),
            (65, "pin only é"),
            (66, None),
        ],
    )
    index = materialize(build_trigram_index(docs))
    rule = SecretRule("pin", r"PIN-\d+")
    assert collect_sorted_tuples(
        search(index, [build_trigram_query(rule.pattern)]), "key"
    ) == [(-1,), (63,), (64,)]
    assert [
        row for row in collect_spans(find_secrets(docs, [rule], index)) if row[1]
    ] == [(-1, [("pin", 2, 8)])]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    docs = table(
        spark,
        [
            (1, TEXTS_WITH_SECRETS[3]),
            (2, "😀 token=madeup é"),
            (3, "token=short"),
            (4, None),
            (5, ""),
        ],
    )
    redacted_df = redact_secrets(docs, placeholder="#")
    assert redacted_df.columns == docs.columns
    expected = ['#" ' + "f" * 23 + " #", "😀 # é", "token=short", None, ""]
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == list(
        enumerate(expected, 1)
    )


def test_sample_corpus_matches_brute_force_without_python_udf(spark, data_dir):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    expected = []
    for doc_id, text in read_sample_rows(data_dir):
        base_spans = reference_spans(text, REFERENCE_RULES[:3])
        counts = [
            sum(span[0] == rule[0] for span in base_spans)
            for rule in REFERENCE_RULES[:3]
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(format_spans(base_spans).encode()).hexdigest(),
                format_spans(reference_spans(text)),
            )
        )
    result = queries.secret_spans(spark, data_dir)
    assert collect_sorted_tuples(result) == sorted(expected) and not uses_python_udf(
        result
    )


def test_rejects_pattern_matching_empty_string():
    with pytest.raises(ValueError):
        SecretRule("hollow", "x*")


def test_handles_empty_input(spark):
    assert not collect_dicts(find_secrets(table(spark, [])))
