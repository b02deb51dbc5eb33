"""Credential detection and redaction using only built-in Spark functions.

A trigram index selects the candidate documents for each rule, and the rule's regex runs only on
those. A rule without a required trigram runs on every document.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_prepend,
    col,
    concat_ws,
    explode,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from framelytics.llm.corpus import let, null_to_empty, select_texts
from framelytics.llm.trigrams import (
    MATCH_ALL,
    index_key,
    search,
    build_trigram_index,
    build_trigram_query,
)
from framelytics.runtime import materialize, ensure_parallelism

PLACEHOLDER = "[REDACTED]"

_MATCHES_TYPE = "array<struct<start: int, rule: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds the leftmost non-overlapping matches of ``pattern``.

    Matches whose ``group`` is shorter than ``min_length`` are then dropped. The pattern must behave
    the same in Java and Python, and case-insensitive matching must apply to ASCII letters only.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0

    def __post_init__(self):
        if not _parser.parse(self.pattern, re.ASCII).getwidth()[0]:
            raise ValueError(f"the pattern for {self.kind} can match nothing at all")


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials with a recognizable, published format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]+-----)?",
    ),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)bearer [A-Za-z0-9._~+/=-]{20,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]{3,}@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _prefix_sums(numbers: Column) -> Column:
    """Return inclusive prefix sums, computed in blocks to avoid quadratic cost on texts with many matches."""
    block_size = sqrt(size(numbers)).cast("int") + 1
    block_sums = transform(
        sequence(lit(0), block_size),
        lambda block: _array_sum(F.slice(numbers, block * block_size + 1, block_size)),
    )

    def compute_prefix_sum(i: Column, sums: Column) -> Column:
        block = (i / block_size).cast("int")
        return _array_sum(F.slice(sums, 1, block)) + _array_sum(
            F.slice(numbers, block * block_size + 1, i % block_size + 1)
        )

    return let(
        block_sums,
        lambda sums: transform(numbers, lambda _, i: compute_prefix_sum(i, sums)),
    )


def _find_rule_matches(text: Column, rule: SecretRule, rule_idx: int) -> Column:
    """Return a rule's match spans. End offsets are the cumulative lengths of the matches and the gaps before them."""

    def build_spans(matches: Column) -> Column:
        lengths = zip_with(
            split(text, rule.pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        ends = let(array_compact(lengths), _prefix_sums)
        spans = zip_with(
            matches,
            ends,
            lambda match, end: struct(end - length(match), lit(rule_idx), end),
        )
        if rule.min_length:
            groups = regexp_extract_all(text, lit(rule.pattern), rule.group)
            spans = zip_with(
                spans,
                groups,
                lambda span, group: when(length(group) >= rule.min_length, span),
            )
        return when(size(matches) > 0, array_compact(spans).cast(_MATCHES_TYPE))

    return let(regexp_extract_all(text, lit(rule.pattern), 0), build_spans)


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each row of ``docs`` as a ``row`` struct, along with its matched ``spans``."""
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    # Materialize the candidates so Spark knows their size when choosing between a broadcast and a shuffle join.
    candidates_df = materialize(
        search(
            (
                build_trigram_index(ensure_parallelism(select_texts(docs)))
                if index is None
                else index
            ),
            queries,
        )
    )
    keyed_df = docs.select(
        index_key(col("doc_id")).alias("key"), struct("*").alias("row")
    )
    rule_matches = [
        when(
            array_contains("queries", i) | (query == MATCH_ALL),
            _find_rule_matches(null_to_empty("row.text"), rule, i),
        )
        for i, (rule, query) in enumerate(zip(rules, queries))
    ]
    kinds = array(*(lit(rule.kind) for rule in rules)).cast("array<string>")
    spans = transform(
        sort_array(
            flatten(array_compact(array(*rule_matches).cast(f"array<{_MATCHES_TYPE}>")))
        ),
        lambda span: struct(
            kinds[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    # Emit the spans through explode so they are computed once, regardless of how downstream steps use them.
    return keyed_df.join(candidates_df, "key", "left").select(
        "row", explode(array(spans)).alias("spans")
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``), sorted by start, then rule order.

    Offsets are 0-based, end-exclusive and counted in code points. Spans of different kinds may overlap.
    Null or empty text has no spans. Rows are scanned independently, regardless of id, and empty input
    returns no rows. ``index`` is an optional precomputed ``build_trigram_index`` result for the same documents.
    """
    return _scan_documents(select_texts(docs), rules, index).select(
        "row.doc_id", "spans"
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace ``spans`` with ``placeholder``.

    The text to keep lies between the n-th smallest end and the (n+1)-th smallest start.
    """
    gap_starts = array_prepend(sort_array(spans["end"]), 0)
    gap_ends = array_append(spans["start"], length(text))

    def extract_gaps(characters: Column) -> Column:
        def slice_gap(start: Column, end: Column) -> Column:
            return when(
                start <= end, concat_ws("", F.slice(characters, start + 1, end - start))
            )

        return zip_with(gap_starts, gap_ends, slice_gap)

    return concat_ws(placeholder, let(split(text, ""), extract_gaps))


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, preserving all rows and columns of ``docs``.

    Overlapping secrets are merged. Text without secrets, including null text, is left unchanged.
    """
    text, spans = col("row.text"), col("spans")
    redacted_text = when(
        size(spans) > 0, _redact_spans(text, spans, placeholder)
    ).otherwise(text)
    return (
        _scan_documents(docs, rules, None)
        .select(col("row").withField("text", redacted_text).alias("row"))
        .select("row.*")
    )
