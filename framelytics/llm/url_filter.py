"""Rule-based URL filtering, with a fallback classifier for pages that match no rule.

The classifier is multinomial naive Bayes over the segmented words of the host and path. It is trained
on all URLs labeled by the rules, so it generalizes their policy to hosts that no rule covers.
Each distinct host and path is segmented and scored once, however many pages share it.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    exp,
    lit,
    log,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    translate,
    unhex,
    when,
    zeroifnull,
)

from framelytics.llm.corpus import Materializer, null_to_empty, workspace
from framelytics.llm.segmentation import count_words, extract_names, segment_names
from framelytics.operators.skew import salted_join
from framelytics.runtime import materialize, ensure_parallelism

ALLOW, BLOCK = "allow", "block"

_FIELDS = ("host", "path")
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, and the longest matching ``rule`` and its ``rule_verdict`` (null if none)."""
    host, path = (
        null_to_empty(regexp_extract("url", _HOST_AND_PATH, group)) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = [
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted_rules
    ]
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    return parts.select(
        "*", best_match[0].alias("rule"), best_match[1].alias("rule_verdict")
    )


def count_page_words(pages: DataFrame) -> DataFrame:
    """Count words across all pages after stripping HTML markup."""
    return count_words(
        ensure_parallelism(pages.select("html")).select(
            regexp_replace("html", _MARKUP, " ").alias("text")
        )
    )


def _url_part_key(field: Column, value: Column) -> Column:
    """Hash a host or path into a fixed-length join key."""
    return unhex(md5(concat(field, value)))


def _tokenize_url_parts(
    urls: DataFrame, word_counts: DataFrame, store: Materializer
) -> DataFrame:
    """Return each ``word`` of each distinct host or path, with the allowed and blocked page counts for that ``part``."""
    unpivoted = urls.unpivot("rule_verdict", list(_FIELDS), "field", "value")
    verdict_counts = [
        count_if(col("rule_verdict") == verdict).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    parts = (
        unpivoted.groupBy("field", "value")
        .agg(*verdict_counts)
        .withColumn("part", _url_part_key(col("field"), col("value")))
    )
    part_columns = ("part", "field", ALLOW, BLOCK)
    names = store(
        store(parts).select(
            *part_columns,
            posexplode(extract_names(col("value"))).alias("place", "name"),
        )
    )
    segmented = salted_join(
        names, store(segment_names(names, word_counts, store)), ["name"], "part"
    )
    return segmented.select(
        *part_columns, "place", posexplode("words").alias("place_in_name", "word")
    )


def _word_log_likelihood_ratios(
    tokens: DataFrame, smoothing: float, store: Materializer
) -> DataFrame:
    """Return the blocked-to-allowed log-likelihood ratio for each ``field`` and ``word`` in rule-labeled URLs."""
    counts = tokens.groupBy("field", "word").agg(
        F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK)
    )
    counts = store(counts.filter(col(ALLOW) + col(BLOCK) > 0))
    totals = counts.select(
        [F.sum(col(verdict) + smoothing).alias(verdict) for verdict in (ALLOW, BLOCK)]
    ).first()
    allow_likelihood, block_likelihood = (
        (col(verdict) + smoothing) / (totals[verdict] or 1)
        for verdict in (ALLOW, BLOCK)
    )
    return counts.select(
        "field", "word", log(block_likelihood / allow_likelihood).alias("evidence")
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    word_counts: DataFrame | None = None,
    smoothing: float = 1.0,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``block_probability`` and ``host_words`` per row.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path
    from there to ``?`` or ``#``. Both are empty for a null ``url`` or one without ``://``. Among rules of
    equal length, block rules take precedence. If no rule matches, a page is blocked when its probability
    is strictly above ``block_threshold``; the probability is 0.5 if the rules label no pages. Every row
    is classified, and counts as an example, regardless of its id. Empty input returns no rows.
    ``word_counts`` (``word``, ``count``) drives the segmentation, and defaults to counts from the pages' ``html``.
    """
    with workspace(pages.sparkSession) as store:
        urls = store(apply_rules(pages, rules))
        tokens = store(
            _tokenize_url_parts(
                urls,
                count_page_words(pages) if word_counts is None else word_counts,
                store,
            )
        )
        scored_tokens = salted_join(
            tokens,
            _word_log_likelihood_ratios(tokens, smoothing, store),
            ["field", "word"],
            "part",
            "left",
        )
        words = sort_array(collect_list(struct("place", "place_in_name", "word")))[
            "word"
        ]
        # Sum as decimals so the result does not depend on row order.
        log_ratio_sum = F.sum(col("evidence").cast("decimal(28, 12)")).cast("double")
        scores = store(
            scored_tokens.groupBy("part").agg(
                log_ratio_sum.alias("evidence"), concat_ws(" ", words).alias("words")
            )
        )

        verdict_counts = dict(urls.groupBy("rule_verdict").count().collect())
        log_odds = lit(
            math.log(
                (verdict_counts.get(BLOCK, 0) + smoothing)
                / (verdict_counts.get(ALLOW, 0) + smoothing)
            )
        )
        for field in _FIELDS:
            field_scores = scores.toDF("part", f"{field}_evidence", f"{field}_words")
            keyed_urls = urls.withColumn("part", _url_part_key(lit(field), col(field)))
            urls = store(
                salted_join(keyed_urls, field_scores, ["part"], "page_id", "left").drop(
                    "part"
                )
            )
            log_odds += zeroifnull(f"{field}_evidence")

        probability = F.round(1 / (1 + exp(-log_odds)), 6)
        verdict = coalesce(
            "rule_verdict", when(probability > block_threshold, BLOCK).otherwise(ALLOW)
        )
        result_columns = {
            "verdict": verdict,
            "block_probability": probability,
            "host_words": null_to_empty("host_words"),
        }
        return materialize(
            urls.withColumns(result_columns).select(
                "page_id", *_FIELDS, "rule", *result_columns
            )
        )
