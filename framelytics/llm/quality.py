"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from framelytics.llm.corpus import let, null_to_empty, select_texts
from framelytics.llm.words import WORD_PATTERN
from framelytics.runtime import ensure_parallelism

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# Common function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a an in is that it for was on with as be by are this at from or have not
    der die das und den von zu sich mit auf des für ist im nicht dem ein eine
    de la le et les en un du une que pour est par avec qui dans sur pas au
    el y los las se del por con no una su para es al lo
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Passes if ``count``, divided by the count ``per`` if one is named, is from ``low`` to ``high``.

    A ratio of nothing passes.
    """

    name: str
    count: str
    per: str | None = None
    low: float = 0
    high: float = float("inf")

    def fails(self, counts: Column) -> Column:
        value = try_divide(counts[self.count], counts[self.per] if self.per else lit(1))
        return coalesce(~value.between(self.low, self.high), lit(False))


TOO_SHORT = QualityRule("too_short", "n_words", low=20)
REPEATED_WORDS = QualityRule(
    "repeated_words", "n_repeat_words", per="n_words", high=0.3
)
QUALITY_RULES = (
    TOO_SHORT,
    REPEATED_WORDS,
    QualityRule("word_length", "word_chars", per="n_words", low=2, high=12),
    QualityRule("symbols", "n_symbols", per="n_words", high=0.25),
    QualityRule("stop_words", "n_stop_words", per="n_words", low=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    QualityRule("capitals", "n_capitals", per="word_chars", high=0.4),
)


def _count_covered(starts: Column) -> Column:
    """How many words the windows at the ascending ``starts`` cover."""
    added = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(added, lit(0), lambda total, words: total + words)


def _count_repeat_words(words: Column) -> Column:
    """The words in windows that occur twice or more. Only texts that have such a window pay for sorting."""

    def recurring_starts(in_order: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(in_order, i - 1)["window"], get(in_order, i + 1)["window"]
            )

        return sort_array(F.filter(in_order, has_twin)["start"])

    def count(windows: Column) -> Column:
        numbered = transform(
            windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
        )
        covered = let(let(sort_array(numbered), recurring_starts), _count_covered)
        return when(size(array_distinct(windows)) == size(windows), 0).otherwise(
            covered
        )

    firsts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    windows = transform(
        firsts, lambda first: concat_ws(" ", F.slice(words, first, REPEAT_WINDOW))
    )
    return when(size(words) > REPEAT_WINDOW, let(windows, count)).otherwise(0)


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """A struct of the counts that thresholds can name. Only lines that hold a word count as lines."""

    def count(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(
                F.filter(words, lambda word: _is_in_word_list(word, stop_words))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(words),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words, lambda words: let(all_lines, lambda lines: count(words, lines))
    )


def _is_in_word_list(word: Column, listed: Sequence[str]) -> Column:
    """Whether ``word`` is listed, in any usual case and with any one stop after it. One lookup decides."""
    cased = {
        form for entry in listed for form in (entry, entry.capitalize(), entry.upper())
    }
    return word.isin(sorted(form + stop for form in cased for stop in ("", ",", ".")))


def _evaluate_rules(
    text: Column, thresholds: Sequence[QualityRule], stop_words: Sequence[str]
) -> Column:
    def judge(counts: Column) -> Column:
        failed = array(*(when(rule.fails(counts), rule.name) for rule in thresholds))
        return counts.withField(
            "failed_rules", array_compact(failed.cast("array<string>"))
        )

    return let(text_counts(text, stop_words), judge)


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Per row: ``doc_id``, the counts of ``text_counts``, the names of the ``failed_rules``, and ``kept``.

    Words are split at ASCII white space, and a null text has none. A value exactly on a threshold
    passes. Each row is judged alone, whatever its id, and an empty table gives no rows.
    """
    judged = ensure_parallelism(select_texts(docs)).select(
        "doc_id", inline(array(_evaluate_rules(col("text"), thresholds, stop_words)))
    )
    return judged.withColumn("kept", size("failed_rules") == 0)


def filter_by_quality(
    docs: DataFrame,
    thresholds: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns."""
    return docs.filter(
        size(
            _evaluate_rules(null_to_empty("text"), thresholds, stop_words)[
                "failed_rules"
            ]
        )
        == 0
    )
