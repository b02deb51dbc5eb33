"""Word segmentation of concatenated names such as ``cheapflights``, using a unigram model and the Viterbi algorithm.

The vocabulary table grows with the corpus, so it is never broadcast. It is joined with the substrings
of the distinct names, so each name is scored only against the words it contains.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from framelytics.llm.corpus import Materializer
from framelytics.operators.skew import salted_join

# Maximum length of a hostname label. Longer runs of letters are split into multiple names.
MAX_NAME_LENGTH = 63

# An out-of-vocabulary word gets the probability of a word seen once, divided by this factor for each letter.
_UNKNOWN_LETTER_ODDS = 10


def extract_names(text: Column) -> Column:
    """Extract the lowercased runs of letters from ``text``."""
    return regexp_extract_all(lower(text), lit(rf"\p{{L}}{{1,{MAX_NAME_LENGTH}}}"), 0)


def count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct ``word`` in the ``text`` column with its ``count``."""
    return (
        texts.select(explode(extract_names(col("text"))).alias("word"))
        .groupBy("word")
        .count()
    )


def most_likely_words(name: str, counts: dict[str, int], total_count: int) -> list[str]:
    """Segment ``name`` to maximize the product of word probabilities. Ties favour a longer last word."""

    def compute_cost(word: str) -> float:
        neg_log_count = (
            -math.log(counts[word])
            if word in counts
            else len(word) * math.log(_UNKNOWN_LETTER_ODDS)
        )
        return math.log(total_count + 2) + neg_log_count

    best_splits = [(0.0, 0)]
    for stop in range(1, len(name) + 1):
        best_splits.append(
            min(
                (best_splits[start][0] + compute_cost(name[start:stop]), start)
                for start in range(stop)
            )
        )
    words, stop = [], len(name)
    while stop:
        words.append(name[best_splits[stop][1] : stop])
        stop = best_splits[stop][1]
    return words[::-1]


def segment_names(
    names: DataFrame, word_counts: DataFrame, materializer: Materializer
) -> DataFrame:
    """Segment each distinct ``name`` into ``words``."""
    names = materializer(names.select("name").distinct())
    word_counts = materializer(word_counts)
    total_count = word_counts.select(F.sum("count")).first()[0] or 0
    substrings = """flatten(transform(sequence(1, length(name)), first ->
        transform(sequence(1, length(name) - first + 1), size -> substring(name, first, size))))"""
    substrings_df = names.selectExpr(
        "name", f"explode(array_distinct({substrings})) AS word"
    )
    known_words = collect_list(
        when(col("count").isNotNull(), struct("word", "count"))
    ).alias("known")

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [
                most_likely_words(
                    name,
                    {entry["word"]: entry["count"] for entry in known_words.as_py()},
                    total_count,
                )
                for name, known_words in zip(batch["name"].to_pylist(), batch["known"])
            ]
            yield pa.record_batch(
                {"name": batch["name"], "words": pa.array(words, pa.list_(pa.string()))}
            )

    candidates_df = (
        salted_join(substrings_df, word_counts, ["word"], "name", "left")
        .groupBy("name")
        .agg(known_words)
    )
    return candidates_df.mapInArrow(segment_batches, "name string, words array<string>")
