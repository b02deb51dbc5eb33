import hashlib
import random

import pytest

from framelytics.llm import queries
from framelytics.llm.substrings import SubstringDedup
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    assign_doc_ids,
    generate_words,
    read_sample_rows,
    table,
    split_words,
)


def reference_dedup(rows, window_size):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        yield doc_id, len(words), removed_positions, " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def make_edge_case_corpus():
    rng = random.Random(1)
    source = generate_words(1, 300)
    long_doc = generate_words(2, 40_000)
    starts = [rng.randrange(250) for _ in range(60)]
    excerpt_docs = [
        [
            *generate_words(10 + i, i),
            *source[start : start + rng.randrange(15, 50)],
            "end",
        ]
        for i, start in enumerate(starts)
    ]
    periodic_docs = [
        generate_words(period, period) * (45 // period + 1)
        for period in (1, 2, 7, 10, 11, 19, 20, 21)
    ]
    small_vocab_docs = [[rng.choice("aaaaab") for _ in range(200)] for _ in range(10)]
    long_word_docs = [["z" * 50_000, *generate_words(3, 19)]] * 2
    special_cases = [
        "\t \n".join(source[:30]),
        " ".join(source[:30]).upper(),
        ["solo"] * 21,
    ]
    texts = [
        *excerpt_docs,
        *periodic_docs,
        *small_vocab_docs,
        *long_word_docs,
        *special_cases,
        long_doc,
        apply_random_edits(long_doc, 40, 1),
        *EDGE_CASE_TEXTS * 2,
    ]
    return assign_doc_ids(texts)


@pytest.mark.parametrize(
    "dedup",
    [
        SubstringDedup(),
        SubstringDedup(chunk_bytes=20_000, automaton_words=60),
        SubstringDedup(chunk_bytes=50_000, fan_out=1),
        SubstringDedup(3),
        SubstringDedup(2),
    ],
)
def test_matches_brute_force(spark, dedup):
    rows = make_edge_case_corpus()
    result = sorted(
        collect_dicts(dedup.apply(table(spark, rows))), key=lambda row: row["doc_id"]
    )
    for row, (doc_id, n_words, removed_positions, kept_text) in zip(
        result, reference_dedup(rows, dedup.window), strict=True
    ):
        assert (row["doc_id"], row["n_words"], row["n_removed"]) == (
            doc_id,
            n_words,
            len(removed_positions),
        )
        assert {
            i for span in row["removed"] for i in range(span["start"], span["end"])
        } == removed_positions
        assert row["kept_text"] == kept_text


def test_sample_corpus_matches_brute_force(spark, data_dir):
    expected = [
        (
            doc_id,
            n_words,
            len(removed_positions),
            hashlib.sha256(kept_text.encode()).hexdigest(),
        )
        for doc_id, n_words, removed_positions, kept_text in reference_dedup(
            read_sample_rows(data_dir), 20
        )
    ]
    assert collect_sorted_tuples(queries.repeated_passages(spark, data_dir)) == expected


def test_deduplicates_by_doc_id_and_drops_null_ids(spark):
    docs = table(
        spark, [(1, "a b c"), (1, "a b c"), (1, None), (None, "d e"), (2, "d e b c")]
    )
    assert collect_sorted_tuples(
        SubstringDedup(2).apply(docs), "doc_id", "kept_text"
    ) == [(1, "a b c"), (2, "d e")]


def test_handles_empty_input(spark):
    assert not collect_dicts(SubstringDedup().apply(table(spark, [])))
