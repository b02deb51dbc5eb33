import random
from collections import Counter

from framelytics.llm import queries
from framelytics.llm.quality import QualityRule, evaluate_quality, filter_by_quality
from tests.comparing import in_order, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assign_doc_ids,
    get_executed_plan,
    generate_words,
    uses_python_udf,
    read_sample_rows,
    table,
    split_words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_readable_words(seed, n_words):
    return [
        word if i % 4 else "the" for i, word in enumerate(generate_words(seed, n_words))
    ]


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "a ", "b ", "#\n", "\n", "é\r\n"], k=n))
        for n in range(0, 150, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 8,
        "a " * 9,
        generate_words(1, 50_000) + generate_words(1, 500),
    ]
    rows = [*assign_doc_ids(texts), (1, "twice"), (1, "twice"), (None, "no id")]
    assert collect_sorted_tuples(
        evaluate_quality(table(spark, rows)), *COUNT_COLUMNS
    ) == in_order(reference_counts(*row) for row in rows)


def test_each_rule_rejects_only_violating_documents(spark):
    # The low-quality texts are synthetic.
    cases = [
        (generate_readable_words(1, 20), []),
        (generate_readable_words(1, 19), ["too_short"]),
        (generate_readable_words(2, 85) + generate_readable_words(2, 15), []),
        (
            generate_readable_words(2, 84) + generate_readable_words(2, 15),
            ["repeated_words"],
        ),
        (
            [
                word * 5 if word != "the" else word
                for word in generate_readable_words(3, 40)
            ],
            ["word_length"],
        ),
        ([f"{word} #" for word in generate_readable_words(4, 40)], ["symbols"]),
        (generate_words(5, 40), ["stop_words"]),
        ([*generate_readable_words(6, 90), "\nmenu" * 6], ["repeated_lines"]),
        (
            [
                word.upper().replace("W", "WWWWW")
                for word in generate_readable_words(7, 40)
            ],
            ["capitals"],
        ),
    ]
    docs = table(
        spark,
        [(i, " ".join(words)) for i, (words, _) in enumerate(cases)] + [(99, None)],
    )
    failed_rules = {
        row["doc_id"]: row["failed_rules"]
        for row in collect_dicts(evaluate_quality(docs))
    }
    assert failed_rules == {
        99: ["too_short"],
        **{i: rules for i, (_, rules) in enumerate(cases)},
    }
    assert filter_by_quality(docs).columns == docs.columns
    assert collect_sorted_tuples(filter_by_quality(docs), "doc_id") == [(0,), (2,)]
    assert collect_sorted_tuples(
        filter_by_quality(docs, [QualityRule("too_long", "n_words", high=19)]), "doc_id"
    ) == [(1,), (99,)]


def test_sample_corpus_matches_brute_force_and_labels(spark, data_dir):
    result = collect_sorted_tuples(
        queries.quality_verdicts(spark, data_dir), *COUNT_COLUMNS, "base_failed", "kept"
    )
    expected_counts = sorted(
        reference_counts(*row) for row in read_sample_rows(data_dir)
    )
    assert [row[:-1] for row in result] == [
        (*counts, counts[1] < 20 or 100 * counts[5] > 30 * counts[1])
        for counts in expected_counts
    ]
    labels = dict(read_sample_rows(data_dir, "labels", ("doc_id", "quality")))
    assert not any(base_failed and kept for *_, base_failed, kept in result)
    correct = [
        kept == labels[doc_id]
        for doc_id, *_, base_failed, kept in result
        if doc_id in labels and not base_failed
    ]
    assert sum(correct) >= 0.99 * len(correct)


def test_filter_uses_no_python_udf_or_shuffle(spark, data_dir):
    filtered_df = filter_by_quality(queries.read_table(spark, data_dir))
    assert not uses_python_udf(filtered_df) and "Exchange" not in get_executed_plan(
        filtered_df
    )


def test_handles_empty_input(spark):
    assert not collect_dicts(evaluate_quality(table(spark, [])))
