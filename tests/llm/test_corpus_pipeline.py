import numpy as np
import pytest

import corpus_pipeline
from tests.comparing import in_order, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    reference_token_ids,
    plain_tokenizer,
    generate_words,
    table,
)


def generate_article_words(seed, n_words=200):
    return [
        word if i % 4 else "the" for i, word in enumerate(generate_words(seed, n_words))
    ]


def run_pipeline(spark, data_dir, rows, benchmark_rows):
    docs = table(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, benchmark_rows, "item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return collect_dicts(corpus_pipeline.run(spark, str(data_dir)))


def test_pipeline_applies_all_stages(spark, tmp_path):
    benchmark_words = generate_article_words(1, 30)
    # The credential below is a dummy test value.
    texts = {
        1: generate_article_words(2),
        2: apply_random_edits(generate_article_words(2), 2, 0),
        3: generate_article_words(3) + benchmark_words,
        4: [*generate_article_words(4), "password=madeup1"],
        5: generate_article_words(5, 30_000),
        6: [f"{word}###" for word in generate_article_words(6)],
        None: generate_article_words(7),
    }
    texts = {doc_id: " ".join(words) for doc_id, words in texts.items()}
    rows = [*texts.items(), (1, texts[1]), *enumerate(EDGE_CASE_TEXTS, 10)]
    packed_rows = sorted(
        run_pipeline(
            spark, tmp_path, rows, [(0, " ".join(benchmark_words)), (1, None)]
        ),
        key=lambda row: row["piece"],
    )

    def decode_document(doc_id):
        token_ids = np.frombuffer(
            b"".join(row["ids"] for row in packed_rows if row["doc_id"] == doc_id),
            "<u4",
        )
        return plain_tokenizer("byte_bpe_50k.json").decode(token_ids[:-1].tolist())

    expected = {
        1: texts[1],
        4: texts[4].replace("password=madeup1", "[REDACTED]"),
        5: texts[5],
        None: texts[None],
    }
    assert {
        doc_id: decode_document(doc_id)
        for doc_id in {row["doc_id"] for row in packed_rows}
    } == expected


def make_edge_case_rows():
    """Return rows covering duplicate texts, a duplicate row, a long text, null ids, and null or empty texts."""
    duplicate_text, long_text, null_id_text = (
        " ".join(words)
        for words in (
            generate_article_words(1),
            generate_article_words(2, 30_000),
            generate_article_words(3),
        )
    )
    return [
        (1, duplicate_text),
        (1, duplicate_text),
        (2, duplicate_text),
        (3, long_text),
        (None, null_id_text),
        (None, None),
        (4, None),
        (5, ""),
    ]


def make_edge_case_df(spark):
    null_columns = (
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
    )
    return table(spark, make_edge_case_rows()).selectExpr("*", *null_columns)


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_rules", {5, 6, 7}),
        ("ngram_jaccard_join", {1, 2}),
        ("benchmark_decontamination", {4}),
        ("secret_scans", set()),
    ],
)
def test_filter_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, dropped):
    benchmark_rows = [
        (0, " ".join(generate_article_words(3, 30))),
        (1, None),
        (None, ""),
    ]
    table(spark, benchmark_rows, "item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs = make_edge_case_df(spark)
    filtered_docs = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert filtered_docs.dtypes == docs.dtypes
    assert collect_sorted_tuples(filtered_docs, "doc_id", "text") == in_order(
        row for i, row in enumerate(make_edge_case_rows()) if i not in dropped
    )


def test_packing_stage_handles_edge_cases_in_isolation(spark, tmp_path):
    packed_rows = collect_dicts(
        corpus_pipeline.pack_sequences(spark, make_edge_case_df(spark), str(tmp_path))
    )
    expected = reference_token_ids(
        "byte_bpe_50k.json", [text for _, text in make_edge_case_rows()], end_id=0
    )
    assert sorted(
        np.frombuffer(b"".join(row["ids"] for row in packed_rows), "<u4")
    ) == sorted(np.concatenate(expected))


def test_empty_tables(spark, tmp_path):
    assert not run_pipeline(spark, tmp_path, [], [])
