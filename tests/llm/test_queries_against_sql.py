"""Compare Spark queries that have a SQL equivalent against DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from framelytics.llm import queries, queries_sql
from tests.comparing import assert_rows_equal, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, read_sample_rows


@pytest.fixture(scope="module")
def corpus_dir(data_dir, tmp_path_factory):
    """Return a directory with the sample documents, preceded by edge-case texts and a chain of near-duplicates."""
    near_duplicates = [
        " ".join(generate_words(1, 200)[start : start + 100])
        for start in range(0, 100, 10)
    ]
    extra_rows = [
        (-n, text) for n, text in enumerate([*EDGE_CASE_TEXTS * 2, *near_duplicates], 1)
    ]
    doc_ids, texts = zip(*extra_rows, *read_sample_rows(data_dir))
    output_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts}), output_dir / "documents.parquet"
    )
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.quality_verdicts, queries_sql.QUALITY_COUNTS, id="quality"
        ),
        pytest.param(
            queries.near_duplicate_groups,
            queries_sql.NEAR_DUPLICATE_GROUPS,
            id="near duplicates",
        ),
        pytest.param(
            queries.repeated_passages,
            queries_sql.REPEATED_PASSAGES,
            id="repeated passages",
        ),
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        expected = connection.sql(sql)
        assert_rows_equal(
            collect_sorted_tuples(query(spark, corpus_dir), *expected.columns),
            expected.fetchall(),
        )
