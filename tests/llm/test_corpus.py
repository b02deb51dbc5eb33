from framelytics.llm.corpus import ChunkedCorpus
from framelytics.runtime import ship_library
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import get_executed_plan, table


def read_chunk_contents(corpus):
    return corpus.apply(
        lambda chunk: chunk.select(["doc_id", "text"]), "doc_id bigint, text string"
    )


def test_deduplicates_doc_ids_before_shuffle(spark):
    ship_library(spark)
    unique_rows = [(i, f"text {i}") for i in range(1, 40)]
    corpus = ChunkedCorpus(
        table(
            spark,
            [*[(0, "a" * 1000)] * 2000, (0, "b"), (0, None), (None, "c"), *unique_rows],
        ),
        1000,
    )
    assert collect_sorted_tuples(read_chunk_contents(corpus)) == [
        (0, "b"),
        *unique_rows,
    ]
    assert "partial_max(text" in get_executed_plan(read_chunk_contents(corpus))
    assert corpus.count == max(spark.sparkContext.defaultParallelism, 2)


def test_texts_with_distinct_ids_are_shuffled_once(spark):
    corpus = ChunkedCorpus(table(spark, [(i, f"text {i}") for i in range(40)]))
    assert get_executed_plan(read_chunk_contents(corpus)).count("Exchange") == 1
