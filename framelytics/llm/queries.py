"""Queries that run each operator with production settings, as ``query(spark, data_dir)`` over Parquet tables.

Texts, spans and ids are reported as checksums, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from framelytics.llm.decontamination import Decontaminator
from framelytics.llm.jaccard import JaccardJoin
from framelytics.llm.language import fit_language_model
from framelytics.llm.packing import pack_documents
from framelytics.llm.quality import REPEATED_WORDS, TOO_SHORT, evaluate_quality
from framelytics.llm.secrets import GENERIC_RULES, find_secrets
from framelytics.llm.substrings import SubstringDedup
from framelytics.llm.token_files import read_token_corpus, write_token_corpus
from framelytics.llm.tokens import ID_TYPE, Vocabulary, vocabulary_path
from framelytics.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from framelytics.runtime import temp_folder

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_packing_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    return Vocabulary.from_file(
        spark, vocabulary_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    packed_df = pack_documents(
        read_table(spark, data_dir), load_packing_vocabulary(spark, tokenizer_dir)
    )
    return packed_df.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality result. ``base_failed`` means too short or too repetitive."""
    return evaluate_quality(read_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap(
            "failed_rules", lit([TOO_SHORT.name, REPEATED_WORDS.name])
        ).alias("base_failed"),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a checksum for the generic kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The ``held_out`` quarter of the documents is excluded from training."""
    docs = read_table(spark, data_dir)
    held_out = expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    predictions_df = fit_language_model(docs.filter(~held_out)).predict(docs)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain a benchmark item."""
    return Decontaminator().flag(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and summarize each document."""
    vocabulary = Vocabulary.from_file(
        spark, vocabulary_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    output_dir = str(temp_folder(spark, "tokens"))
    write_token_corpus(read_table(spark, data_dir), vocabulary, output_dir)
    n_tokens_expr = f"length(ids) div {ID_TYPE.itemsize} AS n_tokens"
    return read_token_corpus(spark, output_dir).selectExpr(
        "doc_id", "start", n_tokens_expr, "crc32(ids) AS ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    return JaccardJoin().groups(read_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans and return each document's word counts and remaining-text checksum."""
    deduplicated_df = SubstringDedup().apply(read_table(spark, data_dir))
    return deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )
