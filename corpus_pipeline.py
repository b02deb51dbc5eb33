"""Pipeline that turns raw documents into packed training sequences using the ``framelytics.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. Its
output is written as Parquet to shared storage and read back as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from framelytics.llm.decontamination import Decontaminator
from framelytics.llm.jaccard import JaccardJoin
from framelytics.llm.packing import pack_documents
from framelytics.llm.quality import filter_by_quality
from framelytics.llm.queries import load_packing_vocabulary, read_table
from framelytics.llm.secrets import redact_secrets
from framelytics.runtime import materialize


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass every quality rule. Null and empty texts fail as too short; duplicates are kept."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Rows with a null id or no words are kept.

    Among rows that share an id, the one whose text sorts last is kept.
    """
    return JaccardJoin().keep_one_per_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept.

    Rows that share an id are kept or dropped together. Rows with a null id are evaluated individually.
    """
    return Decontaminator().drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids, checksum and packed position. Null text yields only the EOS id."""
    return pack_documents(docs, load_packing_vocabulary(spark)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. All but the last preserve columns; empty input yields empty output."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
