"""Small synthetic corpora and related test helpers."""

import random
import re
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from framelytics.llm.tokens import vocabulary_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One",
    "12 34 !!",
    "a\x00b \x1c c\x85d\u00a0e\u2003f",
    "Ünï İstanbul ΟΔΟΣ ΟΔΟΣ.Α 日本語 😀 e\u0301",
    "it's  they'll\n\nNext.\nLine ,  .\n <|endoftext|> end ",
    "x" * 3000,
    "echo " * 300,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "chunk key row spans place queries n_words kept length ids start salt rank block score leaky part host rule"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def apply_random_edits(words, n_edits, seed):
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return words


def assign_doc_ids(texts):
    """Return (doc_id, text) rows with sparse, unordered ids that may be negative."""
    ids = random.Random(0).sample(range(-50, 5 * len(texts)), len(texts))
    return [
        (n * 1_000_000_007, text if not isinstance(text, list) else " ".join(text))
        for n, text in zip(ids, texts)
    ]


def table(spark, rows, *columns):
    """Build a DataFrame with an integer id, string columns, and extras that collide with internal column names."""
    columns = columns or ("doc_id", "text")
    schema = pa.schema(
        [(columns[0], pa.int64()), *((name, pa.string()) for name in columns[1:])]
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    )
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES.split(), "with.dot"]
        ),
    )


def read_sample_rows(data_dir, name="documents", columns=("doc_id", "text")):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


@cache
def plain_tokenizer(name):
    return Tokenizer.from_file(str(vocabulary_path(name)))


def reference_token_ids(name, texts, end_id):
    encodings = plain_tokenizer(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))
