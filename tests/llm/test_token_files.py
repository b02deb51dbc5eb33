import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from framelytics.llm import queries
from framelytics.llm.patched_blocks import HEADER, decode_blocks, encode_blocks
from framelytics.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_corpus,
    write_file,
    write_token_corpus,
)
from framelytics.llm.tokens import Vocabulary, vocabulary_path
from tests.comparing import in_order, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assign_doc_ids,
    reference_token_ids,
    generate_words,
    read_sample_rows,
    table,
)

TOKENIZER_FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.from_file(spark, vocabulary_path(TOKENIZER_FILE), end_id=2)


def reference_tokenized_corpus(rows):
    rows, start = in_order(rows), 0
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids(TOKENIZER_FILE, [text for _, text in rows], 2)
    ):
        yield doc_id, start, np.array(token_ids, "<u4").tobytes()
        start += len(token_ids)


@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 200)), max_size=6),
    st.sampled_from([0, 50, 90, 100]),
)
@settings(deadline=None)
def test_blocks_round_trip(segments, percentile):
    rng = np.random.default_rng(0)
    token_ids = np.array(
        [
            token
            for bit_width, count in segments
            for token in rng.integers(0, 1 << bit_width, count)
        ],
        "<u4",
    )
    data, offsets = encode_blocks(token_ids, percentile)
    assert (
        decode_blocks(data, offsets[:-1])[: token_ids.size].tolist()
        == token_ids.tolist()
    )


def test_outliers_do_not_increase_block_bit_width():
    token_ids = 40_000 + np.arange(128) % 8
    token_ids[[3, 77]] = 2**32 - 1
    data, _ = encode_blocks(token_ids)
    assert data[: HEADER.itemsize].view(HEADER).tolist() == [(40_000, 3, 2, 4)]
    assert data.size == HEADER.itemsize + 3 * 16 + 2 * (1 + 4)


def test_token_file_supports_range_reads():
    token_ids = np.random.default_rng(0).integers(0, 50_000, 1000).astype("<u4")
    sink = pa.BufferOutputStream()
    batches = [
        (pa.array([4, None]), token_ids[:300], np.array([0, 1, 300])),
        (pa.array([9]), token_ids[300:], np.array([0, 700])),
    ]
    write_file(sink, iter(batches), file_tokens=10_000, percentile=90)
    content = sink.getvalue()
    token_file = TokenFile(pa.BufferReader(content))
    assert (token_file.doc_ids.to_pylist(), token_file.doc_offsets.tolist()) == (
        [4, None, 9],
        [0, 1, 300, 1000],
    )
    for start, stop in [(0, 0), (0, 1000), (127, 129), (128, 256), (999, 1000)]:
        assert token_file.read(start, stop).tolist() == token_ids[start:stop].tolist()
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(content[:-1]))


def test_edge_case_documents_round_trip_ignoring_files_not_in_manifest(
    spark, tmp_path, vocabulary
):
    output_dir = tmp_path / "token corpus"
    rows = [
        *assign_doc_ids(
            [*EDGE_CASE_TEXTS, generate_words(1, 200_000, 50), " " * 2_000_000]
        ),
        (3, "b"),
        (3, "a"),
        (3, "a"),
        (None, "c"),
    ]
    write_token_corpus(table(spark, rows), vocabulary, str(output_dir), file_tokens=10)
    assert read_manifest(spark, str(output_dir)).count() > 1
    shutil.copy(
        next(output_dir.glob("*.pfor")), output_dir / "tokens-of-a-failed-attempt.pfor"
    )
    assert collect_sorted_tuples(read_token_corpus(spark, str(output_dir))) == list(
        reference_tokenized_corpus(rows)
    )
    with pytest.raises(FileExistsError):
        write_token_corpus(table(spark, rows), vocabulary, str(output_dir))


def test_sample_corpus_round_trips(spark, data_dir):
    expected = [
        (doc_id, start, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for doc_id, start, token_bytes in reference_tokenized_corpus(
            read_sample_rows(data_dir)
        )
    ]
    assert collect_sorted_tuples(queries.stored_tokens(spark, data_dir)) == expected


def test_handles_empty_input(spark, tmp_path, vocabulary):
    write_token_corpus(table(spark, []), vocabulary, str(tmp_path))
    assert not collect_dicts(read_token_corpus(spark, str(tmp_path)))
