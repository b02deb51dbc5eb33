"""Compressed binary storage for a tokenized corpus, with random access by token offset for training.

A corpus is a directory of files and a Parquet ``manifest`` that lists them in order. Each file has
the following layout, with all numbers stored as 64-bit little-endian integers:

    blocks        the token ids, see ``patched_blocks``
    block index   the byte offset of each block, then the end offset of the last block
    doc offsets   the token offset of each document, then the total token count
    doc ids       one per document, then one byte per document that is 1 if its id is null
    trailer       the block count, the document count, and the magic bytes ``PFORTOK1``
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain, count
from urllib.parse import unquote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from framelytics.llm.arrays import binary_column, lengths_to_offsets, iter_row_ranges
from framelytics.llm.corpus import split_batches, select_texts, workspace
from framelytics.llm.files import create_file, open_file
from framelytics.llm.patched_blocks import (
    IDS_PER_BLOCK,
    PERCENTILE,
    decode_blocks,
    encode_blocks,
)
from framelytics.llm.tokens import ID_TYPE, Vocabulary
from framelytics.operators.scans import sum_before
from framelytics.runtime import ship_library, write_parquet
from framelytics.sources.paths import SharedPath

FILE_TOKENS = 1 << 26

_MAGIC = b"PFORTOK1"
_TRAILER = struct.Struct("<qq8s")
_TOKENS_PER_READ = 1 << 19
_FILE_STATS_SCHEMA = (
    "part int, number int, file string, n_docs bigint, n_tokens bigint, n_bytes bigint"
)

# Document ids, concatenated token ids, and each document's offset into the token ids.
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_file(
    out: pa.NativeFile,
    batches: Iterator[EncodedBatch],
    file_tokens: int,
    percentile: int,
) -> dict[str, int]:
    """Write ``batches`` until they are exhausted or the file reaches ``file_tokens``, and return the file statistics."""
    doc_id_batches = []
    doc_lengths = []
    block_sizes = []

    def write_blocks(token_ids: np.ndarray) -> None:
        data, offsets = encode_blocks(token_ids, percentile)
        out.write(data)
        block_sizes.append(np.diff(offsets))

    pending, n_tokens = np.zeros(0, ID_TYPE), 0
    for doc_ids, token_ids, offsets in batches:
        doc_id_batches.append(doc_ids)
        doc_lengths.append(np.diff(offsets))
        n_tokens += token_ids.size
        full_blocks, pending = np.split(
            np.append(pending, token_ids),
            [(pending.size + token_ids.size) // IDS_PER_BLOCK * IDS_PER_BLOCK],
        )
        write_blocks(full_blocks)
        if n_tokens >= file_tokens:
            break
    write_blocks(pending)

    doc_ids = pa.concat_arrays(doc_id_batches)
    block_index = lengths_to_offsets(np.concatenate(block_sizes))
    for section in (
        block_index,
        lengths_to_offsets(np.concatenate(doc_lengths)),
        doc_ids.fill_null(0).to_numpy(),
    ):
        out.write(section.astype("<i8").tobytes())
    out.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
    out.write(_TRAILER.pack(block_index.size - 1, len(doc_ids), _MAGIC))
    return {"n_docs": len(doc_ids), "n_tokens": n_tokens, "n_bytes": out.tell()}


class TokenFile:
    """Random-access reader for a token file. Reads only the blocks that cover the requested range."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = file.size() - _TRAILER.size
        n_blocks, n_docs, magic = (
            _TRAILER.unpack(file.read_at(_TRAILER.size, trailer_offset))
            if trailer_offset >= 0
            else (0, 0, b"")
        )
        if magic != _MAGIC:
            raise ValueError("not a whole token file")
        n_values = n_blocks + 2 * n_docs + 2
        footer = file.read_at(
            8 * n_values + n_docs, trailer_offset - 8 * n_values - n_docs
        )
        values = np.frombuffer(footer, "<i8", n_values)
        self._block_index, self.doc_offsets, doc_ids = np.split(
            values, [n_blocks + 1, n_values - n_docs]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(footer, bool, offset=8 * n_values)
        )
        self._file = file

    def read(self, start: int, stop: int) -> np.ndarray:
        if not 0 <= start <= stop <= self.doc_offsets[-1]:
            raise IndexError(f"the file has no tokens from {start} to {stop}")
        offsets = self._block_index[
            start // IDS_PER_BLOCK : -(-stop // IDS_PER_BLOCK) + 1
        ]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return decode_blocks(data, offsets[:-1] - offsets[0])[start % IDS_PER_BLOCK :][
            : stop - start
        ]


def write_token_corpus(
    docs: DataFrame,
    vocabulary: Vocabulary,
    directory: str,
    file_tokens: int = FILE_TOKENS,
    percentile: int = PERCENTILE,
) -> None:
    """Tokenize ``docs`` into a new corpus in ``directory``, in ascending order of ``doc_id``.

    A null or empty text is encoded as just the end id. Every row is written: null ids sort first, and
    ties are broken by text. Empty input produces a corpus with no token files. File names are unique
    per task attempt and the manifest is written last, so a failed task can only leave orphan files
    that the manifest does not reference.
    """
    target = SharedPath(docs.sparkSession, directory)
    if (target / "manifest").exists():
        raise FileExistsError(f"{directory} holds a corpus already")
    target.make_folder()
    base_uri = unquote(target.uri())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded_batches = (
            (batch["doc_id"], *vocabulary.encode(batch["text"]))
            for batch in split_batches(batches)
        )
        for file_index, first_batch in zip(count(), encoded_batches):
            file_name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid4().hex}.pfor"
            with create_file(f"{base_uri}/{file_name}") as out:
                stats = write_file(
                    out, chain([first_batch], encoded_batches), file_tokens, percentile
                )
            entry = {
                "part": np.int32(partition_id),
                "number": np.int32(file_index),
                "file": file_name,
                **stats,
            }
            yield pa.RecordBatch.from_pylist([entry])

    with workspace(docs.sparkSession) as store:
        sorted_docs = (
            select_texts(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        files = store(sorted_docs.mapInArrow(write_partition, _FILE_STATS_SCHEMA))
        write_parquet(
            sum_before(files, ["part", "number"], "n_tokens", "start"),
            target / "manifest",
        )


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per corpus file, with its size and its global token offset as ``start``."""
    return spark.read.schema(f"{_FILE_STATS_SCHEMA}, start bigint").parquet(
        f"{directory}/manifest"
    )


def read_token_corpus(spark: SparkSession, directory: str) -> DataFrame:
    """Return each document's ``doc_id``, global token offset (``start``) and token ``ids`` of type ``ID_TYPE``."""
    ship_library(spark)
    base_uri = unquote(SharedPath(spark, directory).uri())

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{base_uri}/{entry['file']}") as file:
                reader = TokenFile(file)
                for start, stop in iter_row_ranges(
                    reader.doc_offsets, _TOKENS_PER_READ
                ):
                    offsets = reader.doc_offsets[start : stop + 1]
                    token_ids = binary_column(
                        reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    global_offsets = entry["start"] + offsets[:-1]
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[start:stop],
                            "start": global_offsets,
                            "ids": token_ids,
                        }
                    )

    files = read_manifest(spark, directory).select("file", "start")
    return files.repartition(max(files.count(), 1)).mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )
