"""Batch encoding of texts into token ids with a ``tokenizers`` vocabulary.

Most words in a corpus are repeats, so texts are split into fragments at boundaries that no
token spans, and each worker caches the token ids per fragment. On a cache miss, a fragment
that is a single plain word goes directly to the tokenizer's model, as it needs no further splitting.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from framelytics.llm.arrays import (
    binary_column,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

# Token ids are passed between operators as binary columns of this dtype.
ID_TYPE = np.dtype("<u4")

MAX_VOCABULARY_BYTES = 256 << 20
_REMEMBERED_FRAGMENTS = 800_000
_MAX_CACHED_LENGTH = 32

# Latin and Cyrillic letters whose normalization does not depend on which of them are adjacent.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+")
_PLAIN_CHARACTERS = [" ", *filter(_PLAIN_WORD.fullmatch, map(chr, range(ord("я") + 1)))]

# Normalizers and pre-tokenizers for which encoding by fragment is known to match encoding the whole text.
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_SPLITTABLE_PIPELINES = (
    (None, _BYTE_LEVEL),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                _COLLAPSE_WHITESPACE,
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
        },
    ),
)
# UTF-8 leading bytes of non-ASCII whitespace and of special tokens.
_UNSAFE_AFTER_SPACE = b"\xc2\xe1\xe2\xe3<"
# Word delimiters, excluding characters used in special tokens.
_DELIMITERS = {*string.punctuation, "\n"} - set("<>|_/")
_IS_DELIMITER = np.isin(np.arange(256), list(map(ord, _DELIMITERS)))


def _is_splittable(definition: dict) -> bool:
    def is_simple_special_token(token: dict) -> bool:
        content = token["content"]
        has_match_options = (
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or token["normalized"]
        )
        return (
            content.startswith("<")
            and not has_match_options
            and not set(content) & {" ", *_DELIMITERS}
        )

    pipeline = definition["normalizer"], definition["pre_tokenizer"]
    return pipeline in _SPLITTABLE_PIPELINES and all(
        map(is_simple_special_token, definition["added_tokens"])
    )


def _fragment_starts(data: np.ndarray) -> np.ndarray:
    """Mark boundaries before a word's leading space, between a letter and a delimiter, and between a single newline and a letter."""
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_safe_nonspace = data > 0x20
    for byte in _UNSAFE_AFTER_SPACE:
        is_safe_nonspace &= data != byte
    boundaries = np.zeros(data.size + 1, bool)
    boundaries[:-2] = (data[:-1] == 0x20) & is_safe_nonspace[1:]
    boundaries[1:-1] |= is_letter[:-1] & _IS_DELIMITER.take(data[1:])
    boundaries[2:-1] |= (
        is_safe_nonspace[:-2]
        & (data[:-2] < 0x7F)
        & (data[1:-1] == ord("\n"))
        & is_letter[2:]
    )
    return boundaries


def _pretokenize_character(tokenizer: Tokenizer, character: str) -> str:
    """Normalize and pre-tokenize one character of a plain word into input for the tokenizer's model."""
    normalized = (
        tokenizer.normalizer.normalize_str(character)
        if tokenizer.normalizer
        else character
    )
    return "".join(
        part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
    )


class _Encoder:
    def __init__(self, definition: str, literal_markers: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = literal_markers
        self._divisible = _is_splittable(json.loads(definition))
        self._model = self._tokenizer.model
        self._spellings = {
            ord(c): _pretokenize_character(self._tokenizer, c)
            for c in _PLAIN_CHARACTERS
            if self._divisible
        }
        self._known: dict[str, bytes] = {}

    def _learn(self, fragment: str) -> bytes:
        if self._divisible and _PLAIN_WORD.fullmatch(fragment):
            ids = [
                token.id
                for token in self._model.tokenize(fragment.translate(self._spellings))
            ]
        else:
            ids = self._tokenizer.encode_batch_fast(
                [fragment], add_special_tokens=False
            )[0].ids
        packed = array("I", ids).tobytes()
        if len(fragment) <= _MAX_CACHED_LENGTH:
            self._known[fragment] = packed
        return packed

    def _ids_of(self, fragments: list[str]) -> list[bytes]:
        if len(self._known) > _REMEMBERED_FRAGMENTS:
            # Evict the newest entries, since the fragments cached first tend to be the most frequent.
            self._known = dict(
                islice(self._known.items(), _REMEMBERED_FRAGMENTS * 3 // 4)
            )
        cached_ids = list(map(self._known.get, fragments))
        return [
            self._learn(fragment) if ids is None else ids
            for fragment, ids in zip(fragments, cached_ids)
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        boundaries = (
            _fragment_starts(data) if self._divisible else np.zeros(data.size + 1, bool)
        )
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        fragments = (
            binary_column(data, boundaries).view(pa.string()).dictionary_encode()
        )
        encoded_fragments = self._ids_of(
            fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        id_bytes, byte_offsets = get_bytes_and_offsets(
            pa.array(encoded_fragments, pa.large_binary())
        )
        fragment_indices = fragments.indices.to_numpy()
        starts = byte_offsets // 4
        lengths = np.diff(starts)[fragment_indices]
        ids = id_bytes.view(np.uint32)[concat_ranges(starts[fragment_indices], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )


_get_cached_encoder = lru_cache(maxsize=1)(_Encoder)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and the end-of-document token id."""

    definition: Broadcast
    end_id: int
    literal_markers: bool = False

    @classmethod
    def from_file(
        cls,
        spark: SparkSession,
        path: str | Path,
        end_id: int,
        literal_markers: bool = False,
    ) -> Vocabulary:
        """Load and broadcast a ``tokenizers`` JSON file, which only needs to exist on the driver.

        With ``literal_markers``, special token strings within a text are encoded as ordinary text.
        """
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        return cls(
            spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8")),
            end_id,
            literal_markers,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and each text's offset into them."""
        ids, offsets = _get_cached_encoder(
            self.definition.value, self.literal_markers
        ).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id).astype(
            ID_TYPE, copy=False
        ), offsets + np.arange(offsets.size)


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)
