"""Language identification using string kernels.

The kernel counts the character n-grams, up to a maximum length, that two texts have in common, and is
normalized to 1 for identical texts. One-vs-rest kernel ridge regression is fitted in the span of a
few landmark texts (the Nystroem approximation).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    row_number,
)

from framelytics.llm.arrays import binary_column, get_bytes_and_offsets
from framelytics.llm.corpus import Materializer, map_texts, split_batches, workspace

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_LETTER = r"\p{L}"
_MATMUL_BATCH_SIZE = 32
_CHARACTERS_AT_ONCE = 1 << 18
_FITTING_TASKS = 16


@dataclass(frozen=True)
class NgramHasher:
    """Hashes the character n-grams of a lowercased text, of length 1 to ``longest``, to ``bits`` bits."""

    longest: int = 4
    bits: int = 16

    def _mark(self, text: str, present: np.ndarray) -> None:
        text = f" {text.lower()} "
        for start in range(0, len(text), _CHARACTERS_AT_ONCE):
            chunk = text[start : start + _CHARACTERS_AT_ONCE + self.longest - 1]
            code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(
                np.uint64
            )
            hashes = np.ones(code_points.size + 1, np.uint64)
            for length in range(self.longest):
                hashes = (hashes[:-1] + code_points[length:]) * 0x9E3779B97F4A7C15
                present[(hashes >> (64 - self.bits)).view(np.int64)] = True

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield boolean n-gram presence matrices in small batches, with one row per text."""
        for start in range(0, len(texts), _MATMUL_BATCH_SIZE):
            batch = texts[start : start + _MATMUL_BATCH_SIZE].to_pylist()
            present = np.zeros((len(batch), 1 << self.bits), bool)
            for text, row in zip(batch, present):
                self._mark(text, row)
            yield present

    def project(self, texts: pa.Array, directions: np.ndarray) -> np.ndarray:
        """Return the dot products of the texts' L2-normalized presence vectors with the rows of ``directions``."""
        products = [
            (rows.astype(np.float32) @ directions.T) / _norms(rows)
            for rows in self.presence(texts)
        ]
        return np.concatenate(products)


def _norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt([[np.count_nonzero(row)] for row in presence])


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A language classifier with one row of ``weights`` per language.

    Each row is the coefficient-weighted sum of the landmarks' presence vectors. A dot product with it
    equals the weighted sum of the kernels with all landmarks, at a fraction of the cost.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    spectrum: NgramHasher

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language, returning ``doc_id``, ``lang_pred`` and ``score``.

        ``score`` is the predicted language's fraction of the sum of positive regression outputs.
        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
        has no languages. Ties go to the language that sorts first. Each row is classified independently
        on its full text, regardless of its id. Empty input returns no rows.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(broadcast_model.value._label, batches)

        return map_texts(
            docs, predict_batches, "doc_id bigint, lang_pred string, score double"
        )

    def _label(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        best_idx = np.full(len(batch), len(self.languages))
        score = np.zeros(len(batch))
        has_letter = pc.match_substring_regex(batch["text"], _LETTER).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            outputs = self.spectrum.project(
                batch["text"].filter(has_letter), self.weights
            )
            clipped = outputs.clip(min=1e-9)
            best_idx[has_letter], score[has_letter] = outputs.argmax(
                axis=1
            ), clipped.max(axis=1) / clipped.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(best_idx),
                "score": score.round(4),
            }
        )


def _sample_per_language(
    examples: DataFrame, rows_per_language: int, store: Materializer
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the languages and, for each, the distinct texts with the lowest hashes, ranked from 1 in ``place``."""
    valid = examples.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    hashed = valid.selectExpr(
        "string(lang) AS lang", "text", "xxhash64(text) / pow(2, 64) + 0.5 AS draw"
    )
    sizes = dict(
        hashed.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    fractions = create_map(
        *(
            lit(x)
            for lang, size in sizes.items()
            for x in (lang, 1.25 * rows_per_language / size)
        )
    )
    candidates = hashed.filter(
        col("draw") <= fractions.cast("map<string, double>")[col("lang")]
    ).distinct()
    row_num = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return tuple(sorted(sizes)), store(
        candidates.withColumn("place", row_num).filter(
            col("place") <= rows_per_language
        )
    )


def _unit_vectors(packed: np.ndarray) -> np.ndarray:
    presence = np.unpackbits(packed, axis=1)
    return np.divide(presence, _norms(presence), dtype=np.float32)


def fit_language_model(
    examples: DataFrame,
    rows_per_language: int = 2500,
    landmarks: int = 256,
    ridge: float = 1e-3,
    hasher: NgramHasher = NgramHasher(),
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of ``examples``, skipping rows with no label or no letters.

    Training uses a deterministic random sample of at most ``rows_per_language`` distinct full texts per
    language, and splits the ``landmarks`` evenly across languages. Kernels are computed on the executors.
    Only the landmarks' presence bits and the summed normal equations are collected to the driver.
    """
    spark = examples.sparkSession
    with workspace(spark) as store:
        languages, sample = _sample_per_language(examples, rows_per_language, store)
        if not languages:
            return LanguageModel(
                (), np.zeros((0, 1 << hasher.bits), np.float32), hasher
            )

        def pack_presence_bits(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                bits = np.concatenate(
                    [
                        np.packbits(rows, axis=1)
                        for rows in hasher.presence(batch["text"])
                    ]
                )
                yield pa.record_batch(
                    {
                        "bits": binary_column(
                            bits, np.arange(len(batch) + 1) * bits.shape[1]
                        )
                    }
                )

        landmark_texts = sample.filter(
            col("place") <= max(landmarks // len(languages), 1)
        ).select("text")
        bits = (
            landmark_texts.mapInArrow(pack_presence_bits, "bits binary")
            .toArrow()
            .sort_by("bits")["bits"]
        )
        broadcast_landmarks = spark.sparkContext.broadcast(
            get_bytes_and_offsets(bits)[0].reshape(len(bits), -1)
        )

        def sum_normal_equations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vectors = _unit_vectors(broadcast_landmarks.value)
            sums = 0
            for batch in split_batches(batches):
                kernels = hasher.project(batch["text"], vectors)
                one_hot_labels = batch["lang"].to_numpy(zero_copy_only=False)[
                    :, None
                ] == np.array(languages, object)
                sums += kernels.T @ np.hstack([kernels, one_hot_labels])
            yield pa.record_batch({"sums": [sums.tobytes()]})

        shards = sample.selectExpr(
            f"place % {_FITTING_TASKS} AS share", "lang", "text"
        ).groupBy("share")
        partials = shards.applyInArrow(sum_normal_equations, "sums binary").collect()

    vectors = _unit_vectors(broadcast_landmarks.value)
    gram, moments = np.hsplit(
        sum(np.frombuffer(sums) for (sums,) in partials).reshape(len(vectors), -1),
        [len(vectors)],
    )
    coefficients = np.linalg.lstsq(
        gram + ridge * (vectors @ vectors.T), moments, rcond=1e-10
    )[0]
    return LanguageModel(languages, coefficients.T.astype(np.float32) @ vectors, hasher)
