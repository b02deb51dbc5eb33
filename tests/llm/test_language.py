import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from framelytics.llm import language, queries
from framelytics.llm.language import NgramHasher, fit_language_model
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, read_sample_rows, table

SYLLABLES = {"aa": "ka ki ku ma mi", "bb": "sch ber ung ö ß", "cc": "да не то ли мы"}


def generate_sentence(lang, seed, n_words=20):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
    )


def make_examples_df(spark, rows):
    return table(spark, rows, "doc_id", "text", "lang")


def test_kernel_counts_shared_ngrams_of_all_lengths(monkeypatch):
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 5)
    hasher = NgramHasher(bits=22)
    texts = ["Banana bread", "bandana é"]
    a, b = (
        {
            f" {t.lower()} "[i : i + n]
            for n in range(1, 5)
            for i in range(len(t) + 3 - n)
        }
        for t in texts
    )
    landmark = next(hasher.presence(pa.array(texts[1:]))) / np.sqrt(len(b))
    kernels = hasher.project(pa.array(texts), landmark).ravel()
    assert kernels == pytest.approx([len(a & b) / np.sqrt(len(a) * len(b)), 1])


def test_fit_and_predict_handle_edge_case_rows(spark):
    rows = [
        (i, generate_sentence(lang, i), lang) for lang in SYLLABLES for i in range(30)
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (1, "123", "dd"),
        (2, generate_sentence("aa", 0), None),
        *[rows[0]] * 100,
    ]
    model = fit_language_model(
        make_examples_df(spark, rows + edge_case_rows),
        rows_per_language=20,
        landmarks=12,
    )
    assert model.languages == ("aa", "bb", "cc")

    unseen_rows = [
        (None, generate_sentence("aa", 99, 1)),
        *[(-2, generate_sentence("bb", 99))] * 2,
        (-1, generate_sentence("cc", 99, 60_000)),
    ]
    result = collect_sorted_tuples(
        model.predict(table(spark, unseen_rows + list(enumerate(EDGE_CASE_TEXTS))))
    )
    assert [lang for _, lang, _ in result[:4]] == ["aa", "bb", "bb", "cc"]
    assert [lang == "und" for _, lang, _ in result[4:]] == [
        not any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS
    ]
    assert all(0 <= score <= 1 for _, _, score in result)


def test_held_out_accuracy(spark, data_dir):
    labels = dict(read_sample_rows(data_dir, columns=("doc_id", "lang")))
    result = collect_sorted_tuples(queries.predicted_languages(spark, data_dir))
    assert [row[:2] for row in result] == [
        (i, zlib.crc32(str(i).encode()) % 4 == 2) for i in sorted(labels)
    ]
    correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in result if held_out
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_handles_empty_inputs(spark):
    model = fit_language_model(make_examples_df(spark, []))
    assert collect_sorted_tuples(model.predict(table(spark, [(1, "words")]))) == [
        (1, "und", 0.0)
    ]
    assert not collect_dicts(model.predict(table(spark, [])))
