import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from framelytics.llm import tokens
from framelytics.llm.tokens import Vocabulary, vocabulary_path
from framelytics.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    plain_tokenizer,
    split_words,
)

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x00\x1c\x7f\x85\u00a0\u1680\u2003\u3000.,'<1aZéΣ\u0301😀",
    "'s",
    "the",
    "<|endoftext|>",
    "y" * 20,
]
TEXT_FRAGMENTS += [*';!)"#-_|stÀßÿЙя×', "'ll"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_words_match_reference_split_and_hash_without_collisions(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(expected))
        == len(set(words.hashes()))
        == len(set(zip(expected, words.hashes())))
    )


def encode_texts(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_encoding_matches_full_text_encoding(spark, name, monkeypatch):
    vocabulary = Vocabulary.from_file(spark, vocabulary_path(name), end_id=7)
    monkeypatch.setattr(tokens, "_REMEMBERED_FRAGMENTS", 50)

    @given(TEXTS | st.just(EDGE_CASE_TEXTS[1:]))
    @settings(deadline=None, max_examples=400)
    def assert_matches_reference(texts):
        assert encode_texts(vocabulary, texts) == reference_token_ids(name, texts, 7)

    assert_matches_reference()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_all_plain_character_pairs_match_reference_tokenizer(spark, name):
    texts = [
        prefix + a + b
        for prefix in ("", " ")
        for a in tokens._PLAIN_CHARACTERS
        for b in tokens._PLAIN_CHARACTERS
    ]
    assert encode_texts(
        Vocabulary.from_file(spark, vocabulary_path(name), end_id=7), texts
    ) == reference_token_ids(name, texts, 7)


def test_unknown_tokenizer_type_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = plain_tokenizer("byte_bpe_50k.json")
    definition = tokenizer.to_str().replace(
        '"add_prefix_space":false', '"add_prefix_space":true'
    )
    (tmp_path / "other.json").write_text(definition)
    expected = (
        tokenizer.from_str(definition).encode("one, two.", add_special_tokens=False).ids
    )
    assert encode_texts(
        Vocabulary.from_file(spark, tmp_path / "other.json", 7), ["one, two."]
    ) == [[*expected, 7]]
