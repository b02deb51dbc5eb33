import re
from collections import Counter

import numpy as np
import pytest

from framelytics.llm import queries
from framelytics.llm.decontamination import Decontaminator
from framelytics.llm.simhash import HammingIndex, sliding_simhashes
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    read_sample_rows,
    table,
)


def make_corpus_df(spark, texts, id_col="doc_id"):
    rows = [
        (i, " ".join(text) if isinstance(text, list) else text)
        for i, text in enumerate(texts)
    ]
    return table(spark, rows, id_col, "text")


def reference_similarity(item, span):
    def shingle_weights(words):
        counts = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        return Counter(
            {
                shingle: count * len("".join(shingle))
                for shingle, count in counts.items()
            }
        )

    return (shingle_weights(item) & shingle_weights(span)).total() / (
        shingle_weights(item) | shingle_weights(span)
    ).total()


def reference_best_span(item, text):
    """Return (start, length, similarity) of the most similar span, breaking ties by earliest start, then shortest."""
    spans = [
        (start, size)
        for start in range(len(text))
        for size in range(5, len(text) - start + 1)
    ]
    scored = [
        (start, size, reference_similarity(item, text[start : start + size]))
        for start, size in spans
    ]
    return max(scored, key=lambda span: span[2], default=(0, 0, 0.0))


@pytest.mark.parametrize("sizes", [[1, 2, 13, 127], [300, 2000, 2001]])
def test_sliding_simhashes_match_bitwise_majority_vote(sizes):
    features = np.random.default_rng(0).integers(0, 2**64, 2000, np.uint64)
    features[500:900] = 2**64 - 1
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & 1
    result = dict(sliding_simhashes(features, sizes))
    assert list(result) == [size for size in sizes if size <= 2000]
    for size, fingerprints in result.items():
        votes = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(axis=2)
        assert np.array_equal(
            fingerprints[:, None] >> np.arange(64, dtype=np.uint64) & 1,
            2 * votes > size,
        )


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 100, np.uint64).repeat(2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % (radius + 3), replace=False))
        for i in range(3000)
    ]
    probes = rng.choice(indexed, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert np.array_equal(HammingIndex(indexed, radius).search(probes), expected)


@pytest.mark.parametrize("finder", [Decontaminator(), Decontaminator(shard_bytes=4000)])
def test_finds_verbatim_items_of_any_length_at_any_offset(spark, finder):
    items = [
        [f"i{word}" for word in generate_words(size, size, 10**6)]
        for size in (1, 2, 4, 5, 9, 31, 64, 700)
    ]
    offsets = [0, 3, 50, 0, 16_380, 40_000, 7, 1]
    texts = [
        [*generate_words(i, offset), *item, *generate_words(i, i % 2 * 9)]
        for i, (item, offset) in enumerate(zip(items, offsets))
    ]
    reformatted_text = "“" + ",\n".join(items[5]).upper() + "”!!"
    clean_texts = [
        items[6][:20],
        items[6][20:],
        generate_words(99, 300),
        *EDGE_CASE_TEXTS,
    ]
    leaks = finder.find_leaks(
        make_corpus_df(spark, [*texts, reformatted_text, *clean_texts]),
        make_corpus_df(spark, [*items, None, "?"], "item_id"),
    )
    expected = [
        (i, i, offset, len(item), 1.0)
        for i, (item, offset) in enumerate(zip(items, offsets))
    ]
    assert collect_sorted_tuples(leaks) == [*expected, (len(texts), 5, 0, 31, 1.0)]


def test_finds_edited_items_with_exact_similarity(spark):
    items = [generate_words(seed, 30 + seed % 70) for seed in range(300)]
    copies = [
        apply_random_edits(item, 1 + seed % 2, seed) for seed, item in enumerate(items)
    ]
    texts = [
        [*generate_words(-1 - seed, 10, 99), *copy, *generate_words(-1 - seed, 10, 77)]
        for seed, copy in enumerate(copies)
    ]
    leaks = collect_sorted_tuples(
        Decontaminator().find_leaks(
            make_corpus_df(spark, texts), make_corpus_df(spark, items, "item_id")
        )
    )
    for doc_id, item_id, start, n_words, similarity in leaks:
        assert (
            0.75
            <= similarity
            == pytest.approx(
                reference_similarity(
                    items[item_id], texts[doc_id][start : start + n_words]
                )
            )
        )
    expected_ids = {
        i for i in range(300) if reference_similarity(items[i], copies[i]) >= 0.75
    }
    assert (
        len(expected_ids & {leak[0] for leak in leaks})
        >= 0.95 * len(expected_ids)
        > 150
    )


@pytest.mark.parametrize("n_edits", [1, 2])
def test_finds_edited_short_items_iff_similarity_meets_threshold(spark, n_edits):
    items = [generate_words(size, size) for size in range(15, 60)]
    copies = [
        apply_random_edits(item, n_edits, seed) for seed, item in enumerate(items)
    ]
    expected_ids = [
        (i,)
        for i, item in enumerate(items)
        if reference_best_span(item, copies[i])[-1] >= 0.75
    ]
    leaks = Decontaminator().find_leaks(
        make_corpus_df(spark, copies), make_corpus_df(spark, items, "item_id")
    )
    assert collect_sorted_tuples(leaks, "doc_id") == expected_ids and 0 < len(
        expected_ids
    ) < 0.8 * len(copies)


@pytest.mark.parametrize("share", [0.8, 0.85, 0.9])
def test_partial_quotes_match_brute_force(spark, share):
    items = [generate_words(size, size) for size in range(15, 60)]
    texts = []
    for i, item in enumerate(items):
        size = round(share * len(item))
        start = (len(item) - size) * (i % 3) // 2
        texts.append(
            [
                *generate_words(-i, 8, 99),
                *item[start : start + size],
                *generate_words(-i, 8, 77),
            ]
        )
    best_spans = [
        (i, i, *reference_best_span(item, text))
        for i, (item, text) in enumerate(zip(items, texts))
    ]
    docs = make_corpus_df(spark, texts)
    benchmark = make_corpus_df(spark, items, "item_id")
    assert (
        collect_sorted_tuples(Decontaminator().find_leaks(docs, benchmark))
        == [span for span in best_spans if span[-1] >= 0.75]
        != []
    )
    clean_df = Decontaminator().drop_contaminated(docs, benchmark)
    assert collect_sorted_tuples(clean_df, "doc_id") == [
        span[:1] for span in best_spans if span[-1] < 0.75
    ]


@pytest.mark.parametrize("threshold", [0.4, 0.75, 1.0])
def test_insertions_deletions_and_repeated_shingles_match_brute_force(spark, threshold):
    long_words = [word * 30 for word in generate_words(7, 9)]
    items = [
        generate_words(1, 36),
        generate_words(2, 24, 2),
        generate_words(3, 16, 2),
        generate_words(4, 3) * 6,
        ["echo"] * 12,
        [*long_words, *"abcdefghijklm"],
    ]
    texts = [[*long_words, "a", "b"]]
    for item in items:
        texts += [
            [*item[:9], "x", "y", *item[9:]],
            item[:9] + item[10:],
            item[:-3] + item[2:],
            apply_random_edits(item, 1, 2),
        ]
        texts += [item[:8], item[8:]]
    best_spans = [
        (i, j, *reference_best_span(item, text))
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
    ]
    leaks = Decontaminator(threshold=threshold).find_leaks(
        make_corpus_df(spark, texts), make_corpus_df(spark, items, "item_id")
    )
    assert (
        collect_sorted_tuples(leaks)
        == [span for span in best_spans if span[-1] >= threshold]
        != []
    )


def test_handles_duplicate_and_null_ids(spark):
    item = " ".join(generate_words(1, 20))
    docs = table(
        spark,
        [
            (1, item),
            (1, item),
            (2, "clean"),
            (2, "clean"),
            (3, None),
            (None, f"{item} {item}"),
        ],
    )
    benchmark = table(spark, [(7, item), (7, item), (None, item)], "item_id", "text")
    expected_flags = [
        (None, True),
        (1, True),
        (1, True),
        (2, False),
        (2, False),
        (3, False),
    ]
    assert (
        collect_sorted_tuples(
            Decontaminator().flag(docs, benchmark), "doc_id", "contaminated"
        )
        == expected_flags
    )
    clean_df = Decontaminator().drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and collect_sorted_tuples(
        clean_df, "doc_id"
    ) == [(2,), (2,), (3,)]


def test_rows_with_null_ids_are_checked_independently(spark):
    item = " ".join(generate_words(1, 20))
    docs = table(spark, [(None, f"Ünï {item}"), (None, "clean"), (None, None)])
    benchmark = table(spark, [(7, item)], "item_id", "text")
    assert collect_sorted_tuples(
        Decontaminator().flag(docs, benchmark), "contaminated"
    ) == [(False,), (False,), (True,)]
    assert collect_sorted_tuples(
        Decontaminator().drop_contaminated(docs, benchmark), "text"
    ) == [(None,), ("clean",)]


def test_sample_corpus_matches_substring_search(spark, data_dir):
    def normalize(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    items = [
        normalize(text)
        for _, text in read_sample_rows(data_dir, "benchmark", ("item_id", "text"))
    ]
    docs = [(doc_id, normalize(text)) for doc_id, text in read_sample_rows(data_dir)]
    expected_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    result = collect_dicts(queries.benchmark_leaks(spark, data_dir))
    assert len(result) == len(docs)
    assert (
        {row["doc_id"] for row in result if row["contaminated"]}
        == expected_ids
        != set()
    )


def test_handles_empty_inputs(spark):
    assert not collect_dicts(
        Decontaminator().flag(
            make_corpus_df(spark, []), make_corpus_df(spark, ["an item"], "item_id")
        )
    )
    assert collect_sorted_tuples(
        Decontaminator().flag(
            make_corpus_df(spark, ["text"]), make_corpus_df(spark, [], "item_id")
        )
    ) == [(0, False, 0, 0.0)]
