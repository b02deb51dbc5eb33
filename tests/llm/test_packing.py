import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from framelytics.llm import queries
from framelytics.llm.packing import assemble_sequences, pack_documents, split_lengths
from framelytics.llm.packing_plan import (
    add_best_fit,
    plan_sequences,
    round_solution,
    solve_fractional,
)
from tests.comparing import in_order, collect_dicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assign_doc_ids,
    reference_token_ids,
    generate_words,
    read_sample_rows,
    table,
)


def reference_pieces(rows, capacity):
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids("byte_bpe_50k.json", [text for _, text in rows], 0)
    ):
        ends = range(len(token_ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def assert_contiguous_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sum(
            previous["length"] for previous in sequences[row["sequence_id"]]
        )
        assert row["offset"] + row["length"] <= capacity
        sequences[row["sequence_id"]].append(row)
    return sequences


@given(
    st.dictionaries(
        st.integers(1, 24), st.integers(1, 9) | st.integers(1, 10**12), max_size=8
    )
)
@settings(deadline=None, max_examples=25)
def test_plan_packs_every_piece_exactly_once(histogram):
    packed_counts = Counter()
    for pattern, count in plan_sequences(histogram, 24).items():
        assert sum(pattern) <= 24 and count > 0
        for length in pattern:
            packed_counts[length] += count
    assert packed_counts == histogram


def test_lp_plan_is_optimal_where_best_fit_is_not():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert add_best_fit(Counter(), Counter(histogram), 100).total() == 1100
    assert plan_sequences(histogram, 100).total() == 900


def test_rounded_lp_solution_covers_most_of_plan():
    histogram = dict(
        Counter(np.random.default_rng(0).integers(55, 125, 50_000).tolist())
    )
    n_rounded = round_solution(
        solve_fractional(histogram, 256), Counter(histogram)
    ).total()
    n_planned = plan_sequences(histogram, 256).total()
    assert n_rounded > 0.97 * n_planned
    assert n_planned < 0.96 * add_best_fit(Counter(), Counter(histogram), 256).total()


@given(
    st.dictionaries(st.integers(1, 2048), st.integers(1, 9) | st.integers(1, 10**12)),
    st.integers(1, 500),
)
def test_salted_groups_are_bounded_in_size_and_count(histogram, target_groups):
    splits = split_lengths(histogram, target_groups)
    total_tokens = sum(length * count for length, count in histogram.items())
    groups = [
        group
        for _, first_group, n_salts in splits
        for group in range(first_group, first_group + n_salts)
    ]
    assert len(set(groups)) == len(groups) <= len(histogram) + target_groups
    assert [length for length, _, _ in splits] == list(histogram)
    assert all(
        length * histogram[length] * target_groups <= total_tokens * n_salts
        for length, _, n_salts in splits
    )


@pytest.mark.parametrize("capacity", [1, 64])
def test_preserves_all_token_ids_of_edge_case_documents(spark, capacity):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_words(1, 300 * capacity),
        "a" + " a" * 62,
        "a" + " a" * 63,
        *["same"] * 300,
    ]
    rows = [*assign_doc_ids(texts), (5, "twice"), (5, "twice"), (None, "no id")]
    packed_df = pack_documents(
        table(spark, rows), queries.load_packing_vocabulary(spark), capacity
    )
    result = collect_dicts(packed_df)
    assert in_order(tuple(row.values())[:5] for row in result) == in_order(
        reference_pieces(rows, capacity)
    )
    expected = {
        sequence_id: b"".join(row["ids"] for row in pieces)
        for sequence_id, pieces in assert_contiguous_sequences(result, capacity).items()
    }
    assert {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    } == expected


def test_sample_corpus_packing_is_near_optimal(spark, data_dir):
    result = collect_dicts(queries.packed_pieces(spark, data_dir))
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(read_sample_rows(data_dir), 2048)
    ]
    assert sorted(tuple(row.values())[:5] for row in result) == sorted(expected)
    assert (
        len(assert_contiguous_sequences(result, 2048))
        <= math.ceil(sum(piece[3] for piece in expected) / 2048) + 1
    )


def test_handles_empty_input(spark):
    assert not collect_dicts(
        pack_documents(table(spark, []), queries.load_packing_vocabulary(spark))
    )
