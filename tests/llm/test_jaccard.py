import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from framelytics.llm import queries
from framelytics.llm.arrays import lengths_to_offsets
from framelytics.llm.jaccard import JaccardJoin
from framelytics.llm.set_trie import OrderedSets, SetTrie
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    assign_doc_ids,
    generate_words,
    read_sample_rows,
    table,
    split_words,
)


def make_shingles(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def reference_similar_pairs(shingle_sets):
    inverted_index = defaultdict(list)
    for doc_id, shingles in sorted(shingle_sets.items()):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    pairs = [
        (a, b, overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for (a, b), overlap in overlaps.items()
    ]
    return sorted(pair for pair in pairs if 100 * pair[2] >= 75 * pair[3])


def reference_duplicate_groups(rows):
    shingle_sets = {doc_id: make_shingles(text) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, _, _ in reference_similar_pairs(shingle_sets):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles), min(components[doc_id]))
        for doc_id, shingles in shingle_sets.items()
    )


def make_edge_case_corpus():
    base = generate_words(1, 120)
    chain = generate_words(2, 500)
    long_doc = generate_words(3, 60_000)
    near_duplicates = [apply_random_edits(base, seed % 5, seed) for seed in range(60)]
    sliding_windows = [chain[i : i + 100] for i in range(0, 400, 10)]
    threshold_cases = [
        generate_words(4, 7),
        generate_words(4, 8),
        generate_words(5, 78),
        generate_words(5, 103),
        generate_words(6, 79),
        generate_words(6, 104),
    ]
    small_vocab_docs = [
        [random.Random(seed * 50 + i).choice("ab") for i in range(30 + seed)]
        for seed in range(40)
    ]
    exact_duplicates = [generate_words(7, 40)] * 25
    texts = [
        *near_duplicates,
        *sliding_windows,
        *threshold_cases,
        *small_vocab_docs,
        *exact_duplicates,
        long_doc,
        apply_random_edits(long_doc, 900, 1),
        *EDGE_CASE_TEXTS * 2,
    ]
    return assign_doc_ids(texts)


def make_ordered_sets(token_sets, ranks):
    tokens = np.array(
        [token for token_set in token_sets for token in sorted(token_set)], np.int64
    )
    sizes = np.array([len(token_set) for token_set in token_sets], np.int64)
    return OrderedSets(tokens, lengths_to_offsets(sizes), sizes, np.array(ranks))


TOKEN_SETS = st.lists(st.sets(st.integers(0, 9), min_size=1), max_size=12)


@given(TOKEN_SETS, TOKEN_SETS, st.sampled_from([30, 75, 100]))
@settings(deadline=None)
def test_trie_join_matches_brute_force(indexed, probes, threshold_pct):
    trie = SetTrie(make_ordered_sets(indexed, range(len(indexed))))
    result = zip(
        *trie.join(
            make_ordered_sets(probes, [i - 3 for i in range(len(probes))]),
            threshold_pct,
        )
    )
    pairs = product(enumerate(probes), enumerate(indexed))
    similar_pairs = [
        (i, j, len(a & b))
        for (i, a), (j, b) in pairs
        if 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    assert sorted(result) == [pair for pair in similar_pairs if pair[0] - 3 < pair[1]]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(chunk_bytes=30_000, block_tokens=600),
        JaccardJoin(fan_out=1),
    ],
)
def test_groups_match_brute_force_across_block_sizes(spark, join):
    rows = make_edge_case_corpus()
    assert collect_sorted_tuples(
        join.groups(table(spark, rows))
    ) == reference_duplicate_groups(rows)


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rows = make_edge_case_corpus()
    representative_ids = {}
    shingle_sets = {doc_id: make_shingles(text) for doc_id, text in sorted(rows)}
    expected_membership = [
        (
            doc_id,
            len(shingles),
            representative_ids.setdefault(shingles or doc_id, doc_id),
        )
        for doc_id, shingles in shingle_sets.items()
    ]
    pairs_df, membership_df = JaccardJoin(block_tokens=2000).pairs(table(spark, rows))
    assert collect_sorted_tuples(membership_df) == expected_membership
    assert collect_sorted_tuples(pairs_df) == reference_similar_pairs(
        {doc_id: shingle_sets[doc_id] for doc_id in representative_ids.values()}
    )


def test_sample_corpus_matches_brute_force(spark, data_dir):
    assert collect_sorted_tuples(
        queries.near_duplicate_groups(spark, data_dir)
    ) == reference_duplicate_groups(read_sample_rows(data_dir))


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    docs = table(
        spark,
        [
            (1, "a b"),
            (1, "a b"),
            (2, "A b"),
            (None, "a b"),
            (3, "c"),
            (3, "d"),
            (4, None),
            (5, None),
        ],
    )
    deduplicated_df = JaccardJoin().keep_one_per_group(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "a b"),
        (1, "a b"),
        (3, "d"),
        (4, None),
        (5, None),
    ]


def test_handles_empty_input(spark):
    assert not collect_dicts(JaccardJoin().groups(table(spark, [])))
