"""A trigram inverted index, with Boolean queries derived from regular expressions.

Based on Russ Cox, "Regular Expression Matching with a Trigram Index" (2012). The index is built
on lowercased text and queries use ASCII only, so a query has no false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    lower,
    map_from_entries,
    posexplode,
    shiftleft,
    shiftright,
    struct,
    zeroifnull,
)

from framelytics.llm.corpus import select_texts

_MAX_LITERALS = 16
_REPEAT_OPS = (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT)
_BLOCK_BITS = 6


@dataclass(frozen=True)
class AllOf:
    terms: tuple[Query, ...]


@dataclass(frozen=True)
class AnyOf:
    terms: tuple[Query, ...]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(())


def _all_of(terms: Iterable[Query]) -> Query:
    terms = tuple(term for term in dict.fromkeys(terms) if term != MATCH_ALL)
    return terms[0] if len(terms) == 1 else AllOf(terms)


def _any_of(terms: Iterable[Query]) -> Query:
    terms = tuple(dict.fromkeys(terms))
    return (
        MATCH_ALL
        if MATCH_ALL in terms
        else terms[0] if len(terms) == 1 else AnyOf(terms)
    )


def _literals_to_query(literals: set[str]) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(literals)
    )


def _literals_within_limit(literals: set[str]) -> set[str] | None:
    return literals if len(literals) <= _MAX_LITERALS else None


def _concat_literals(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    return (
        heads
        and tails
        and _literals_within_limit({head + tail for head in heads for tail in tails})
    )


def _union_literals(alternatives: list[set[str] | None]) -> set[str] | None:
    return (
        _literals_within_limit(set().union(*alternatives))
        if all(alternatives)
        else None
    )


def _spellings(nodes: Iterable[tuple]) -> set[str] | None:
    """Return all lowercased literals that a node sequence matches, or None unless they form a small ASCII set."""
    return reduce(_concat_literals, (_node_literals(*node) for node in nodes), {""})


def _node_literals(opcode: object, value: object) -> set[str] | None:
    if opcode is op.LITERAL:
        return {chr(value).lower()} if value < 0x80 else None
    if opcode is op.RANGE and value[1] - value[0] < _MAX_LITERALS:
        return _union_literals(
            [_node_literals(op.LITERAL, code) for code in range(value[0], value[1] + 1)]
        )
    if opcode is op.IN:
        return _union_literals([_node_literals(*member) for member in value])
    if opcode is op.BRANCH:
        return _union_literals([_spellings(branch) for branch in value[1]])
    if opcode is op.SUBPATTERN:
        return _spellings(value[-1])
    if opcode in _REPEAT_OPS and value[1] <= 3:
        return _union_literals(
            [
                _spellings(list(value[2]) * n_repeats)
                for n_repeats in range(value[0], value[1] + 1)
            ]
        )
    return {""} if opcode in (op.AT, op.ASSERT, op.ASSERT_NOT) else None


def _node_to_query(opcode: object, value: object) -> Query:
    if opcode is op.SUBPATTERN:
        return _sequence_to_query(value[-1])
    if opcode is op.BRANCH:
        return _any_of(map(_sequence_to_query, value[1]))
    return (
        _sequence_to_query(list(value[2]) * min(value[0], 3))
        if opcode in _REPEAT_OPS
        else MATCH_ALL
    )


def _sequence_to_query(nodes: Iterable[tuple]) -> Query:
    """Split a sequence into segments with small literal sets. A match must contain one literal from each."""
    terms, segment_literals = [], {""}
    for node in nodes:
        literals = _node_literals(*node)
        if extended := _concat_literals(segment_literals, literals):
            segment_literals = extended
        else:
            terms += [
                _literals_to_query(segment_literals),
                MATCH_ALL if literals else _node_to_query(*node),
            ]
            segment_literals = literals or {""}
    return _all_of([*terms, _literals_to_query(segment_literals)])


def build_trigram_query(pattern: str) -> Query:
    """Return a query that every text matching ``pattern`` satisfies, or ``MATCH_ALL`` if no trigram is required."""
    return _sequence_to_query(_parser.parse(pattern, re.ASCII))


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def index_key(doc_id: Column) -> Column:
    """Return a document's numeric index key. If a key matches, all rows that share it are candidates."""
    return zeroifnull(doc_id.cast("bigint"))


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build postings for all byte trigrams: one ``holders`` bitmap per ``trigram`` and ``block`` of 64 keys.

    Persist the index to query later rules without rescanning the texts. If it is not materialized,
    Spark pushes the search filter down and builds only the postings that the search needs.
    """
    lowercased = select_texts(docs).select(
        index_key(col("doc_id")).alias("key"),
        lower("text").cast("binary").alias("data"),
    )
    positions = lowercased.selectExpr(
        "*", "explode(sequence(1, greatest(length(data) - 2, 1))) AS place"
    )
    trigram = expr("CAST(substring(data, place, 3) AS string)").alias("trigram")
    postings = positions.select(
        trigram, shiftright("key", _BLOCK_BITS).alias("block"), "key"
    )
    return postings.groupBy("trigram", "block").agg(
        expr("bit_or(shiftleft(1L, int(key & 63)))").alias("holders")
    )


def _candidate_bitmap(query: Query, postings: Column) -> Column:
    if isinstance(query, str):
        return zeroifnull(postings[query])
    bitmaps = [_candidate_bitmap(term, postings) for term in query.terms]
    return reduce(
        lambda a, b: a.bitwiseAND(b) if isinstance(query, AllOf) else a.bitwiseOR(b),
        bitmaps,
    )


def search(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``key`` that satisfies a query other than ``MATCH_ALL``, with the indices of those ``queries``."""
    filtered_index = index.filter(
        col("trigram").isin(sorted(trigrams_in(AnyOf(tuple(queries)))))
    )
    postings = map_from_entries(collect_list(struct("trigram", "holders"))).alias(
        "postings"
    )
    bitmaps = array(
        *(
            lit(0) if query == MATCH_ALL else _candidate_bitmap(query, col("postings"))
            for query in queries
        )
    )
    blocks = filtered_index.groupBy("block").agg(postings)
    blocks = blocks.select(
        "block", posexplode(bitmaps.cast("array<bigint>")).alias("query", "holders")
    )
    hits = blocks.filter("holders != 0").selectExpr(
        "*", "explode(sequence(0, 63)) AS bit"
    )
    key = (shiftleft("block", _BLOCK_BITS) + col("bit")).alias("key")
    return (
        hits.filter("getbit(holders, bit) = 1")
        .groupBy(key)
        .agg(collect_list("query").alias("queries"))
    )
