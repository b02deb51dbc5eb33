"""Exact Jaccard similarity self-join of documents on their word n-grams, using prefix trees.

1. Order all shingles by ascending global frequency. Shingles that occur once count toward the set size
   but are not stored, and a document with too many of them cannot have a match.
2. Deduplicate documents with identical sets, keeping one representative.
3. Partition the sets into blocks of bounded size, co-locating likely matches. Index each block as a
   prefix tree and self-join it.
4. Probe every other block that could still contain a match for a set. Two similar sets share a
   token in their prefixes, so the postings of the prefix tokens identify all such blocks.

When computing groups, step 4 skips pairs already connected in step 3, so the runtime for a large cluster
of near-duplicates is linear in its size. Shingles are compared as 58-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from framelytics.llm.arrays import run_start_mask, list_column, lengths_to_offsets
from framelytics.llm.census import FingerprintCounter
from framelytics.llm.corpus import CHUNK_BYTES, ChunkedCorpus, Materializer, workspace
from framelytics.llm.parcels import FAN_OUT
from framelytics.llm.set_trie import OrderedSets, SetTrie
from framelytics.llm.words import Words, window_hashes
from framelytics.operators.components import connected_components, merge_labels
from framelytics.operators.skew import salted_join
from framelytics.runtime import materialize

_HASH_BITS = 58
# Minimum weight of a set in tokens, which also bounds the number of sets in a block.
_MIN_WEIGHT = 256
_PROFILE_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, anchor bigint, weight bigint, tokens array<bigint>"
_EDGE_SCHEMA = "a bigint, b bigint, n_common bigint, n_union bigint"


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles are at least ``percent`` percent similar.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text shorter than ``width``
    words is one shingle. Null texts and texts without words have no shingles and never match. Rows with
    a null ``doc_id`` are skipped; rows with the same ``doc_id`` are treated as one document, using the
    text that sorts last. Empty input gives empty results. ``chunk_bytes`` and ``block_tokens`` bound
    task memory, and ``fan_out`` configures the ``ShuffleRoute``. These three do not affect the results.
    """

    width: int = 5
    percent: int = 75
    chunk_bytes: int = CHUNK_BYTES
    block_tokens: int = 1 << 18
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and the similarity is from 1 to 100 percent"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (lowest id in its connected component)."""
        with workspace(docs.sparkSession) as store:
            members, sets = self._distinct_sets(docs, store)
            local_edges = store(
                self._join_within(sets, ("block", "second_block"), spanning=True)
            )
            cross_edges = store(
                self._join_across(
                    _rank_by_component(sets, local_edges, store), store, spanning=True
                )
            )
            labels = connected_components(
                local_edges.union(cross_edges)
            ).withColumnRenamed("node", "set_id")
            labelled = salted_join(members, labels, ["set_id"], "doc_id", "left")
            component = coalesce("component", "set_id").alias("component_id")
            return materialize(labelled.select("doc_id", "n_shingles", component))

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similarity edges between distinct sets, and the mapping from documents to sets.

        Edges have ``a`` < ``b``, ``n_common`` and ``n_union``. The mapping has ``doc_id``, ``n_shingles`` and
        ``set_id``, the lowest id with an identical set. The number of edges is quadratic in cluster size.
        """
        with workspace(docs.sparkSession) as store:
            members, sets = self._distinct_sets(docs, store)
            local_edges = self._join_within(sets, ("block",), spanning=False)
            return materialize(
                local_edges.union(self._join_across(sets, store, spanning=False))
            ), materialize(members)

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Keep one row with the lowest ``doc_id`` per group, preserving all columns. Rows with a null id are kept."""
        duplicates = self.groups(docs).filter("doc_id != component_id").select("doc_id")
        docs_with_id = docs.filter("doc_id IS NOT NULL").select(
            "doc_id", struct("*").alias("row")
        )
        row_num = row_number().over(
            Window.partitionBy("doc_id").orderBy(desc("row.text"))
        )
        deduped = (
            docs_with_id.join(duplicates, "doc_id", "left_anti")
            .withColumn("place", row_num)
            .filter("place = 1")
        )
        return deduped.select("row.*").union(docs.filter("doc_id IS NULL"))

    def _shingles(self, chunk: pa.Table) -> list[np.ndarray]:
        """Return the hashes of each document's distinct shingles."""
        words = Words(pc.ascii_lower(chunk["text"]))
        hashes = words.hashes()
        windows = window_hashes(hashes, self.width)
        sets = []
        for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
            if count >= self.width:
                shingles = np.sort(windows[start : start + count - self.width + 1])
                sets.append(shingles[run_start_mask(shingles)])
            else:
                sets.append(window_hashes(hashes[start : start + count], max(count, 1)))
        return sets

    def _profile(
        self, counter: FingerprintCounter, chunk: pa.Table, responses: pa.Table
    ) -> pa.Table:
        """Build each document's token set.

        A token has the shingle's log frequency in its high bits and its hash in the low bits, so rare ones sort first.
        Only documents that could have a match get a digest, and only the first with each digest stores its tokens.
        """
        sets = self._shingles(chunk)
        sizes = np.array([shingles.size for shingles in sets])
        shingles = np.concatenate(sets)
        log_counts = np.log2(counter.counts(shingles, responses)).astype(np.int64)
        tokens = log_counts << _HASH_BITS | (shingles >> (64 - _HASH_BITS)).view(
            np.int64
        )
        digests, token_lists, seen = [], [], {None}
        for doc_tokens in np.split(tokens, lengths_to_offsets(sizes)[1:-1]):
            shared = np.sort(doc_tokens[doc_tokens >= 1 << _HASH_BITS])
            is_candidate = (
                doc_tokens.size and 100 * shared.size >= self.percent * doc_tokens.size
            )
            digests.append(
                xxhash.xxh3_128_digest(np.sort(doc_tokens)) if is_candidate else None
            )
            token_lists.append(shared[:0] if digests[-1] in seen else shared)
            seen.add(digests[-1])
        lengths = np.array([doc_tokens.size for doc_tokens in token_lists])
        min_hashes = [
            (doc_tokens % (1 << _HASH_BITS)).min() if doc_tokens.size else None
            for doc_tokens in token_lists
        ]
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "anchor": pa.array(min_hashes, pa.int64()),
                "weight": np.maximum(lengths, _MIN_WEIGHT),
                "tokens": list_column(
                    np.concatenate(token_lists), lengths_to_offsets(lengths)
                ),
            }
        )

    def _distinct_sets(
        self, docs: DataFrame, store: Materializer
    ) -> tuple[DataFrame, DataFrame]:
        """Return every document's ``set_id``, and the distinct candidate sets with their block assignments."""
        chunks = ChunkedCorpus(docs, self.chunk_bytes)
        counter = FingerprintCounter(chunks.count, self.fan_out)
        responses = counter.take(
            chunks, lambda chunk: np.concatenate(self._shingles(chunk))
        )
        profiles = store(
            chunks.apply_with(
                responses, partial(self._profile, counter), _PROFILE_SCHEMA
            )
        )

        by_set = profiles.filter("anchor IS NOT NULL").groupBy(
            "digest", "anchor", "weight"
        )
        representatives = store(by_set.agg(F.min("doc_id").alias("set_id")))
        candidates = salted_join(
            profiles.filter("digest IS NOT NULL"), representatives, ["digest"], "doc_id"
        )
        singletons = profiles.filter("digest IS NULL").selectExpr(
            "doc_id", "n_shingles", "doc_id AS set_id"
        )
        members = singletons.union(candidates.select(*singletons.columns))

        # Near-duplicates usually share their minimum hash (the anchor column). A large cluster is partitioned
        # twice with independent salts, so that edges within blocks connect the whole cluster.
        def assign_block(seed: int) -> Column:
            return xxhash64("anchor", pmod(xxhash64("set_id", lit(seed)), "shares"))

        anchor_stats = representatives.groupBy("anchor").agg(
            self._shares().alias("shares"), F.count("*").alias("n_sets")
        )
        assignments = salted_join(
            representatives, anchor_stats, ["anchor"], "set_id"
        ).select(
            "set_id",
            "n_sets",
            assign_block(1).alias("block"),
            assign_block(2).alias("second_block"),
        )
        token_sets = profiles.filter("anchor IS NOT NULL").selectExpr(
            "doc_id AS set_id", "n_shingles", "weight", "tokens"
        )
        return members, store(token_sets.join(assignments, "set_id")).withColumn(
            "rank", _rank(lit(1), col("set_id"))
        )

    def _shares(self) -> Column:
        return ceil(F.sum("weight") / self.block_tokens)

    def _join_within(
        self, sets: DataFrame, block_cols: tuple[str, ...], spanning: bool
    ) -> DataFrame:
        """Return the edges between sets that share a block in any of ``block_cols``."""
        block = explode(array_distinct(array(*block_cols))).alias("block")
        exploded = sets.filter("n_sets > 1").select(
            block, "set_id", "n_shingles", "rank", "tokens"
        )
        return exploded.groupBy("block").applyInArrow(
            lambda table: self._links(table, table, spanning), _EDGE_SCHEMA
        )

    def _visits(self, sets: DataFrame, store: Materializer) -> DataFrame:
        """For each ``set_id``, find every other ``target`` block that could contain a higher-ranked match."""
        # If a token is the first that two sets share, the remaining tokens bound their overlap.
        # This gives the maximum size of a set that can match through that token (the reach column).
        prefix = f"slice(tokens, 1, size(tokens) - ({self.percent} * n_shingles + 99) div 100 + 1)"
        max_size = f"(n_listed - place) * {100 + self.percent}L div {self.percent} - n_shingles AS reach"
        set_cols = ("set_id", "n_shingles", "weight", "rank", "block")
        postings = sets.selectExpr(
            *set_cols, "size(tokens) AS n_listed", f"{prefix} AS prefix"
        )
        postings = postings.selectExpr(
            "*", "posexplode(prefix) AS (place, token)"
        ).selectExpr(*set_cols, "token", max_size)

        bounds = (
            F.max("rank").alias("top"),
            F.min("n_shingles").alias("least"),
            F.max("reach").alias("farthest"),
        )
        can_match = expr("rank < top AND least <= reach AND n_shingles <= farthest")
        is_cross_block = expr(
            "min(block) < max(block) AND min(rank.id) < max(rank.id) AND min(n_shingles) <= max(reach)"
        )
        candidate_tokens = (
            postings.groupBy("token")
            .agg(is_cross_block.alias("divided"))
            .filter("divided")
            .select("token")
        )
        postings = store(postings.join(store(candidate_tokens), "token"))

        targets = store(
            postings.groupBy("token", col("block").alias("target")).agg(*bounds)
        )
        probes = salted_join(
            postings, postings.groupBy("token").agg(*bounds), ["token"], "set_id"
        ).filter(can_match)
        probe_targets = salted_join(
            store(probes.select(*postings.columns)), targets, ["token"], "set_id"
        )
        return (
            probe_targets.filter(can_match)
            .filter("block != target")
            .select("set_id", "weight", "target")
            .distinct()
        )

    def _join_across(
        self, sets: DataFrame, store: Materializer, spanning: bool
    ) -> DataFrame:
        """Return the edges between sets that differ in rank and block, probing each block in batches of bounded size."""
        targets = store(self._visits(sets, store).withColumnRenamed("target", "block"))
        batch_counts = store(
            targets.groupBy("block").agg(self._shares().alias("waves"))
        )
        set_cols = ("set_id", "n_shingles", "rank", "tokens")
        build_df = sets.join(batch_counts, "block").selectExpr(
            "block", "explode(sequence(0L, waves - 1)) AS wave", *set_cols
        )
        probe_keys = targets.join(batch_counts, "block").selectExpr(
            "block", "pmod(xxhash64(set_id), waves) AS wave", "set_id"
        )
        probe_df = probe_keys.join(sets.select(*set_cols), "set_id").select(
            *build_df.columns
        )
        build, probe = (
            side.toDF(*build_df.columns).groupBy("block", "wave")
            for side in (build_df, probe_df)
        )
        return build.cogroup(probe).applyInArrow(
            lambda left, right: self._links(left, right, spanning), _EDGE_SCHEMA
        )

    def _links(self, build: pa.Table, probe: pa.Table, spanning: bool) -> pa.Table:
        """Join two blocks. If ``spanning``, return only enough pairs to preserve the connected components."""
        combined = pa.concat_tables([build, probe], promote_options="default")
        rank_keys = np.stack(
            [field.to_numpy() for field in combined["rank"].flatten()], axis=1
        )
        ranks = np.unique(rank_keys, axis=0, return_inverse=True)[1].ravel()
        trie = SetTrie(_to_ordered_sets(build, ranks[: build.num_rows]))
        probe_idx, match_idx, n_common = trie.join(
            _to_ordered_sets(probe, ranks[build.num_rows :]), self.percent
        )
        probe_idx = probe_idx + build.num_rows
        ids = combined["set_id"].to_numpy()
        sizes = combined["n_shingles"].to_numpy()
        n_union = sizes[probe_idx] + sizes[match_idx] - n_common
        if spanning:
            labels = merge_labels(np.arange(ids.size), probe_idx, match_idx)
            probe_idx = np.flatnonzero(labels != np.arange(ids.size))
            match_idx = labels[probe_idx]
            n_common = n_union = pa.nulls(probe_idx.size, pa.int64())
        endpoints = np.sort([ids[probe_idx], ids[match_idx]], axis=0)
        return pa.table(
            {
                "a": endpoints[0],
                "b": endpoints[1],
                "n_common": n_common,
                "n_union": n_union,
            }
        )


def _to_ordered_sets(block: pa.Table, ranks: np.ndarray) -> OrderedSets:
    offsets = lengths_to_offsets(pc.list_value_length(block["tokens"]).to_numpy())
    return OrderedSets(
        pc.list_flatten(block["tokens"]).to_numpy(),
        offsets,
        block["n_shingles"].to_numpy(),
        ranks,
    )


def _rank(size: Column, group: Column) -> Column:
    return struct(size.cast("bigint").alias("size"), group.alias("id"))


def _rank_by_component(
    sets: DataFrame, edges: DataFrame, store: Materializer
) -> DataFrame:
    """Assign one rank per connected component. Larger ones rank higher, so probes come from the smaller side."""
    labels = connected_components(edges)
    with_sizes = salted_join(
        labels, labels.groupBy("component").count(), ["component"], "node"
    )
    ranks = store(
        with_sizes.select(
            col("node").alias("set_id"),
            _rank(col("count"), col("component")).alias("joint"),
        )
    )
    return sets.join(ranks, "set_id", "left").withColumn(
        "rank", coalesce("joint", "rank")
    )
