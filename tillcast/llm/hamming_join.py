"""A multi-index join of signatures within a Hamming distance, for callers that only need connectivity.

A bucket (the documents sharing an index key) can hold a third of a corpus, so its pairs are never fully enumerated.
:meth:`HammingJoin.anchor_pairs` compares each document with the minimum id in each of its buckets, which is enough
to connect clusters of near-duplicates. :meth:`HammingJoin.remaining_pairs` then finds every pair within the radius
that still spans two components. Both return ``group``, ``doc_id``, ``n_shingles`` and ``partners``, where a
group is a bounded set of documents that are most efficiently verified together.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillcast.llm.components import with_component
from tillcast.llm.frames import Materializer, salted_join
from tillcast.llm.minhash import MultiIndex
from tillcast.llm.texts import (
    mix64,
    sizes_to_offsets,
    group_indices,
    positions_in_group,
    release_memory,
)

CANDIDATES_SCHEMA = "group long, doc_id long, n_shingles long, partners array<long>"

KEYS_PER_SHARD = 1 << 17
SIGNATURES_PER_SHARD = 1 << 13
PAIRS_PER_STEP = 1 << 15
GROUP_SHINGLES = 1 << 20
GROUP_DOCUMENTS = 512


def group_fill_fraction() -> Column:
    """Return the fraction of a group's capacity that a document uses."""
    return F.greatest(F.col("n_shingles") / GROUP_SHINGLES, F.lit(1 / GROUP_DOCUMENTS))


def shard_count(rows: DataFrame, min_shards: float) -> int:
    return max(rows.sparkSession.sparkContext.defaultParallelism, int(min_shards) + 1)


def group_by_shard(rows: DataFrame, column: str, n_shards: int) -> GroupedData:
    """Group by ``column`` modulo ``n_shards``, assigning shards to partitions round-robin to avoid hash skew."""
    n_partitions = min(
        n_shards, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sharded = rows.withColumn("shard", F.pmod(column, F.lit(n_shards)).cast("int"))
    return sharded.repartitionById(n_partitions, "shard").groupBy("shard")


def _partition_keys(
    batch: pa.RecordBatch, index: MultiIndex, n_shards: int
) -> pa.RecordBatch:
    """Pack a batch's (key, id) entries by shard.

    A key's shard needs only two entries to detect a collision. Any further entries are flagged as colliding
    by bitwise-inverting the key and are spread across all shards, so hot keys do not cause skew.
    """
    keys = index.keys(index.unpack(batch["signature"]))
    order = np.argsort(keys, axis=None)
    keys, ids = keys.ravel()[order], batch["doc_id"].to_numpy()[order // keys.shape[1]]
    is_overflow = np.zeros(len(keys), bool)
    is_overflow[2:] = keys[2:] == keys[:-2]
    shard = (mix64((keys + ids * is_overflow).view(np.uint64)) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )

    order = np.argsort(shard, kind="stable")
    entries = np.column_stack([np.where(is_overflow, ~keys, keys), ids])[order]
    shard_ids, starts = np.unique(shard[order], return_index=True)
    packed = [
        entries[low:high].tobytes()
        for low, high in pairwise([*starts.tolist(), len(entries)])
    ]
    return pa.record_batch(
        {"shard": shard_ids.astype(np.int64), "entries": pa.array(packed, pa.binary())}
    )


def _filter_colliding_entries(shard: pa.Table) -> pa.Table:
    entries = np.frombuffer(b"".join(shard["entries"].to_pylist()), np.int64).reshape(
        -1, 2
    )
    keys, ids = entries[np.argsort(entries[:, 0])].T
    is_colliding = keys < 0
    equals_next = keys[1:] == keys[:-1]
    is_colliding[1:] |= equals_next
    is_colliding[:-1] |= equals_next
    return pa.table(
        {"key": np.maximum(keys, ~keys)[is_colliding], "doc_id": ids[is_colliding]}
    )


def _close_pairs(shard: pa.Table, index: MultiIndex, threshold: float) -> pa.Table:
    """Find the cross-component pairs in each tile that are within the radius and could reach the Jaccard threshold.

    To avoid duplicates, a pair that shares several keys is emitted only by the tile for its first shared key.
    """
    shard = shard.sort_by(
        [(name, "ascending") for name in ("key", "row", "column", "block")]
    ).combine_chunks()
    (batch,) = shard.to_batches()
    signatures = index.unpack(batch["signature"])
    slots = index.slots
    group, key, row, column, block, ids, component, n_shingles, overlap_bound = (
        batch[name].to_numpy()
        for name in (
            "group",
            "key",
            "row",
            "column",
            "block",
            "doc_id",
            "component_id",
            "n_shingles",
            "shareable",
        )
    )
    tile_offsets = np.flatnonzero(
        np.r_[
            True,
            (np.diff(key) != 0) | (np.diff(row) != 0) | (np.diff(column) != 0),
            True,
        ]
    )
    tile_ids = group_indices(tile_offsets)
    row_block_sizes = np.add.reduceat(block == row, tile_offsets[:-1], dtype=np.int64)
    partner_starts = np.where(
        row == column,
        np.arange(len(ids)) + 1,
        tile_offsets[tile_ids] + row_block_sizes[tile_ids],
    )
    n_partners = np.where(block == row, tile_offsets[tile_ids + 1] - partner_starts, 0)

    matched_pairs = [np.empty((2, 0), np.intp)]
    step_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(n_partners)[:-1] // PAIRS_PER_STEP, prepend=-1)
    )
    for low, high in pairwise([*step_starts.tolist(), len(ids)]):
        offsets = sizes_to_offsets(n_partners[low:high])
        left = low + group_indices(offsets)
        pairs = np.stack([left, partner_starts[left] + positions_in_group(offsets)])
        is_cross_component = component[pairs[0]] != component[pairs[1]]
        max_overlap = overlap_bound[pairs].min(axis=0)
        pairs = pairs[
            :,
            is_cross_component
            & (
                max_overlap / (n_shingles[pairs].sum(axis=0) - max_overlap) >= threshold
            ),
        ]
        is_equal = signatures[pairs[0]] == signatures[pairs[1]]
        is_close = index.size - is_equal.sum(axis=1, dtype=np.int32) <= index.radius
        pairs = pairs[:, is_close]
        first_slot = is_equal[is_close][:, slots].all(axis=2).argmax(axis=1)
        matched_pairs.append(pairs[:, first_slot == key[pairs[0]] % len(slots)])

    left, right = np.concatenate(matched_pairs, axis=1)
    left, starts = np.unique(left, return_index=True)
    partners = pa.ListArray.from_arrays(
        pa.array(np.append(starts, len(right)), pa.int32()), ids[right]
    )
    return pa.table(
        {
            "group": group[left],
            "doc_id": ids[left],
            "n_shingles": n_shingles[left],
            "partners": partners,
        }
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return buckets spanning multiple components, with block counts for the ``largest`` component and for the rest."""
    component_sizes = members.groupBy("key", "component_id").agg(
        F.sum(group_fill_fraction()).alias("share"), F.count("*").alias("n")
    )
    buckets = component_sizes.groupBy("key").agg(
        F.sum("n").alias("count"),
        F.max_by("component_id", "share").alias("largest"),
        F.ceil(F.max("share")).alias("inner_blocks"),
        F.ceil(F.sum("share") - F.max("share")).alias("outer_blocks"),
    )
    return buckets.filter("outer_blocks > 0")


class HammingJoin:
    """An index over a materialized table of ``doc_id``, ``n_shingles`` and ``signature``."""

    def __init__(
        self,
        signatures: DataFrame,
        index: MultiIndex,
        threshold: float,
        materialize: Materializer,
    ):
        self._signed = signatures
        self._index = index
        self._similarity = threshold
        self._keep = materialize
        n_shards = shard_count(
            signatures, signatures.count() * len(index.slots) / KEYS_PER_SHARD
        )

        def partition_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                release_memory()
                yield _partition_keys(batch, index, n_shards)
            release_memory()

        # Nearly all keys occur in only one document, so filter them out while still packed at 16 bytes per entry.
        packed = signatures.select("doc_id", "signature").mapInArrow(
            partition_batches, "shard long, entries binary"
        )
        self._entries = materialize(
            group_by_shard(packed, "shard", n_shards).applyInArrow(
                _filter_colliding_entries, "key long, doc_id long"
            )
        )

    def anchor_pairs(self) -> DataFrame:
        """Pair each document with its bucket anchors (the minimum id per bucket) that are within the radius."""
        index, materialize = self._index, self._keep

        @F.arrow_udf("boolean")
        def within_radius(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                (index.unpack(left) != index.unpack(right)).sum(axis=1) <= index.radius
            )

        buckets = materialize(
            self._entries.groupBy("key").agg(
                F.min("doc_id").alias("anchor"), F.count("*").alias("count")
            )
        )
        with_anchor = salted_join(self._entries, buckets, ["key"]).filter(
            "doc_id > anchor"
        )
        pairs = with_anchor.groupBy("doc_id", "anchor").agg(
            F.max("count").alias("members")
        )
        signatures = self._signed.selectExpr(
            "doc_id AS anchor", "signature AS anchor_signature"
        )
        anchors = materialize(
            buckets.groupBy("anchor")
            .agg(F.max("count").alias("count"))
            .join(signatures, "anchor")
        )
        pairs_with_signatures = salted_join(
            pairs.join(self._signed, "doc_id"), anchors, ["anchor"]
        )
        close_pairs = pairs_with_signatures.filter(
            within_radius("signature", "anchor_signature")
        )

        n_salts = F.min_by(F.ceil(F.col("members") * group_fill_fraction()), "anchor")
        group = F.xxhash64(F.min("anchor"), F.pmod(F.xxhash64("doc_id"), n_salts))
        return close_pairs.groupBy("doc_id").agg(
            group.alias("group"),
            F.max("n_shingles").alias("n_shingles"),
            F.collect_set("anchor").alias("partners"),
        )

    def remaining_pairs(
        self,
        components: DataFrame,
        compute_overlap_bounds: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return all cross-component pairs within the radius, except those provably below the similarity threshold.

        Each bucket is split into blocks of bounded size, and a tile compares two blocks. The bucket's largest
        component gets its own blocks, which do not need to be compared with each other.

        A passage quoted by many unrelated documents would still produce an oversized bucket. For each id in a
        multi-component bucket, ``compute_overlap_bounds`` therefore gives an upper bound on the shingles it shares
        with any other such id. Documents that cannot reach the threshold are pruned first, keeping this case linear.
        """
        index = self._index
        threshold = self._similarity
        materialize = self._keep
        members = materialize(
            self._entries.join(
                with_component(self._signed.drop("signature"), components), "doc_id"
            )
        )
        is_mixed = (F.min("component_id") < F.max("component_id")).alias("is_mixed")
        mixed_buckets = (
            members.groupBy("key")
            .agg(is_mixed, F.count("*").alias("count"))
            .filter("is_mixed")
        )
        candidates = materialize(
            salted_join(members, materialize(mixed_buckets), ["key"], "left_semi")
        )
        bounds = compute_overlap_bounds(
            materialize(candidates.select("doc_id").distinct())
        )
        eligible = materialize(
            candidates.join(bounds, "doc_id").filter(
                F.col("shareable") / F.col("n_shingles") >= threshold
            )
        )
        mixed_members = salted_join(
            eligible, materialize(_find_multi_component_buckets(eligible)), ["key"]
        )

        n_outer = F.col("outer_blocks")
        n_inner = F.col("inner_blocks")
        doc_hash = F.xxhash64("doc_id")
        in_largest = F.col("component_id") == F.col("largest")
        block = F.when(in_largest, n_outer + F.pmod(doc_hash, n_inner)).otherwise(
            F.pmod(doc_hash, n_outer)
        )
        partner_blocks = F.sequence(
            F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
        )
        passthrough_columns = ["key", "doc_id", "component_id", "shareable"]
        replicated = materialize(
            mixed_members.select(
                *passthrough_columns,
                block.alias("block"),
                F.explode(partner_blocks).alias("met")
            )
        )

        tiles = replicated.withColumns(
            {"row": F.least("block", "met"), "column": F.greatest("block", "met")}
        )
        tiles = tiles.join(self._signed, "doc_id").withColumn(
            "group", F.xxhash64("key", "row", "column")
        )
        tiles = tiles.withColumn("shareable", F.least("shareable", "n_shingles"))
        n_shards = shard_count(replicated, replicated.count() / SIGNATURES_PER_SHARD)
        grouped = group_by_shard(tiles, "group", n_shards)
        return grouped.applyInArrow(
            lambda shard: _close_pairs(shard, index, threshold), CANDIDATES_SCHEMA
        )
