"""Near-duplicate detection using a Hamming join of MinHash signatures, verified against full shingle sets."""

from collections import defaultdict
from hashlib import blake2b
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.components import connected_components, with_component
from tillcast.llm.frames import Materializer, salted_join, scratch_tables
from tillcast.llm.hamming_join import (
    HammingJoin,
    group_by_shard,
    group_fill_fraction,
    shard_count,
)
from tillcast.llm.minhash import MultiIndex, shingle_sets
from tillcast.llm.texts import (
    as_struct,
    iter_block_slices,
    apply_text_udf,
    release_memory,
)
from tillcast.operators.keyed import with_join_hint
from tillcast.session import stage

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75
INDEX = MultiIndex()
GROUPS_PER_SHARD = 4


def _compute_signatures(
    docs: DataFrame, shingle_size: int, index: MultiIndex
) -> DataFrame:
    def compute_fingerprints(column: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(column, shingle_size)
        digests = [
            blake2b(hashes[start:end], digest_size=16).digest()
            for start, end in pairwise(offsets.tolist())
        ]
        signatures = index.sign(hashes, offsets)
        return as_struct(
            dict(
                n_shingles=np.diff(offsets),
                digest=pa.array(digests),
                signature=signatures,
            )
        )

    fingerprint = apply_text_udf(
        "text", compute_fingerprints, "n_shingles long, digest binary, signature binary"
    )
    return docs.select("doc_id", fingerprint.alias("summary")).select(
        "doc_id", "summary.*"
    )


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    if not len(left) or not len(right):
        return 0.0
    intersection_size = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return intersection_size / (len(left) + len(right) - intersection_size)


def _verify_shard_candidates(
    shard: pa.Table, shingle_size: int, threshold: float
) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity, using union-find to skip already connected pairs."""
    sets_by_id, parent = defaultdict(list), {}
    release_memory()
    for batch in (
        shard.group_by(["doc_id", "text"], use_threads=False).aggregate([]).to_batches()
    ):
        release_memory()
        for block in iter_block_slices(batch["text"]):
            hashes, offsets = shingle_sets(batch["text"][block], shingle_size)
            for doc_id, (low, high) in zip(
                batch["doc_id"][block].to_pylist(), pairwise(offsets.tolist())
            ):
                sets_by_id[doc_id].append(hashes[low:high])
                parent[doc_id] = doc_id

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for doc_id, candidate_ids in zip(
        shard["doc_id"].to_pylist(), shard["partners"].to_pylist()
    ):
        for candidate_id in candidate_ids:
            low, high = sorted((find_root(doc_id), find_root(candidate_id)))
            if low != high and any(
                _jaccard(*pair) >= threshold
                for pair in product(sets_by_id[doc_id], sets_by_id[candidate_id])
            ):
                parent[high] = low
    non_roots = [node for node in parent if find_root(node) != node]
    return pa.table(
        {
            "high": pa.array(non_roots, pa.int64()),
            "low": pa.array(map(find_root, non_roots), pa.int64()),
        }
    )


class _JaccardVerifier:
    """Runs the verification steps that re-read the full text of a subset of documents."""

    def __init__(
        self,
        texts: DataFrame,
        shingle_size: int,
        threshold: float,
        materialize: Materializer,
    ):
        self._texts = texts
        self._width = shingle_size
        self._similarity = threshold
        self._keep = materialize

    def _texts_of(self, ids: DataFrame) -> DataFrame:
        return self._texts.join(
            with_join_hint(ids.select("doc_id"), ids.count()), "doc_id", "left_semi"
        )

    def count_shareable(self, ids: DataFrame) -> DataFrame:
        """Count each document's shingles, excluding those that occur in no other text among ``ids``."""
        shingle_size = self._width

        def compute_shingles(column: pa.Array) -> pa.Array:
            hashes, offsets = shingle_sets(column, shingle_size)
            return pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), hashes.view(np.int64)
            )

        shingles = self._texts_of(ids).select(
            "doc_id",
            apply_text_udf("text", compute_shingles, "array<long>").alias("set"),
        )
        # Prepend a sentinel per text to carry its set size through the aggregation that finds unique shingles.
        entries = shingles.selectExpr(
            "doc_id",
            "size(set) AS size",
            "posexplode(array_prepend(set, xxhash64(doc_id)))",
        )
        total = F.expr("sum(IF(pos = 0, size, -1)) AS total")
        totals = entries.groupBy("col").agg(F.max("doc_id").alias("doc_id"), total)
        return (
            totals.filter("total >= -1")
            .groupBy("doc_id")
            .agg(F.sum("total").alias("shareable"))
        )

    def confirm(self, candidates: DataFrame) -> DataFrame:
        """Return edges for candidates that meet the threshold. Each text is shuffled once per group, not per pair."""
        shingle_size = self._width
        threshold = self._similarity
        groups = candidates.groupBy("group").agg(
            F.collect_list(F.struct("doc_id", "partners")).alias("asking"),
            F.avg(group_fill_fraction()).alias("share"),
        )
        partner_only_docs = F.transform(
            F.array_except(F.flatten("asking.partners"), "asking.doc_id"),
            lambda doc_id: F.struct(
                doc_id.alias("doc_id"), F.array().cast("array<long>").alias("partners")
            ),
        )
        members = self._keep(
            groups.select(
                "group", "share", F.inline(F.concat("asking", partner_only_docs))
            )
        )
        load = members.agg(F.sum("share")).first()[0] or 0
        texts = (
            self._texts_of(members)
            .distinct()
            .join(members.drop("share").hint("shuffle_hash"), "doc_id")
        )
        grouped = group_by_shard(
            texts, "group", shard_count(members, load / GROUPS_PER_SHARD)
        )
        return grouped.applyInArrow(
            lambda shard: _verify_shard_candidates(shard, shingle_size, threshold),
            "high long, low long",
        )


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
    index: MultiIndex = INDEX,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents match if their sets of ``shingle_size``-word shingles, with ASCII letters lowercased, have a
    Jaccard similarity of at least ``threshold``. ``component_id`` is the smallest id in the connected component.

    Documents with identical sets are deduplicated first. The join then considers all signatures within
    ``index.radius``, with no cap on buckets or candidates, and every match is verified against the full sets.
    There are therefore no false positives, and the false negative rate is ``index.miss_probability``: by
    default 2 in 100,000 at similarity 0.75, and 5 in a billion at 0.8.

    Null, empty and blank texts have no shingles and no matches. Long texts are not truncated. Rows that share
    an id are treated as one document, which can match on any of its texts. A row with a null id has no matches
    and a null component, and is kept. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with scratch_tables() as materialize:
        signatures = materialize(_compute_signatures(texts, shingle_size, index))
        eligible_docs = signatures.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        min_exprs = [
            F.min(name).alias(name) for name in ("doc_id", "n_shingles", "signature")
        ]
        distinct_sets = materialize(
            eligible_docs.groupBy("digest").agg(*min_exprs, F.count("*").alias("count"))
        )
        representatives = distinct_sets.filter("count > 1").selectExpr(
            "digest", "doc_id AS low", "count"
        )
        members = salted_join(
            eligible_docs.selectExpr("digest", "doc_id AS high"),
            representatives,
            ["digest"],
        )
        exact_edges = members.filter("high > low").select("high", "low")

        join = HammingJoin(
            distinct_sets.drop("digest", "count"), index, threshold, materialize
        )
        verifier = _JaccardVerifier(texts, shingle_size, threshold, materialize)
        anchor_components = connected_components(
            verifier.confirm(join.anchor_pairs()), materialize
        )
        remaining_edges = materialize(
            verifier.confirm(
                join.remaining_pairs(anchor_components, verifier.count_shareable)
            )
        )
        components = connected_components(
            anchor_components.unionByName(remaining_edges).unionByName(exact_edges),
            materialize,
        )

        clustered = with_component(
            signatures.select("doc_id", "n_shingles"), components
        )
        return stage(
            clustered.withColumn(
                "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` marks as kept, with all their columns.

    When rows share an id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, threshold, shingle_size).filter(
        F.col("doc_id").isNotNull()
    )
    flagged_ids = stage(
        groups.groupBy("doc_id", "kept").count().filter("count > 1 OR NOT kept")
    )
    n_flagged, n_repeated = flagged_ids.agg(F.count("*"), F.count_if("kept")).first()

    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = rows.join(
        with_join_hint(flagged_ids.select("doc_id"), n_flagged), "doc_id", "left_anti"
    )
    if n_repeated:
        repeated_rows = rows.join(
            with_join_hint(flagged_ids.filter("kept").select("doc_id"), n_repeated),
            "doc_id",
            "left_semi",
        )
        doc_window = Window.partitionBy("doc_id").orderBy(
            F.asc_nulls_last("row.text"), F.to_json("row")
        )
        row_number = F.row_number().over(doc_window)
        deduplicated = deduplicated.unionByName(
            repeated_rows.withColumn("place", row_number)
            .filter("place = 1")
            .drop("place")
        )
    return deduplicated.select("row.*")
