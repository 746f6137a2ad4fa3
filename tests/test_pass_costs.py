"""Tests that boosting pass optimizations reduce work without changing the aggregated results."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.models import blocks, boosting
from tillcast.models.settings import BoostingSettings
from tillcast.models.trees import CategoryBitset, Node

SMALL_SETTINGS = BoostingSettings(
    ("store_id", "level"), trees=3, learning_rate=0.5, leaves=4, feature_share=1
)


@pytest.fixture(scope="module")
def rows(spark):
    columns = [
        "string(id % 7) AS store_id",
        "id % 11 AS level",
        "int(id % 7 * (id % 11) + id % 3) AS sales",
    ]
    return spark.range(20_000, numPartitions=1).selectExpr(
        *columns, "id % 5 = 0 AS held_out"
    )


def random_tree(rng: np.random.Generator, num_leaves: int) -> list[Node]:
    tree = [Node(leaf_value=rng.normal())]
    for _ in range(num_leaves - 1):
        leaf_index = rng.choice(
            [i for i, node in enumerate(tree) if node.feature is None]
        )
        splits = [
            Node(name, threshold=int(rng.integers(300))) for name in ("price", "level")
        ]
        splits.append(Node("store", categories=CategoryBitset(rng.integers(0, 9, 4))))
        tree[leaf_index] = splits[rng.integers(3)]._replace(
            left_node=len(tree), right_node=len(tree) + 1
        )
        tree += [Node(leaf_value=value) for value in rng.normal(size=2)]
    return tree


def test_small_trees_skip_traversal_and_root_counts_are_reused(rows, monkeypatch):
    probes = []
    real_probe = boosting._BoosterState.probe
    monkeypatch.setattr(
        boosting._BoosterState,
        "probe",
        lambda self: probes.append(real_probe(self)) or probes[-1],
    )
    optimized_fits = boosting.fit_boosted_trees(
        rows, F.col("held_out"), [SMALL_SETTINGS]
    )
    assert [probe.counts for probe in probes if probe.leaves == [0]] == [
        True,
        False,
        False,
    ]
    assert not any(probe.new_trees for probe in probes)

    monkeypatch.setattr(boosting, "SIEVE_LEAVES", 0)
    monkeypatch.setattr(boosting._BoosterState, "_share_root_counts", Mock())
    assert (
        boosting.fit_boosted_trees(rows, F.col("held_out"), [SMALL_SETTINGS])
        == optimized_fits
    )


def test_cache_stays_small_after_score_updates(spark, rows, monkeypatch):
    def get_cache_sizes():
        return {
            info.id(): info.memSize() + info.diskSize()
            for info in spark._jsc.sc().getRDDStorageInfo()
        }

    cached_before = get_cache_sizes()
    sizes = []
    real_sum = blocks.Blocks.sum

    def sum_and_record_cache_sizes(self, measure):
        sums = real_sum(self, measure)
        sizes.extend(
            size
            for rdd_id, size in get_cache_sizes().items()
            if rdd_id not in cached_before
        )
        return sums

    monkeypatch.setattr(blocks.Blocks, "sum", sum_and_record_cache_sizes)
    monkeypatch.setattr(boosting, "TREES_PER_UPDATE", 1)
    boosting.fit_boosted_trees(
        rows, F.col("held_out"), [replace(SMALL_SETTINGS, trees=2)]
    )
    assert 0 < max(sizes) < 6 * rows.count()


@pytest.mark.parametrize("sales", [[], [0, 255, 1], [256], [2**31 - 1, 0], [-1, 5]])
def test_downcast_buffers_roundtrip_losslessly(sales):
    layout = {"sales": None, "scores": float, "nothing": np.uint16}
    block = {
        "sales": blocks.downcast_integers(np.array(sales, np.int32)),
        "scores": [0.1],
        "nothing": [],
    }
    (deserialized,) = blocks._deserialize_blocks(
        [blocks._serialize_block(block, layout)], layout
    )
    assert {name: buffer.tolist() for name, buffer in deserialized.items()} == block | {
        "sales": sales
    }
