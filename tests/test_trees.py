"""The arithmetic that runs inside tasks: routing rows through trees, and the Newton solver."""

import math
import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row

from tillcast.models.linear import loss_sums, minimize_loss
from tillcast.models.trees import Node, TreeEnsemble

STORES = ["a", "A", "b ", "é", ""]


def random_tree(dice: random.Random, leaves: int) -> list[Node]:
    nodes = [Node(leaf_value=0.25)]
    for _ in range(leaves - 1):
        leaf = dice.choice(
            [number for number, node in enumerate(nodes) if node.feature is None]
        )
        by_store = Node("store_id", categories=dice.sample(STORES, dice.randrange(4)))
        test = dice.choice(
            [by_store, Node("lag_7", threshold=float(dice.randrange(50)))]
        )
        nodes[leaf] = test._replace(left_node=len(nodes), right_node=len(nodes) + 1)
        nodes += [Node(leaf_value=dice.uniform(-1, 1)) for _ in range(2)]
    return nodes


def walk(tree: list[Node], row: dict) -> float:
    node = tree[0]
    while node.feature:
        value = row[node.feature]
        if node.categories is None:
            goes_left = value is not None and value <= node.threshold
        else:
            goes_left = value in node.categories
        node = tree[node.left_node if goes_left else node.right_node]
    return node.leaf_value


@pytest.mark.parametrize("leaves", [1, 2, 63, 128, 129, 400])
def test_batches_are_routed_like_single_rows(leaves):
    dice = random.Random(leaves)
    model = TreeEnsemble(
        ["store_id", "lag_7"], 0.3, [random_tree(dice, leaves) for _ in range(3)]
    )
    rows = [
        {"store_id": store, "lag_7": lag}
        for store in (*STORES, "unseen", None)
        for lag in (*range(51), None)
    ]
    columns = model.encode(pa.RecordBatch.from_pylist(rows))
    for count, staged in enumerate(
        model.staged_predictions(columns, len(rows)), start=1
    ):
        expected = [
            math.exp(0.3 + sum(walk(tree, row) for tree in model.trees[:count]))
            for row in rows
        ]
        np.testing.assert_allclose(staged, expected)
    np.testing.assert_array_equal(model.predict(columns, len(rows)), staged)


def test_saved_nodes_may_come_in_any_order():
    dice = random.Random(0)
    model = TreeEnsemble(
        ["store_id", "lag_7"],
        -1.0,
        [random_tree(dice, leaves) for leaves in (9, 1, 30)],
    )
    record = model.to_record()
    nodes = [Row(**node) for node in dice.sample(record["nodes"], len(record["nodes"]))]
    assert TreeEnsemble.from_row(Row(**(record | {"nodes": nodes}))) == model


@pytest.mark.parametrize("largest_sale", [5, 2**31 - 1])
def test_summed_cells_give_the_same_fit_as_their_rows(largest_sale):
    design = np.column_stack([np.ones(200), np.repeat([0.0, 1.0], 100)])
    sales = np.append(np.arange(199) % 3, largest_sale)
    totals = sales.reshape(2, -1).sum(axis=1)
    from_rows = minimize_loss(
        partial(loss_sums, design, sales, 1, power=1.1), sales.mean(), terms=1
    )
    from_cells = minimize_loss(
        partial(loss_sums, design[[0, -1]], totals, 100, power=1.1),
        sales.mean(),
        terms=1,
    )
    np.testing.assert_allclose(
        np.exp(design[[0, -1]] @ from_rows), totals / 100, rtol=1e-4
    )
    np.testing.assert_allclose(from_cells, from_rows, atol=1e-6)
