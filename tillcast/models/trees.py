"""Data structures and batch scoring for boosted trees.

A full-size model has about 100,000 splits, far more than Spark can compile into an expression.
Rows are therefore scored in Arrow batches, with one vectorized comparison per split.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, Row
from pyspark.sql import functions as F


class Node(NamedTuple):
    """A split, or a leaf if ``feature`` is None. Values <= ``threshold`` or in ``categories`` go left."""

    feature: str | None = None
    threshold: float | None = None
    categories: Sequence | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None


# The nodes of one tree, indexed by node ID. The root is at index 0.
Tree = Sequence[Node]
Columns = Mapping[str, np.ndarray]


class CategoryBitset:
    """Bitset of integer category codes with constant-time membership tests."""

    def __init__(self, codes: Sequence[int]):
        codes = np.asarray(codes, np.intp)
        mask = np.zeros(codes.max(initial=0) + 2, bool)
        mask[codes] = True
        self._bits = np.packbits(mask)

    @cached_property
    def _is_listed(self) -> np.ndarray:
        return np.unpackbits(self._bits).view(bool)

    def __iter__(self) -> Iterator[int]:
        return iter(np.flatnonzero(np.unpackbits(self._bits)).tolist())

    def holds(self, codes: np.ndarray) -> np.ndarray:
        return self._is_listed.take(codes, mode="clip")


def encode_categories(values: pa.Array, categories: Sequence[str]) -> np.ndarray:
    """Encode values as indices into the sorted ``categories``; nulls and unseen values get ``len(categories)``.

    Only distinct values are looked up, by binary search, so a batch never scans the full category list.
    """

    def lookup_code(value: str | None) -> int:
        index = len(categories) if value is None else bisect_left(categories, value)
        return (
            index
            if index < len(categories) and categories[index] == value
            else len(categories)
        )

    distinct_values = pc.unique(values)
    codes = np.array(
        [lookup_code(value) for value in distinct_values.to_pylist()], np.int32
    )
    return codes[np.asarray(pc.index_in(values, distinct_values))]


def predict_leaf_indices(
    tree: Tree, columns: Columns, node_index: int = 0
) -> np.ndarray:
    """Return each row's leaf index. Categories must be integer codes, stored in nodes as a CategoryBitset.

    Recurses directly because a recursive closure would keep ``columns`` in memory until the next garbage collection.
    """
    node = tree[node_index]
    if node.feature is None:
        return np.min_scalar_type(len(tree)).type(node_index)
    if node.categories is None:
        goes_left = columns[node.feature] <= node.threshold
    else:
        goes_left = node.categories.holds(columns[node.feature])
    left = predict_leaf_indices(tree, columns, node.left_node)
    right = predict_leaf_indices(tree, columns, node.right_node)
    # Branchless equivalent of np.where(goes_left, left, right).
    return right ^ (left ^ right) * goes_left.view(np.uint8)


def predict_tree(tree: Tree, columns: Columns) -> np.ndarray:
    return np.array([node.leaf_value or 0.0 for node in tree]).take(
        predict_leaf_indices(tree, columns)
    )


@dataclass(frozen=True)
class TreeEnsemble:
    """Boosted-tree model that predicts exp(``base_score`` + the sum of a row's leaf values)."""

    features: Sequence[str]
    base_score: float
    trees: Sequence[Tree]

    @classmethod
    def from_row(cls, run: Row) -> "TreeEnsemble":
        """Deserialize a model from a saved run's ``features``, ``base_score`` and flat list of ``nodes``."""
        nodes_by_tree = defaultdict(list)
        for node in sorted(
            run["nodes"],
            key=lambda node: (node["tree"], node["node"] != 0, node["node"]),
        ):
            nodes_by_tree[node["tree"]].append(node.asDict())

        def build_tree(node_records: list[dict]) -> Tree:
            index_by_id = {
                node["node"]: index for index, node in enumerate(node_records)
            } | {None: None}
            nodes = (
                Node(*(node[field] for field in Node._fields)) for node in node_records
            )
            return [
                n._replace(
                    left_node=index_by_id[n.left_node],
                    right_node=index_by_id[n.right_node],
                )
                for n in nodes
            ]

        return cls(
            list(run["features"]),
            run["base_score"],
            [build_tree(nodes) for nodes in nodes_by_tree.values()],
        )

    def to_record(self) -> dict:
        """Serialize the model to the fields that :meth:`from_row` reads. Tree numbers are 1-based."""
        nodes = [
            {"tree": tree_no, "node": node_no, **node._asdict()}
            for tree_no, tree in enumerate(self.trees, start=1)
            for node_no, node in enumerate(tree)
        ]
        return {
            "features": list(self.features),
            "base_score": self.base_score,
            "nodes": nodes,
        }

    @cached_property
    def inputs(self) -> dict[str, list[str] | None]:
        """Mapping from each split feature to the sorted categories used in its splits, or None if numeric."""
        vocabularies = {}
        for node in (
            node for tree in self.trees for node in tree if node.feature is not None
        ):
            if node.categories is None:
                vocabularies[node.feature] = None
            else:
                vocabularies.setdefault(node.feature, set()).update(
                    c for c in node.categories if c is not None
                )
        return {
            name: None if vocab is None else sorted(vocab)
            for name, vocab in vocabularies.items()
        }

    @cached_property
    def _coded_trees(self) -> list[Tree]:
        codes = {
            name: {c: code for code, c in enumerate(vocab or ())}
            for name, vocab in self.inputs.items()
        }

        def encode_node(node: Node) -> Node:
            if node.feature is None or node.categories is None:
                return node
            return node._replace(
                categories=CategoryBitset(
                    [codes[node.feature][c] for c in node.categories if c is not None]
                )
            )

        return [[encode_node(node) for node in tree] for tree in self.trees]

    def encode(self, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Encode the model inputs present in ``batch`` as numeric arrays. Nulls always go to the right child."""
        return {
            name: (
                np.asarray(batch[name], float)
                if vocab is None
                else encode_categories(batch[name], vocab)
            )
            for name, vocab in self.inputs.items()
            if name in batch.schema.names
        }

    def leaves(self, columns: Columns, num_rows: int) -> Iterator[np.ndarray]:
        """Yield each row's leaf index, one array per tree."""
        return (
            np.broadcast_to(predict_leaf_indices(tree, columns), num_rows)
            for tree in self._coded_trees
        )

    def staged_predictions(
        self, columns: Columns, num_rows: int
    ) -> Iterator[np.ndarray]:
        """Yield the ensemble's predictions after each boosting round."""
        scores = np.full(num_rows, self.base_score)
        for tree in self._coded_trees:
            scores += predict_tree(tree, columns)
            yield np.exp(scores)

    def predict(self, columns: Columns, num_rows: int) -> np.ndarray:
        scores = np.full(num_rows, self.base_score)
        for tree in self._coded_trees:
            scores += predict_tree(tree, columns)
        return np.exp(scores)

    def prediction(self, condition: Column | None = None) -> Column:
        """Return a prediction column for encoded rows. Rows failing ``condition`` skip scoring and get null."""
        column_names = ["wanted", *self.inputs]

        @F.arrow_udf("double")
        def score(*arrays: pa.Array) -> pa.Array:
            batch = pa.record_batch(list(arrays), column_names).filter(arrays[0])
            predictions = pa.array(self.predict(self.encode(batch), batch.num_rows))
            return pc.replace_with_mask(
                pa.nulls(len(arrays[0]), pa.float64()), arrays[0], predictions
            )

        return score(F.lit(True) if condition is None else condition, *self.inputs)
