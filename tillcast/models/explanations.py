"""Decomposition of boosted-tree forecasts into one multiplicative factor per feature."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import SERIES_DATE_KEY
from tillcast.models.blocks import coalesce_batches, row_limited_batches
from tillcast.models.trees import Tree, TreeEnsemble


def _count_rows_per_leaf(model: TreeEnsemble, encoded_df: DataFrame) -> np.ndarray:
    """Count the rows in each leaf of each tree. Tasks pre-aggregate, so their output is bounded by model size."""
    shape = len(model.trees), max(map(len, model.trees), default=1)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in coalesce_batches(batches):
            for tree_totals, leaves in zip(
                totals, model.leaves(model.encode(batch), batch.num_rows), strict=True
            ):
                tree_totals += np.bincount(leaves, minlength=len(tree_totals))
        yield pa.record_batch(
            {"leaf": np.flatnonzero(totals), "rows": totals[totals > 0]}
        )

    counts_df = encoded_df.select("sales", *model.inputs).mapInArrow(
        count_partition, "leaf long, rows long"
    )
    with row_limited_batches(encoded_df.sparkSession):
        leaves, counts = counts_df.groupBy("leaf").agg(F.sum("rows")).toArrow().columns
    return np.bincount(leaves.to_numpy(), counts.to_numpy(), math.prod(shape)).reshape(
        shape
    )


def _path_contributions(
    tree: Tree, counts: np.ndarray, features: Sequence[str]
) -> tuple[float, np.ndarray]:
    """Return the root value and, for each node, the cumulative feature contributions along its decision path."""
    bfs_order = [0]
    for node_id in bfs_order:
        if tree[node_id].feature is not None:
            bfs_order += [tree[node_id].left_node, tree[node_id].right_node]
    splits = [
        (n, [tree[n].left_node, tree[n].right_node])
        for n in bfs_order
        if tree[n].feature is not None
    ]

    values = np.array([node.leaf_value or 0.0 for node in tree])
    counts = counts.copy()
    for node_id, children in reversed(splits):
        counts[node_id] = counts[children].sum()
        values[node_id] = np.average(
            values[children], weights=counts[children] if counts[node_id] else None
        )
    contributions = np.zeros((len(tree), len(features)))
    for node_id, children in splits:
        contributions[children] = contributions[node_id]
        contributions[children, features.index(tree[node_id].feature)] += (
            values[children] - values[node_id]
        )
    return values[0], contributions


def explain_forecasts(
    model: TreeEnsemble, train_df: DataFrame, encoded_df: DataFrame
) -> DataFrame:
    """Return the ``factor`` by which each feature scales the forecast, for every row of ``encoded_df``.

    A node's value is the mean of its children's, weighted by the encoded ``train_df`` rows that reach them.
    Each change in value along a row's decision path is attributed to the split feature, so ``base_forecast``
    times the product of a row's factors equals its forecast. Scans each table once and shuffles no input rows.
    """
    features = list(model.features)
    leaf_counts = _count_rows_per_leaf(model, train_df)
    trees = [
        _path_contributions(tree, counts, features)
        for tree, counts in zip(model.trees, leaf_counts, strict=True)
    ]
    input_cols = ["date", *model.inputs]

    @F.arrow_udf("array<double>")
    def compute_factors(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(arrays), input_cols)
        totals = np.zeros((batch.num_rows, len(features)))
        for (_, contributions), leaves in zip(
            trees, model.leaves(model.encode(batch), batch.num_rows), strict=True
        ):
            totals += contributions[leaves]
        offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * len(features)
        return pa.ListArray.from_arrays(offsets, np.exp(totals).ravel())

    base_forecast = math.exp(
        model.base_score + sum(root_value for root_value, _ in trees)
    )
    factors_df = encoded_df.select(
        *SERIES_DATE_KEY, compute_factors(*input_cols).alias("factors")
    )
    exploded_df = factors_df.select(
        *SERIES_DATE_KEY, F.posexplode_outer("factors").alias("place", "factor")
    ).dropna()
    feature = F.get(F.lit(features).cast("array<string>"), F.col("place"))
    return exploded_df.select(
        *SERIES_DATE_KEY,
        feature.alias("feature"),
        "factor",
        F.lit(base_forecast).alias("base_forecast")
    )
