"""Tests for the Tweedie models on synthetic data with a known signal."""

from dataclasses import replace
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from tests.support import frame
from tillcast.models import blocks, boosting
from tillcast.models.linear import LinearModel
from tillcast.models.per_store import fit_store_models, predict_by_store
from tillcast.models.settings import BoostingSettings
from tillcast.session import materialize

STORE_LIFT = {"a": 0.3, "b": 2.0, "c": 0.5, "d": 3.0}
SMALL_SETTINGS = BoostingSettings(
    ("store_id", "level", "weekend", "constant"), trees=4, learning_rate=0.6, leaves=6
)


@pytest.fixture(scope="module")
def planted():
    rng, num_rows = np.random.default_rng(1), 6000
    pdf = pd.DataFrame(
        {"store_id": rng.choice(list(STORE_LIFT), num_rows), "constant": 1}
    )
    pdf = pdf.assign(
        level=rng.integers(-8, 8, num_rows) / 8, weekend=rng.integers(0, 2, num_rows)
    )
    rate = pdf.store_id.map(STORE_LIFT) * np.exp(pdf.level + 0.5 * pdf.weekend)
    return pdf.assign(
        rate=rate,
        sales=rng.poisson(rate).astype("int32"),
        held_out=rng.random(num_rows) < 0.2,
    )


@pytest.fixture(scope="module")
def rows(spark, planted):
    return materialize(spark.createDataFrame(pa.table(planted)))


def fit(df, *candidates):
    return boosting.fit_boosted_trees(df, F.col("held_out"), candidates)


def tweedie_loss(sales: pd.Series, predicted: pd.Series, power: float) -> float:
    return (
        sales * predicted ** (1 - power) / (power - 1)
        + predicted ** (2 - power) / (2 - power)
    ).sum()


@pytest.mark.parametrize("feature, power", [("store_id", 1.1), ("level", 1.6)])
def test_stump_finds_optimal_split(rows, planted, feature, power):
    train = planted[~planted.held_out]
    split_masks = [train.level <= value for value in set(train.level)]
    if feature == "store_id":
        split_masks = [
            train.store_id.isin(stores)
            for size in (1, 2)
            for stores in combinations(STORE_LIFT, size)
        ]
    min_loss = min(
        tweedie_loss(train.sales, train.sales.groupby(mask).transform("mean"), power)
        for mask in split_masks
    )
    (stump,) = fit(
        rows, BoostingSettings((feature,), power, trees=1, learning_rate=1, leaves=2)
    )
    scored = frame(
        rows.where("NOT held_out").withColumn("predicted", stump.model.prediction())
    )
    assert tweedie_loss(scored.sales, scored.predicted, power) == pytest.approx(
        min_loss, rel=1e-7
    )


def test_boosting_learns_signal_and_reports_validation_mae(rows):
    ((model, curve),) = fit(rows, replace(SMALL_SETTINGS, trees=8))
    scored = frame(rows.where("held_out").withColumn("predicted", model.prediction()))
    assert np.corrcoef(scored.rate, scored.predicted)[0, 1] > 0.98
    assert (scored.sales - scored.predicted).abs().mean() == pytest.approx(
        min(curve), rel=1e-9
    )
    assert len(model.trees) == np.argmin(curve) + 1 and "constant" not in model.inputs
    assert (
        max(sum(node.feature is None for node in tree) for tree in model.trees)
        == SMALL_SETTINGS.leaves
    )


def test_fit_is_independent_of_partitioning_checkpoints_and_other_candidates(
    rows, monkeypatch
):
    (single_fit,) = fit(rows.coalesce(1), SMALL_SETTINGS)
    checkpoint = Mock(wraps=materialize)
    monkeypatch.setattr(blocks, "materialize", checkpoint)
    monkeypatch.setattr(boosting, "TREES_PER_UPDATE", 1)
    monkeypatch.setattr(boosting, "CHAINED_UPDATES", 2)
    monkeypatch.setattr(blocks, "MERGE_FAN_IN", 2)
    _, batched_fit = fit(
        rows.repartition(5), replace(SMALL_SETTINGS, power=1.7, trees=1), SMALL_SETTINGS
    )
    assert batched_fit.model == single_fit.model and batched_fit.curve == pytest.approx(
        single_fit.curve, rel=1e-12
    )
    assert checkpoint.call_count == 1


def test_evicted_blocks_are_recomputed(spark, rows, monkeypatch):
    (baseline,) = fit(rows, SMALL_SETTINGS)
    original_sum = blocks.Blocks.sum

    def clear_cache_and_sum(self, stats_fn):
        spark.catalog.clearCache()
        return original_sum(self, stats_fn)

    monkeypatch.setattr(boosting, "TREES_PER_UPDATE", 2)
    monkeypatch.setattr(blocks.Blocks, "sum", clear_cache_and_sum)
    assert fit(rows, SMALL_SETTINGS) == [baseline]


def test_training_stops_when_validation_stops_improving(rows):
    inverted_holdout_df = rows.withColumn(
        "sales", F.expr("IF(held_out, int(2 / rate), sales)")
    )
    ((model, curve),) = fit(
        inverted_holdout_df, replace(SMALL_SETTINGS, trees=100, patience=3)
    )
    assert (len(model.trees), len(curve)) == (1, 4)


def test_single_fit_returns_early_stopped_and_fixed_round_models(rows):
    inverted_holdout_df = rows.withColumn(
        "sales", F.expr("IF(held_out, int(2 / rate), sales)")
    ).coalesce(1)
    settings = replace(SMALL_SETTINGS, trees=100, leaves=2, patience=1)
    early_stopped, fixed = boosting.fit_boosted_trees(
        inverted_holdout_df, F.col("held_out"), [settings], fixed_rounds=3
    )
    (refitted,) = fit(
        inverted_holdout_df.where("NOT held_out"), replace(settings, trees=3)
    )
    assert [early_stopped] == fit(inverted_holdout_df, settings) and len(
        early_stopped.curve
    ) == 2
    assert fixed.model == refitted.model


def test_leaves_respect_min_leaf_rows(rows):
    ((model, _),) = fit(
        rows, replace(SMALL_SETTINGS, trees=1, leaves=63, min_leaf_rows=700)
    )
    leaf_sizes = frame(rows.where("NOT held_out").groupBy(model.prediction()).count())[
        "count"
    ]
    assert len(leaf_sizes) > 2 and leaf_sizes.min() >= 700


@pytest.mark.parametrize(
    "sales, message", [("0", "all zero"), ("sales - 1", "negative")]
)
def test_invalid_sales_are_rejected(rows, sales, message):
    invalid_df = rows.withColumn("sales", F.expr(sales))
    with pytest.raises(ValueError, match=message):
        fit(invalid_df, SMALL_SETTINGS)
    with pytest.raises(ValueError, match=message):
        LinearModel.fit(invalid_df, ["level"])


@pytest.mark.parametrize(
    "wrong",
    [{"power": 2}, {"leaves": 1}, {"learning_rate": 0}, {"features": ("item_id",)}],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        BoostingSettings(**wrong)


@pytest.mark.parametrize("feature, count", [("store_id", 600), ("item_id", 70_000)])
def test_learns_category_means_of_high_cardinality_features(spark, feature, count):
    columns = [
        f"string(id % {count}) AS {feature}",
        f"IF(hash(id % {count}) > 0, 20, 1) AS sales",
    ]
    df = spark.range(140_000).selectExpr(*columns, "false AS held_out")
    settings = BoostingSettings(
        (feature,), trees=2, learning_rate=1, leaves=2, split_on_item=True
    )
    ((model, _),) = fit(df, settings)
    assert df.agg(F.max(F.abs(F.col("sales") - model.prediction()))).first()[0] < 1e-3


def test_linear_fit_matches_mllib(rows):
    assembled = VectorAssembler(
        inputCols=["level", "weekend"], outputCol="features"
    ).transform(rows)
    regression = GeneralizedLinearRegression(
        labelCol="sales", family="tweedie", variancePower=1.1, linkPower=0
    )
    mllib_model = regression.fit(assembled)
    model = LinearModel.fit(rows, ["level", "weekend", "constant"])
    assert model.coefficients[:2] == pytest.approx(
        list(mllib_model.coefficients), rel=1e-6
    )
    assert model.base_score + model.coefficients[2] == pytest.approx(
        mllib_model.intercept, rel=1e-6
    )


def test_linear_fit_persists_compact_rows_to_disk_only(spark, rows, monkeypatch):
    def get_cached_rdd_sizes():
        return {
            info.id(): (info.memSize(), info.diskSize())
            for info in spark._jsc.sc().getRDDStorageInfo()
        }

    existing_rdds = get_cached_rdd_sizes()
    sizes = []
    original_sum = blocks.Blocks.sum

    def sum_and_record_cache_sizes(self, stats_fn):
        sums = original_sum(self, stats_fn)
        sizes.extend(
            size
            for rdd_id, size in get_cached_rdd_sizes().items()
            if rdd_id not in existing_rdds
        )
        return sums

    monkeypatch.setattr(blocks.Blocks, "sum", sum_and_record_cache_sizes)
    LinearModel.fit(rows.coalesce(1), ["level", "weekend", "constant"])
    memory_bytes, disk_bytes = np.max(sizes, axis=0)
    assert memory_bytes == 0 and 0 < disk_bytes < 12 * rows.count()


def test_stores_use_own_model_or_fall_back_to_global_mean(spark):
    features = [
        "1D AS rmean_28",
        "1D AS rmean_7",
        "1D AS price_rel_mean",
        "1 AS wday",
        "1 AS month",
    ]
    store_expr = "CASE WHEN id < 99 THEN 'small' WHEN id < 300 THEN 'idle' WHEN id < 400 THEN 'slow' ELSE 'busy' END"
    sales_expr = "map('small', 1, 'idle', 0, 'slow', 2, 'busy', 9)[store_id] AS sales"
    train_df = spark.range(1000).selectExpr(
        f"{store_expr} AS store_id", sales_expr, *features
    )
    scoring_df = train_df.unionByName(train_df.withColumn("store_id", F.lit("unseen")))
    actual = (
        frame(predict_by_store(scoring_df, fit_store_models(train_df)))
        .groupby("store_id")
        .mean()
    )
    expected = {"busy": 9, "slow": 2} | dict.fromkeys(
        ["small", "idle", "unseen"], 5.699
    )
    assert actual.predicted_sales.to_dict() == pytest.approx(expected)
    assert list(actual.used_fallback) == [0, 1, 0, 1, 1] and list(
        actual.train_rows
    ) == [600, 201, 100, 99, 0]
