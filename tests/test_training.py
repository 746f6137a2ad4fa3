"""Tests for holdout accuracy of each trained model, data leakage, and the model registry."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    ExpectedResults,
    assert_same_rows,
    frame,
    get_executed_plan,
    settings,
)
from tillcast.columns import SERIES_DATE_KEY
from tillcast.jobs import training
from tillcast.models import registry, reports
from tillcast.models.linear import LINEAR_FEATURES, LOG_SCALED_FEATURES
from tillcast.models.settings import QUICK_FIT
from tillcast.plans.training import queries
from tillcast.session import local_table

TWO_TREES = replace(QUICK_FIT, trees=2, leaves=4)


def assert_beats_mean_baseline(
    forecasts, expected_rows, mean: float, ratio: float, column="predicted_sales"
):
    """Assert one positive forecast per expected row and an MAE of at most ``ratio`` times the mean baseline's."""
    assert (
        len(forecasts)
        == len(expected_rows)
        == len(forecasts.merge(expected_rows, on=[*SERIES_DATE_KEY, "sales"]))
    )
    assert np.isfinite(forecasts[column]).all() and (forecasts[column] > 0).all()
    assert (forecasts.sales - forecasts[column]).abs().mean() <= ratio * (
        forecasts.sales - mean
    ).abs().mean()


@pytest.fixture(scope="module")
def splits(sample):
    return dict(list(sample.frame("model_input").groupby("split")))


@pytest.fixture(scope="module")
def mean(splits):
    return splits["train"].sales.mean()


def test_global_model_stops_early(spark, sample, splits, mean, monkeypatch):
    monkeypatch.setattr(training, "register", Mock(wraps=training.register))
    result = frame(queries.train_forecaster(spark, sample.folder))
    assert_beats_mean_baseline(result, splits["validation"], mean, 0.8)
    np.testing.assert_allclose(
        result.validation_mae,
        (result.sales - result.predicted_sales).abs().mean(),
        1e-9,
    )
    curve = training.register.call_args.args[0].curve
    assert (
        set(result.best_round)
        == {np.argmin(curve) + 1}
        == {len(curve) - QUICK_FIT.patience}
    )
    assert len(curve) < QUICK_FIT.trees


def test_training_rows_are_not_shuffled_after_explode_without_broadcast(
    spark, data, monkeypatch
):
    monkeypatch.setattr("tillcast.operators.keyed.BROADCAST_ROWS", 0)
    with settings(spark, LARGE_DATA_CONF):
        plan = get_executed_plan(
            training.TrainingSet.prepare(data.packed, data.labels, data.cutoffs).encoded
        )
    after_explode, before_explode = plan.split("Generate")
    assert "SortMergeJoin" in before_explode and "Exchange" not in after_explode


def test_direct_model_encodes_items_before_exploding_days(
    spark, data, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillcast.operators.keyed.BROADCAST_ROWS", 0)
    direct = training.train_direct_forecaster(
        data.training_set, data.packed, str(tmp_path), TWO_TREES
    ).data
    with settings(spark, LARGE_DATA_CONF):
        after_explode, before_explode = get_executed_plan(direct.encoded).split(
            "Generate"
        )
    assert "SortMergeJoin" in before_explode and "Exchange" not in after_explode
    columns = ["item_id", "date", *training.DIRECT_FEATURES]
    assert_same_rows(
        direct.encoded.select(columns),
        data.encoder.transform(direct.rows).select(columns),
    )


def test_categorical_item_model_beats_baseline_on_rare_items(
    spark, sample, splits, mean
):
    result = frame(queries.item_identity_model(spark, sample.folder))
    counts = splits["train"].item_id.value_counts()
    assert_beats_mean_baseline(result, splits["validation"], mean, 0.75)
    assert (result.train_rows == result.item_id.map(counts).fillna(0)).all()
    rare_item_rows = result[result.train_rows.between(1, counts.median())]
    assert_beats_mean_baseline(rare_item_rows, rare_item_rows, mean, 0.75)


def test_model_bundle_roundtrip_preserves_predictions(spark, sample, splits, mean):
    result = frame(queries.model_roundtrip(spark, sample.folder))
    assert_beats_mean_baseline(result, splits["test"], mean, 0.8, "predicted_after")
    expected = result[SERIES_DATE_KEY].merge(splits["test"])
    assert (result.predicted_before == result.predicted_after).all()
    assert (result.llm_archetype == expected.llm_archetype).all()
    np.testing.assert_allclose(result.item_target_enc, expected.item_target_enc)


def test_linear_model_minimizes_tweedie_loss(spark, sample, splits):
    def build_design_matrix(pdf):
        terms = [
            np.log1p(pdf[name]) if name in LOG_SCALED_FEATURES else pdf[name]
            for name in LINEAR_FEATURES
        ]
        return np.column_stack([np.ones(len(pdf)), *terms])

    design = build_design_matrix(splits["train"])
    sales = splits["train"].sales.to_numpy()
    weights = np.zeros(11)
    for _ in range(100):
        predicted = np.exp(design @ weights)
        step = np.linalg.solve(
            design.T * predicted**0.9 @ design,
            design.T @ ((sales - predicted) * predicted**-0.1),
        )
        weights += step / max(1, np.abs(design @ step).max())
    result = frame(queries.tweedie_linear(spark, sample.folder)).merge(
        splits["validation"], how="outer"
    )
    np.testing.assert_allclose(
        result.predicted_sales,
        np.exp(build_design_matrix(result) @ weights),
        rtol=1e-7,
        equal_nan=False,
    )


def test_direct_horizon_model_beats_baseline(spark, sample, splits, mean):
    test_rows = sample.frame(
        "buffered_features", f"date >= '{splits['test'].date.min()}'"
    )
    assert_beats_mean_baseline(
        frame(queries.direct_horizon_forecast(spark, sample.folder)),
        test_rows,
        mean,
        0.85,
    )


def test_per_store_models_beat_baseline(spark, sample, splits, mean):
    result = frame(queries.per_store_models(spark, sample.folder))
    assert_beats_mean_baseline(result, splits["validation"], mean, 0.85)
    assert (
        result.train_rows
        == result.store_id.map(splits["train"].store_id.value_counts())
    ).all()


def test_cold_start_model_beats_baseline(spark, data_root):
    large = ExpectedResults(f"{data_root}/sf0.1")
    result = frame(queries.cold_start_model(spark, large.folder))
    joined = result.merge(large.frame("cold_start_baseline")).merge(
        large.frame("current_reports"), how="left"
    )
    assert len(joined) == len(result) == 28 * len(large.table("cold_start_baseline"))
    np.testing.assert_array_equal(joined.actual_sales, joined.sales)
    assert (
        np.isfinite(result.predicted_sales).all() and (result.predicted_sales > 0).all()
    )
    mean = large.frame("fit_target_encoding").global_mean[0]
    assert (result.actual_sales - result.predicted_sales).abs().mean() <= 0.95 * (
        result.actual_sales - mean
    ).abs().mean()


@pytest.mark.parametrize(
    "name",
    [
        "tweedie_linear",
        "direct_horizon_forecast",
        "per_store_models",
        "cold_start_model",
        "train_forecaster",
    ],
)
def test_edge_case_rows_get_positive_forecasts(spark, tiny, name):
    predicted = frame(getattr(queries, name)(spark, tiny.folder)).predicted_sales
    assert len(predicted) > 0 and np.isfinite(predicted).all() and (predicted > 0).all()


@pytest.fixture(scope="module")
def run(data):
    return training.train_forecaster(
        data.features, data.labels, data.output("models"), settings=TWO_TREES
    )


def test_holdout_sales_do_not_leak_into_training(data, run, tmp_path):
    altered_df = data.features.withColumn(
        "sales", F.when(data.cutoffs.is_test, -5).otherwise(F.col("sales"))
    )
    retrained = training.train_forecaster(
        altered_df, data.labels, str(tmp_path), settings=TWO_TREES
    ).forecaster
    assert (retrained.model, retrained.curve) == (
        run.forecaster.model,
        run.forecaster.curve,
    )
    assert_same_rows(retrained.encoder.items, run.forecaster.encoder.items)


def test_registry_persists_runs_and_ignores_partial_writes(
    spark, data, run, tmp_path, monkeypatch
):
    models = registry.ModelRegistry(spark, str(tmp_path))
    with pytest.raises(LookupError):
        models.load_newest()
    linear = training.train_linear_forecaster(
        data.training_set, models.folder
    ).forecaster
    assert models.load_newest("linear").model == linear.model
    with pytest.raises(LookupError):
        models.load_newest()
    models.save(run.forecaster)

    def fail_on_registry_entry(spark, records, schema):
        return (
            Mock(side_effect=InterruptedError)
            if schema == registry.ENTRY_SCHEMA
            else local_table
        )(spark, records, schema)

    monkeypatch.setattr(registry, "local_table", fail_on_registry_entry)
    with pytest.raises(InterruptedError):
        models.save(replace(run.forecaster, mae=99.0))

    assert models.entries().count() == 2
    assert replace(models.load_newest(), encoder=None) == replace(
        run.forecaster, encoder=None
    )
    split_counts = frame(reports.split_importance(models.tree_runs())).splits
    assert len(split_counts) == 15 and split_counts.sum() == 3 * len(
        run.forecaster.model.trees
    )
    curve = frame(
        reports.error_curves(
            models.tree_runs(), data.encoder.transform(data.validation)
        )
    )
    assert curve.validation_mae.min() == pytest.approx(run.forecaster.mae)


def test_load_newest_filters_by_model_kind(spark, data, run, tmp_path):
    models = registry.ModelRegistry(spark, str(tmp_path))
    models.save(run.forecaster)
    direct = training.train_direct_forecaster(
        data.training_set, data.packed, models.folder, TWO_TREES
    )
    assert models.load_newest().model == run.forecaster.model
    assert models.load_newest("direct").model == direct.forecaster.model


def test_get_latest_run_raises_on_empty_table(data):
    with pytest.raises(LookupError):
        registry.get_latest_run(data.table("model_runs").limit(0))


def test_large_registry_is_scored_in_multiple_passes(data, tiny, monkeypatch):
    monkeypatch.setattr(reports, "MODELS_PER_PASS", 3)
    comparison_df = reports.compare_runs(
        data.table("model_runs"), data.encoder.transform(data.test)
    )
    assert_same_rows(comparison_df, tiny.table("compare_model_runs"))
