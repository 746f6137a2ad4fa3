"""Queries that train models or inspect saved ones. Tree models use the ``QUICK_FIT`` settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import SERIES_DATE_KEY
from tillcast.jobs import training
from tillcast.models import explanations, reports
from tillcast.models.per_store import predict_by_store
from tillcast.models.registry import load_forecaster, get_latest_run
from tillcast.models.settings import QUICK_FIT
from tillcast.operators import cold_start
from tillcast.operators.keyed import with_join_hint
from tillcast.operators.splits import TEST_DAYS
from tillcast.plans.workspace import Workspace
from tillcast.session import run_concurrently, stage

_FORECAST_COLUMNS = [*SERIES_DATE_KEY, "sales", "predicted_sales"]


def _train(ws: Workspace) -> training.TrainingRun:
    return training.train_forecaster(
        ws.packed, ws.labels, ws.output("models"), settings=QUICK_FIT
    )


def train_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the global boosted-tree model, and return its validation forecasts."""
    ws = Workspace(spark, data_dir)
    forecaster, training_set, _ = _train(ws)
    validation_df = ws.recent().filter(training_set.cutoffs.is_validation)
    metrics = {
        "best_round": F.lit(len(forecaster.model.trees)),
        "validation_mae": F.lit(forecaster.mae),
    }
    return (
        forecaster.predict(validation_df).select(_FORECAST_COLUMNS).withColumns(metrics)
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return its test forecasts before and after a save/load round trip."""
    ws = Workspace(spark, data_dir)
    forecaster, training_set, bundle = _train(ws)
    test_df = ws.recent(TEST_DAYS).filter(training_set.cutoffs.is_test)
    before_df = forecaster.predict(test_df).withColumnRenamed(
        "predicted_sales", "predicted_before"
    )
    after_df = load_forecaster(spark, bundle).predict(
        before_df.select(*test_df.columns, "predicted_before")
    )
    output_columns = [
        *SERIES_DATE_KEY,
        "sales",
        "item_target_enc",
        "llm_archetype",
        "predicted_before",
    ]
    return after_df.selectExpr(*output_columns, "predicted_sales AS predicted_after")


def tweedie_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the log-linear model, and return its validation forecasts."""
    ws = Workspace(spark, data_dir)
    run = training.train_linear_forecaster(ws.training_set, ws.output("models"))
    return run.forecaster.predict(ws.validation).select(_FORECAST_COLUMNS)


def direct_horizon_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model using only features known four weeks ahead, and return its test forecasts."""
    ws = Workspace(spark, data_dir)
    run = training.train_direct_forecaster(
        ws.training_set, ws.packed, ws.output("models"), QUICK_FIT
    )
    return run.forecaster.predict(run.data.test).select(_FORECAST_COLUMNS)


def per_store_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per store and return the validation forecasts."""
    ws = Workspace(spark, data_dir)
    models = training.train_store_models(ws.train, ws.output("models"))
    forecasts = predict_by_store(ws.validation, models)
    return forecasts.select(
        *SERIES_DATE_KEY, "sales", "train_rows", "used_fallback", "predicted_sales"
    )


def cold_start_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a cold-start model and return forecasts and actuals for each new listing's first four weeks."""
    ws = Workspace(spark, data_dir)
    run = training.train_launch_forecaster(
        ws.training_set, ws.output("models"), QUICK_FIT
    )
    department_prices = stage(cold_start.aggregate_department_prices(ws.train))
    launch_days = cold_start.explode_launch_days(
        ws.table("new_listings"), department_prices
    )
    forecasts = cold_start.attach_actuals(
        run.forecaster.predict(launch_days), ws.current_reports
    )
    return forecasts.select(
        "listing_id", "date", "llm_archetype", "predicted_sales", "actual_sales"
    )


def item_identity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train trees with item and store ID features; return validation forecasts with training row counts per item."""
    ws = Workspace(spark, data_dir)
    run = training.train_identity_forecaster(
        ws.training_set, ws.output("models"), QUICK_FIT
    )
    items = with_join_hint(
        ws.encoder.items.select("item_id", "train_rows"), ws.encoder.item_count
    )
    forecasts = (
        run.forecaster.predict(ws.validation)
        .join(items, "item_id", "left")
        .fillna({"train_rows": 0})
    )
    return forecasts.select(*SERIES_DATE_KEY, "sales", "train_rows", "predicted_sales")


def latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest saved model's training timestamp, error and size."""
    return reports.describe_runs(
        get_latest_run(Workspace(spark, data_dir).table("model_runs"))
    )


def split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's features by the number of splits that use them."""
    return reports.split_importance(Workspace(spark, data_dir).table("model_runs"))


def explain_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the latest saved model's test forecasts into a shared baseline times one factor per feature."""
    ws = Workspace(spark, data_dir)
    model = ws.forecaster.model
    train_df = ws.encoded.filter(ws.cutoffs.is_train)
    return explanations.explain_forecasts(
        model, train_df, ws.encoder.transform(ws.test)
    )


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's validation error per boosting round, up to the early stopping point."""
    ws = Workspace(spark, data_dir)
    validation_df = ws.encoder.transform(ws.validation)
    return reports.apply_early_stopping(
        reports.error_curves(ws.table("model_runs"), validation_df)
    )


def compare_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved models on the same test set to check whether the latest performs best."""
    ws = Workspace(spark, data_dir)
    return reports.compare_runs(ws.table("model_runs"), ws.encoder.transform(ws.test))
