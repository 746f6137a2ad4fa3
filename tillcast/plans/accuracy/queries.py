"""Queries that evaluate the latest saved model, using recorded replies instead of live LLM calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import SERIES_KEY, SERIES_DATE_KEY
from tillcast.jobs import forecasting
from tillcast.models.recursive import recursive_forecast
from tillcast.operators import accuracy, cold_start, holdout
from tillcast.operators.features import pack_feature_days, build_priced_series
from tillcast.operators.series import export_as_of
from tillcast.plans.workspace import Workspace
from tillcast.session import run_concurrently, stage


def _forecast_holdout(data: Workspace, series: DataFrame | None = None) -> DataFrame:
    backend = data.recorded_replies
    forecaster, _ = run_concurrently(
        data.spark, [lambda: data.forecaster, lambda: backend.newest]
    )
    recent_rows = data.recent(holdout.BACKTEST_ROWS)
    return forecasting.backtest(
        recent_rows, data.calendar, forecaster, backend, data.output("backtest"), series
    )


def _backtest(data: Workspace, series: DataFrame | None = None) -> DataFrame:
    return accuracy.compare_by_series(_forecast_holdout(data, series))


def _predict_test_split(data: Workspace) -> DataFrame:
    return data.forecaster.predict(data.test)


def holdout_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily backtest rows with the history shown to the LLM and the baseline and adjusted forecasts."""
    return _forecast_holdout(Workspace(spark, data_dir))


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline and adjusted forecast errors over the last 28 rows of each series."""
    return _backtest(Workspace(spark, data_dir))


def backtest_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a seeded 10% sample of series, stratified by archetype, using a tenth of the LLM calls."""
    data = Workspace(spark, data_dir)
    sampled_series = stage(holdout.sample_series(data.recent(1), data.labels))
    return sampled_series.join(_backtest(data, sampled_series), SERIES_KEY).drop(
        "improvement_pct", "hybrid_wins"
    )


def compare_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare adjusted and baseline forecasts overall and by store, archetype and day type."""
    data = Workspace(spark, data_dir)
    return accuracy.compare_by_segment(
        _forecast_holdout(data), data.labels, data.calendar
    )


def blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error per archetype for each candidate blend weight of the adjusted forecast."""
    data = Workspace(spark, data_dir)
    return accuracy.evaluate_blend_weights(_forecast_holdout(data), data.labels)


def forecast_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation and test error and bias, overall and by store, department and archetype."""
    data = Workspace(spark, data_dir)
    scored = data.forecaster.predict(data.recent().filter(~data.cutoffs.is_train))
    return accuracy.errors_by_segment(data.cutoffs.label(scored))


def naive_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's test error with naive baselines for each archetype."""
    return accuracy.evaluate_naive_baselines(
        _predict_test_split(Workspace(spark, data_dir))
    )


def worst_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten series per store with the highest test error by monetary value."""
    return accuracy.rank_worst_series(_predict_test_split(Workspace(spark, data_dir)))


def hierarchy_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate test forecasts to the store, state, department, category and chain levels."""
    return accuracy.aggregate_hierarchy(_predict_test_split(Workspace(spark, data_dir)))


def hierarchy_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test error of daily totals at each hierarchy level, from item to chain."""
    return accuracy.hierarchy_errors(_predict_test_split(Workspace(spark, data_dir)))


def horizon_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive forecast error by horizon over the test period.

    The forecast uses the export as of the validation cutoff, so it sees the test period's listed prices but not its sales.
    """
    data = Workspace(spark, data_dir)
    origin = data.calendar.filter(F.col("date") == data.cutoffs.validation_end).first()[
        "d"
    ]
    history = pack_feature_days(
        build_priced_series(
            export_as_of(data.export, origin), data.calendar, data.prices
        )
    )
    forecasts = recursive_forecast(history, data.calendar, data.forecaster, origin)
    return accuracy.horizon_errors(_predict_test_split(data), forecasts)


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test forecasts with 90% prediction intervals calibrated on the validation split."""
    data = Workspace(spark, data_dir)
    intervals = accuracy.add_prediction_intervals(
        data.forecaster.predict(data.validation), _predict_test_split(data)
    )
    return intervals.select(*SERIES_DATE_KEY, "sales", "predicted_sales", "low", "high")


def scaled_series_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' holdout error, scaled by its own week-over-week change."""
    data = Workspace(spark, data_dir)
    return holdout.compute_scaled_errors(
        data.features, data.forecaster, recent=data.recent(holdout.HOLDOUT_ROWS)
    )


def approx_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of validation residuals per store and archetype."""
    data = Workspace(spark, data_dir)
    return accuracy.compute_residual_quantiles(data.forecaster.predict(data.validation))


def cold_start_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the archetype baseline with the global mean over new items' first four weeks."""
    data = Workspace(spark, data_dir)
    return cold_start.evaluate_baselines(
        data.table("new_listings"), data.current_reports, data.encoder
    )
