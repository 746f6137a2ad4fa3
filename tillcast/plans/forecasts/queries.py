"""Queries for batch and per-request forecasting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import SERIES_KEY
from tillcast.functions.replies import classify_reply, reply_units
from tillcast.jobs import assortment, forecasting, training
from tillcast.language import stand_ins
from tillcast.language.backends import LiveBackend, get_latest_forecast_replies
from tillcast.models.registry import load_forecaster
from tillcast.models.settings import QUICK_FIT
from tillcast.operators import requests
from tillcast.operators.cold_start import add_archetype_baselines
from tillcast.operators.holdout import REPORT_ROWS
from tillcast.operators.series import last_export_day
from tillcast.plans.workspace import Workspace
from tillcast.session import run_concurrently, stage


def _parsed_requests(data: Workspace) -> DataFrame:
    return stage(requests.parse_requests(data.table("forecast_requests")))


def _build_prompts(data: Workspace) -> DataFrame:
    return forecasting.build_request_prompts(
        _parsed_requests(data), data.series, data.calendar, data.forecaster
    )


def score_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every series and day with the latest saved model, and save the predictions."""
    data = Workspace(spark, data_dir)
    return forecasting.score_panel(
        data.encoded, data.forecaster.model, data.output("scores")
    )


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 28 days after the export for every series still on sale, and save the result."""
    data = Workspace(spark, data_dir)
    return forecasting.write_recursive_forecast(
        data.series,
        data.calendar,
        data.forecaster,
        last_export_day(data.export),
        data.output("ahead"),
    )


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the dashboard table of recent actuals, holdout forecasts and summary metrics per series."""
    data = Workspace(spark, data_dir)
    recent_rows = data.recent(REPORT_ROWS)
    return forecasting.write_forecast_report(
        data.features, data.forecaster, data.output("report"), recent_rows
    )


def cold_start_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily cold-start forecast for each new listing: its archetype's mean sales in the train split."""
    data = Workspace(spark, data_dir)
    return add_archetype_baselines(
        data.table("new_listings").select("listing_id", *SERIES_KEY), data.encoder
    )


def forecast_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then label new items and return a daily cold-start forecast per listed series."""
    data = Workspace(spark, data_dir)
    run = training.train_forecaster(
        data.packed, data.labels, data.warehouse.model_folder, settings=QUICK_FIT
    )
    listings = data.table("new_listings")
    backend = LiveBackend.of(stand_ins.label_by_listing)
    return assortment.forecast_new_listings(
        listings, data.labels, run.bundle, backend, data.warehouse
    )


def assortment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a 28-day forecast for each exported or listed series, using its best available method."""
    data = Workspace(spark, data_dir)
    backend = LiveBackend.of(stand_ins.label_by_listing)
    return assortment.forecast_assortment(
        data, data.labels, data.bundle, backend, data.warehouse
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast request's validation status without calling any model."""
    data = Workspace(spark, data_dir)
    return requests.validate_requests(
        _parsed_requests(data), data.series, data.calendar
    )


def request_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent sales and events included in each valid request's prompt."""
    data = Workspace(spark, data_dir)
    return requests.request_context(_parsed_requests(data), data.series, data.calendar)


def forecast_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the LLM prompt for each valid request."""
    prompts = _build_prompts(Workspace(spark, data_dir))
    return prompts.selectExpr(
        "request_id", "history_text", "event_name AS target_event", "prompt"
    )


def llm_adjust_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each prompt to a rule-based LLM stub, and return the logged reply and adjusted forecast."""
    data = Workspace(spark, data_dir)
    backend = LiveBackend.of(
        stand_ins.forecast_by_lags, calls_per_task=stand_ins.CALLS_PER_TASK
    )
    return forecasting.adjust_requested_forecasts(
        _build_prompts(data), backend, data.output("calls")
    )


def parse_forecast_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the forecast units from the latest recorded reply for each series and day."""
    latest_replies = get_latest_forecast_replies(
        Workspace(spark, data_dir).table("forecast_replies")
    )
    parsed_columns = {
        "outcome": classify_reply(F.col("reply")),
        "reply_units": reply_units(F.col("reply")),
    }
    return latest_replies.withColumns(parsed_columns).select(
        *SERIES_KEY, "target_date", "reply_id", *parsed_columns
    )


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a response for each request, using recorded replies instead of live LLM calls."""
    data = Workspace(spark, data_dir)
    backend = data.recorded_replies
    forecaster, _ = run_concurrently(
        spark, [lambda: data.forecaster, lambda: backend.newest]
    )
    return forecasting.predict_requests(
        data.table("forecast_requests"),
        data.series,
        data.calendar,
        forecaster,
        backend,
        data.warehouse.responses,
    )


def approx_hot_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that receive at least 0.5% of all requests."""
    return requests.find_hot_series(
        Workspace(spark, data_dir).table("forecast_requests")
    )
