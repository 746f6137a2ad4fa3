"""Jobs that run inference with a trained forecaster and persist the predictions."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import SERIES_KEY, SERIES_DATE_KEY
from tillcast.jobs.calls import CallLog, filter_unanswered
from tillcast.language.backends import Backend
from tillcast.models.forecaster import Forecaster, Model
from tillcast.models.recursive import recursive_forecast
from tillcast.operators import holdout, requests
from tillcast.operators.accuracy import compare_by_series, compare_forecasts
from tillcast.operators.adjustment import add_final_prediction, forecast_prompts
from tillcast.operators.features import HORIZON_DAYS
from tillcast.operators.splits import HOLDOUT_ROWS
from tillcast.session import stage, staged
from tillcast.sources.tables import StoredTable

log = logging.getLogger(__name__)


def score_panel(encoded: DataFrame, model: Model, output_folder: str) -> DataFrame:
    """Score every encoded row with any saved model and write the predictions with ``split`` and actual sales."""
    scored = encoded.select(
        *SERIES_DATE_KEY, "split", "sales", model.prediction().alias("predicted_sales")
    )
    return StoredTable(encoded.sparkSession, output_folder).replace(scored)


def write_recursive_forecast(
    series: DataFrame,
    calendar: DataFrame,
    forecaster: Forecaster,
    origin: int,
    output_folder: str,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Write recursive forecasts for the ``horizon`` days after ``origin``, for all series active on that day."""
    forecasts = recursive_forecast(series, calendar, forecaster, origin, horizon)
    return StoredTable(series.sparkSession, output_folder).replace(forecasts)


def write_forecast_report(
    features: DataFrame,
    forecaster: Forecaster,
    output_folder: str,
    recent: DataFrame | None = None,
) -> DataFrame:
    """Write the dashboard table, clustered so that a lookup by item and store skips most of the data."""
    table = StoredTable(
        features.sparkSession, output_folder, cluster_by=SERIES_DATE_KEY
    )
    return table.replace(
        holdout.build_forecast_report(features, forecaster, recent=recent)
    )


def predict_requests(
    raw_requests: DataFrame,
    features: DataFrame,
    calendar: DataFrame,
    forecaster: Forecaster,
    backend: Backend,
    responses: StoredTable,
) -> DataFrame:
    """Process the requests that are not yet in ``responses`` and return all responses.

    Invalid requests get an error status, and failed calls fall back to the rounded baseline. Equivalent
    requests share one call, even across runs. Calls are logged in the ``calls`` subfolder of ``responses``.
    """
    with staged(
        filter_unanswered(requests.parse_requests(raw_requests), responses)
    ) as parsed:
        prompts = forecast_prompts(
            forecaster.predict(
                requests.lookup_request_features(parsed, features, calendar)
            )
        )
        calls = prompts.select(
            *SERIES_DATE_KEY, "asked", "sales", "predicted_sales", "prompt"
        )
        replies = CallLog(responses.spark, f"{responses.folder}/calls", SERIES_KEY).ask(
            calls, backend
        )
        responses.upsert(
            requests.build_forecast_responses(
                parsed, add_final_prediction(replies), calendar
            )
        )
    return responses.read()


def build_request_prompts(
    parsed: DataFrame, features: DataFrame, calendar: DataFrame, forecaster: Forecaster
) -> DataFrame:
    """Return the ``prompt`` for each valid request, along with the history, event and baseline used to build it."""
    prompts = forecast_prompts(
        forecaster.predict(requests.lookup_request_features(parsed, features, calendar))
    )
    prompt_cols = ["history_text", "event_name", "predicted_sales", "prompt"]
    joined = requests.join_request_results(
        parsed, prompts.select(*SERIES_DATE_KEY, "asked", *prompt_cols), calendar
    )
    return joined.filter("status = 'ok'").select(
        "request_id", *SERIES_DATE_KEY, *prompt_cols
    )


def adjust_requested_forecasts(
    prompts: DataFrame, backend: Backend, log_folder: str
) -> DataFrame:
    """Make and log one call per row of :func:`build_request_prompts`, then parse forecasts from the replies."""
    outcome = F.when(F.col("reply").isNull(), "failed").when(
        F.col("used_fallback"), "no_number"
    )
    call_log = CallLog(prompts.sparkSession, log_folder, ["request_id"])
    adjusted = add_final_prediction(call_log.ask(prompts.drop("history_text"), backend))
    return adjusted.select(
        "request_id",
        outcome.otherwise("adjusted").alias("outcome"),
        "reply",
        "final_prediction",
    )


def backtest(
    features: DataFrame,
    calendar: DataFrame,
    forecaster: Forecaster,
    backend: Backend,
    output_folder: str,
    series: DataFrame | None = None,
    holdout_rows: int = HOLDOUT_ROWS,
) -> DataFrame:
    """Write baseline and LLM-adjusted forecasts for each series' holdout rows and log an accuracy comparison.

    If given, only ``series`` are read and evaluated. Calls are logged in the output's ``calls`` subfolder.
    """
    spark = features.sparkSession
    if series is not None:
        features = requests.filter_by_series(features, series)
    prompts = holdout.build_holdout_prompts(
        features, calendar, forecaster, holdout_rows
    )
    replies = CallLog(spark, f"{output_folder}/calls", SERIES_KEY).ask(prompts, backend)
    stored = StoredTable(spark, output_folder).replace(
        holdout.holdout_forecasts(replies)
    )
    if log.isEnabledFor(logging.INFO):
        log.info("Backtest: %s", compare_forecasts(stored).first().asDict())
    return stored


def look_up_series(
    item_id: str,
    store_id: str,
    features: DataFrame,
    calendar: DataFrame,
    forecaster: Forecaster,
    backend: Backend,
    log_folder: str,
) -> DataFrame:
    """Return one series' report and backtest, using page skipping on the sorted feature table.

    The result is empty if the series has no feature rows.
    """
    series_features = stage(
        features.filter((F.col("item_id") == item_id) & (F.col("store_id") == store_id))
    )
    prompts = holdout.build_holdout_prompts(series_features, calendar, forecaster)
    forecasts = holdout.holdout_forecasts(
        CallLog(series_features.sparkSession, log_folder, SERIES_KEY).ask(
            prompts, backend
        )
    )
    report = holdout.build_forecast_report(series_features, forecaster).join(
        compare_by_series(forecasts), SERIES_KEY
    )
    return report.join(
        forecasts.select(*SERIES_DATE_KEY, "hybrid_forecast"), SERIES_DATE_KEY, "left"
    ).select(
        *SERIES_DATE_KEY,
        *("sales", "is_holdout", "predicted_sales", "hybrid_forecast"),
        *("history_avg", "llm_archetype", "validation_mae", "base_mae", "hybrid_mae"),
    )
