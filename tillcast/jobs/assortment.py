"""Fallback forecasts for series the model cannot score: new listings and series with insufficient history."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import SERIES_KEY, SERIES_DATE_KEY
from tillcast.functions.prompts import BY_EXACT_PRICE
from tillcast.jobs.labelling import label_items, seed_labels
from tillcast.language.backends import LiveBackend
from tillcast.models.recursive import recursive_paths
from tillcast.models.registry import load_forecaster
from tillcast.operators.cold_start import add_archetype_baselines
from tillcast.operators.demand import croston_forecast
from tillcast.operators.features import (
    HORIZON_DAYS,
    pack_feature_days,
    build_priced_series,
)
from tillcast.operators.profiles import max_price_listing_profile
from tillcast.operators.series import last_export_day
from tillcast.sources.inputs import InputFolder
from tillcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def forecast_new_listings(
    listings: DataFrame,
    saved_labels: DataFrame,
    bundle: str,
    backend: LiveBackend,
    warehouse: Warehouse,
) -> DataFrame:
    """Label any unlabelled listed items and write a cold-start daily forecast for each listed series.

    The forecast is the archetype's sales baseline from the training data of the saved ``bundle``; nothing
    is refitted and no sales are read. New labels are written to the warehouse's copy of ``saved_labels``,
    so a restart only labels the remaining items. ``is_new`` flags items missing from ``saved_labels``.
    """
    encoder = load_forecaster(warehouse.spark, bundle).encoder
    seed_labels(warehouse.labels, saved_labels)
    label_items(
        max_price_listing_profile(listings), backend, warehouse.labels, BY_EXACT_PRICE
    )

    series = listings.groupBy(SERIES_KEY).agg(F.min("launch_date").alias("launch_date"))
    series = series.join(
        saved_labels.selectExpr("item_id", "true AS was_saved"), "item_id", "left"
    )
    forecasts = add_archetype_baselines(series, encoder, warehouse.labels.read())
    return warehouse.listing_forecasts.replace(
        forecasts.selectExpr(
            *SERIES_KEY,
            "launch_date",
            "llm_archetype",
            "was_saved IS NULL AS is_new",
            "baseline AS daily_forecast"
        )
    )


def forecast_assortment(
    inputs: InputFolder,
    saved_labels: DataFrame,
    bundle: str,
    backend: LiveBackend,
    warehouse: Warehouse,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Write forecasts for the ``horizon`` days after the export, for every exported or listed series.

    Each series uses the first applicable ``method``: 'model' (recursive forecast), 'new_listing' (from
    the launch date on), 'not_on_sale' (0, as there is no price in the horizon) or 'smoothed' (Croston).
    Results are joined at one row per series and only then exploded into daily rows.
    """
    calendar = inputs.calendar
    origin = last_export_day(inputs.export)
    cold_start = forecast_new_listings(
        inputs.table("new_listings"), saved_labels, bundle, backend, warehouse
    )
    series = pack_feature_days(
        build_priced_series(inputs.export, calendar, inputs.prices)
    )
    paths = recursive_paths(
        series, calendar, load_forecaster(inputs.spark, bundle), origin, horizon
    )

    horizon_dates = F.broadcast(
        calendar.withColumn("horizon", F.col("d") - origin).filter(
            F.col("horizon").between(1, horizon)
        )
    )
    horizon_prices = inputs.prices.filter(F.col("sell_price").isNotNull()).join(
        horizon_dates, "wm_yr_wk", "left_semi"
    )
    candidates = (
        croston_forecast(inputs.export)
        .selectExpr(*SERIES_KEY, "daily_forecast AS smoothed")
        .join(paths.hint("merge"), SERIES_KEY, "left")
        .join(
            horizon_prices.selectExpr(*SERIES_KEY, "true AS on_sale")
            .distinct()
            .hint("merge"),
            SERIES_KEY,
            "left",
        )
        .join(
            cold_start.select(*SERIES_KEY, "launch_date", "daily_forecast"),
            SERIES_KEY,
            "full",
        )
    )
    method = (
        F.when(F.col("path").isNotNull(), "model")
        .when(F.col("launch_date").isNotNull(), "new_listing")
        .when(F.col("on_sale").isNull(), "not_on_sale")
        .otherwise("smoothed")
    )
    forecast_expr = """
        CASE method
            WHEN 'model' THEN path[horizon - 1]
            WHEN 'new_listing' THEN IF(date >= launch_date, daily_forecast, 0D)
            WHEN 'smoothed' THEN smoothed
            ELSE 0D END AS forecast"""
    exploded = candidates.withColumn("method", method).withColumn(
        "horizon", F.explode(F.lit(list(range(1, horizon + 1))))
    )
    forecasts = exploded.join(horizon_dates, "horizon").selectExpr(
        *SERIES_DATE_KEY, "horizon", "method", forecast_expr
    )
    stored = warehouse.assortment_forecast.replace(
        forecasts.select(*SERIES_KEY, "horizon", "date", "method", "forecast")
    )
    log.info(
        "Series per method: %s",
        dict(stored.filter("horizon = 1").groupBy("method").count().collect()),
    )
    return stored
