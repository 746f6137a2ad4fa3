"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import PRICE_KEY
from tillcast.plans.workspace import Workspace
from tillcast.streaming import monitoring, prices, requests, sales


def stream_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported sales for each series and day."""
    ws = Workspace(spark, data_dir)
    return (
        sales.follow_daily_sales(ws.stream("sales_feed"), ws.calendar, ws.warehouse)
        .wait()
        .drop("reported_at")
    )


def stream_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all price lines and return the resulting prices with their source line IDs."""
    ws = Workspace(spark, data_dir)
    job = prices.follow_prices(ws.stream("price_lines"), ws.prices, ws.warehouse)
    return job.wait().select(*PRICE_KEY, "sell_price", "line_id")


def stream_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lag and rolling mean features for each reported series and day."""
    ws = Workspace(spark, data_dir)
    feed = ws.stream("sales_feed")
    return sales.follow_lag_features(feed, ws.export, ws.calendar, ws.warehouse).wait()


def stream_item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand statistics per item, computed from its current sales reports."""
    ws = Workspace(spark, data_dir)
    job = sales.follow_item_profiles(ws.stream("sales_feed"), ws.calendar, ws.warehouse)
    return job.wait().drop("units", "squares", "zero_days")


def stream_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported units and revenue by store and week."""
    ws = Workspace(spark, data_dir)
    feed = ws.stream("sales_feed")
    return sales.follow_store_totals(feed, ws.calendar, ws.prices, ws.warehouse).wait()


def stream_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per streamed request, using recorded replies instead of calling the LLM."""
    ws = Workspace(spark, data_dir)
    request_stream = ws.stream("forecast_requests")
    return requests.serve_requests(
        request_stream,
        ws.series,
        ws.calendar,
        ws.forecaster,
        ws.recorded_replies,
        ws.warehouse,
    ).wait()


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LLM forecast error against reported sales, per store and day."""
    ws = Workspace(spark, data_dir)
    replies = ws.stream("forecast_replies")
    feed = ws.stream("sales_feed")
    return monitoring.follow_forecast_errors(
        replies, feed, ws.calendar, ws.warehouse
    ).wait()


def stream_reply_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed LLM calls and unusable replies over six-hour windows that slide hourly."""
    ws = Workspace(spark, data_dir)
    return monitoring.follow_reply_health(
        ws.stream("forecast_replies"), ws.warehouse
    ).wait()
