"""Serving forecasts from a stream of requests."""

from pyspark.sql import DataFrame

from tillcast.jobs.forecasting import predict_requests
from tillcast.language.backends import Backend
from tillcast.models.forecaster import Forecaster
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming.runner import LiveTable, start


def serve_requests(
    requests: DataFrame,
    features: DataFrame,
    calendar: DataFrame,
    forecaster: Forecaster,
    backend: Backend,
    warehouse: Warehouse,
    interval: str | None = None,
) -> LiveTable:
    """Write one response per request using a preloaded forecaster.

    Requests are deduplicated against the response table, so neither a request resent months later
    nor a micro-batch replayed after a restart adds a duplicate row.
    """

    def process_batch(batch: DataFrame, tag: str) -> None:
        predict_requests(
            batch, features, calendar, forecaster, backend, warehouse.responses
        )

    return start(requests, warehouse.responses, process_batch, interval)
