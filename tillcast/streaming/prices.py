"""Streaming upserts of price-file lines into the price table."""

from pyspark.sql import DataFrame

from tillcast.jobs.updates import seed_prices, upsert_prices
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming.runner import LiveTable, start


def follow_prices(
    lines: DataFrame,
    prices: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> LiveTable:
    """Seed the warehouse's price table from ``prices``, then upsert valid lines and quarantine invalid ones.

    The table records each price's arrival time, so the streaming query is stateless.
    """
    seed_prices(warehouse, prices)
    return start(
        lines,
        warehouse.prices,
        lambda batch, tag: upsert_prices(warehouse, batch),
        interval,
    )
