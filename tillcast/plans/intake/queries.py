"""Queries that validate raw input and merge incremental updates."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import PRICE_KEY, SERIES_DAY_KEY
from tillcast.jobs import ingest, updates
from tillcast.operators import quality
from tillcast.plans.workspace import Workspace


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations by type in the sales export and the price list."""
    data = Workspace(spark, data_dir)
    return quality.count_input_violations(data.export, data.calendar, data.prices)


def ingest_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price line's status and typed fields. Valid lines are saved and invalid ones quarantined."""
    data = Workspace(spark, data_dir)
    return ingest.ingest_price_lines(data.table("price_lines"), data.warehouse)


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the price files into the stored price list, and return each price with its merge outcome."""
    data = Workspace(spark, data_dir)
    updates.seed_prices(data.warehouse, data.prices)
    merged = updates.upsert_prices(data.warehouse, data.table("price_lines"))
    return merged.select(*PRICE_KEY, "sell_price", "outcome")


def validate_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store report's validation status and delay. Rejected reports are quarantined."""
    data = Workspace(spark, data_dir)
    return ingest.screen_sales_feed(
        data.table("sales_feed"), data.calendar, data.warehouse
    )


def merge_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge store reports into the stored sales history, and return each daily row with its origin."""
    data = Workspace(spark, data_dir)
    updates.seed_sales(data.warehouse, data.export)
    merged = updates.merge_sales_feed(
        data.warehouse, data.table("sales_feed"), data.calendar
    )
    return merged.select(*SERIES_DAY_KEY, "sales", "origin")
