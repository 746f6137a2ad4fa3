"""Jobs that ingest raw exports, price files and store reports, and quarantine invalid records."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import feeds
from tillcast.session import run_concurrently
from tillcast.sources.csv_exports import find_export, read_export
from tillcast.sources.inputs import InputFolder
from tillcast.sources.schemas import RAW_TABLES
from tillcast.sources.tables import StoredTable
from tillcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def ingest_csv(
    spark: SparkSession, raw_folder: str, output_folder: str, multi_line: bool = False
) -> InputFolder:
    """Convert ``sales_wide.csv``, ``retail_calendar.csv`` and ``sell_prices.csv`` to typed Parquet.

    A table that was converted before is skipped; a conversion that stopped midway is done again.
    """

    def convert_table(name: str) -> None:
        target = StoredTable(spark, f"{output_folder}/{name}")
        if target.exists():
            log.info("Skipped %s, which is already converted", name)
        else:
            target.replace(
                read_export(
                    spark, find_export(spark, raw_folder, name), name, multi_line
                )
            )
            log.info("Converted %s", name)

    run_concurrently(spark, [partial(convert_table, name) for name in RAW_TABLES])
    return InputFolder(spark, output_folder)


def quarantine_reports(
    feed: DataFrame, calendar: DataFrame, warehouse: Warehouse
) -> None:
    """Deduplicate rejected reports and quarantine them with their rejection reason."""
    warehouse.rejected_reports.upsert(feeds.rejected_reports(feed, calendar).distinct())


def quarantine_lines(lines: DataFrame, warehouse: Warehouse) -> None:
    """Deduplicate malformed price lines and quarantine them with their file name and raw text."""
    warehouse.malformed_lines.upsert(feeds.malformed_lines(lines).distinct())


def screen_sales_feed(
    feed: DataFrame, calendar: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Quarantine the rejected reports, and return the status of every report."""
    quarantine_reports(feed, calendar, warehouse)
    return feeds.classify_reports(feed, calendar)


def ingest_price_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert valid lines into a typed table and quarantine the rest. Return all lines, deduplicated and parsed."""
    steps = [
        lambda: warehouse.price_changes.upsert(
            feeds.get_valid_price_lines(lines).distinct()
        ),
        lambda: quarantine_lines(lines, warehouse),
    ]
    run_concurrently(lines.sparkSession, steps)
    return feeds.parse_price_lines(lines.select("line_id", "line").distinct()).drop(
        "line"
    )
