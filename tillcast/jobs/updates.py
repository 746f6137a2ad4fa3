"""Jobs that incrementally merge new sales reports and price files into the warehouse.

Each stored row records its arrival time and is only overwritten by a later arrival. Batches can
therefore be replayed, split or reordered without changing the result.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import PRICE_KEY, SERIES_KEY, SERIES_DATE_KEY, SERIES_DAY_KEY
from tillcast.jobs.features import (
    build_feature_table,
    days_after_sales,
    days_of_prices,
    refresh_feature_table,
)
from tillcast.jobs.ingest import quarantine_lines, quarantine_reports
from tillcast.models.forecaster import Forecaster
from tillcast.operators import feeds
from tillcast.operators.keyed import (
    filter_newer_rows,
    prepare_join_sides,
    repartition_by_row_count,
)
from tillcast.operators.series import (
    last_export_day,
    normalize_prices,
    pack_sales,
    unpivot_sales,
)
from tillcast.session import run_concurrently, staged
from tillcast.sources.inputs import InputFolder
from tillcast.sources.schemas import day_columns
from tillcast.sources.warehouse import Warehouse


def seed_sales(warehouse: Warehouse, export: DataFrame) -> None:
    """Initialize the long-format sales history from the export if it does not exist.

    Each task sorts its daily rows before writing, so partitions are sized to be sorted in memory.
    """
    if not warehouse.sales.exists():
        lineage_exprs = [
            "'export' AS origin",
            "NULL::timestamp_ntz AS reported_at",
            "NULL::bigint AS report_id",
        ]
        series = repartition_by_row_count(
            pack_sales(export),
            SERIES_KEY,
            export.count() * len(day_columns(export.columns)),
        )
        warehouse.sales.replace(
            unpivot_sales(series).selectExpr(*SERIES_DAY_KEY, "sales", *lineage_exprs)
        )


def seed_prices(warehouse: Warehouse, prices: DataFrame) -> None:
    """Initialize the price table from ``prices`` if it does not exist."""
    if not warehouse.prices.exists():
        lineage_exprs = [
            "'unchanged' AS outcome",
            "NULL::timestamp_ntz AS received_at",
            "NULL::bigint AS line_id",
        ]
        normalized = normalize_prices(
            repartition_by_row_count(prices, SERIES_KEY, prices.count())
        )
        warehouse.prices.replace(
            normalized.selectExpr("*", "sell_price AS seeded_price", *lineage_exprs)
        )


def merge_sales_feed(
    warehouse: Warehouse, feed: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Upsert reports into the seeded sales history and return it.

    ``origin`` records whether a row came from the 'export' or was 'replaced' or 'added' by a report.
    Only the periods affected by the reports are read, and only changed rows are written.
    """
    quarantine_reports(feed, calendar, warehouse)
    with staged(feeds.current_reports(feed, calendar)) as incoming:
        incoming, stored = prepare_join_sides(
            incoming, warehouse.sales.read_near(incoming), SERIES_DAY_KEY
        )
        origin = F.when(F.col("stored.origin") != "added", "replaced").otherwise(
            "added"
        )
        changes = filter_newer_rows(
            incoming, stored, SERIES_DAY_KEY, feeds.REPORT_ORDER
        ).withColumn("origin", origin)
        warehouse.sales.upsert(changes.select(stored.columns))
    return warehouse.sales.read()


def upsert_prices(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert raw price lines into the seeded price table and return it.

    ``outcome`` compares each key's latest line with its seeded price: 'inserted', 'updated' or 'unchanged'.
    """
    quarantine_lines(lines, warehouse)
    with staged(feeds.get_latest_prices(lines)) as incoming:
        incoming, stored = prepare_join_sides(
            incoming, warehouse.prices.read_near(incoming), PRICE_KEY
        )
        outcome = (
            F.when(
                F.col("stored").isNull() | (F.col("stored.outcome") == "inserted"),
                "inserted",
            )
            .when(F.col("sell_price") == F.col("stored.seeded_price"), "unchanged")
            .otherwise("updated")
        )
        changes = filter_newer_rows(
            incoming, stored, PRICE_KEY, feeds.LINE_ORDER
        ).withColumn("outcome", outcome)
        warehouse.prices.upsert(
            changes.withColumn("seeded_price", F.col("stored.seeded_price")).select(
                stored.columns
            )
        )
    return warehouse.prices.read()


def _find_stale_days(warehouse: Warehouse, calendar: DataFrame) -> DataFrame:
    """Return the days affected by sales or price changes since the source versions recorded on the feature table."""
    if versions := re.fullmatch(r"sales(\d+)-prices(\d+)", warehouse.features.mark()):
        sales = warehouse.sales.changes_since(int(versions[1]))
        prices = warehouse.prices.changes_since(int(versions[2]))
    else:
        sales = warehouse.sales.read()
        prices = warehouse.prices.read()
    sales_updates = sales.filter(F.col("report_id").isNotNull())
    price_updates = prices.filter(F.col("line_id").isNotNull())
    return days_after_sales(sales_updates).unionByName(
        days_of_prices(price_updates, calendar)
    )


def _store_scores(warehouse: Warehouse, scored: DataFrame) -> DataFrame:
    scores = scored.select(
        *SERIES_DATE_KEY, "sales", "sell_price", "price_rel_mean", "predicted_sales"
    )
    if warehouse.scores.exists():
        stored = warehouse.scores.read().drop("price_rel_mean")
        scores = scores.join(stored.hint("merge"), stored.columns, "left_anti")
    warehouse.scores.upsert(scores)
    return warehouse.features.with_current_prices(warehouse.scores.read())


def daily_update(
    warehouse: Warehouse,
    inputs: InputFolder,
    feed: DataFrame,
    lines: DataFrame,
    forecaster: Forecaster,
) -> DataFrame:
    """Merge a batch of reports and price lines, refresh the features and score the days after the export.

    ``inputs`` holds the original export, calendar and price list. Nothing is refitted. Every stage is
    idempotent, and changes merged by an interrupted update propagate to the features on the next run.

    Write volume scales with the batch size, not the history. Earlier days are rescored because their
    relative prices change with each new day, but only changed scores are written.
    """
    export, calendar = inputs.export, inputs.calendar

    def update_sales() -> DataFrame:
        seed_sales(warehouse, export)
        return merge_sales_feed(warehouse, feed, calendar)

    def update_prices() -> DataFrame:
        seed_prices(warehouse, inputs.prices)
        return upsert_prices(warehouse, lines)

    if not warehouse.features.exists():
        build_feature_table(inputs.spark, inputs.folder, warehouse.features.folder)
    sales, prices = run_concurrently(inputs.spark, [update_sales, update_prices])
    reports = sales.filter(F.col("report_id").isNotNull())
    stale_days = _find_stale_days(warehouse, calendar)
    versions = f"sales{warehouse.sales.newest().number}-prices{warehouse.prices.newest().number}"
    features = refresh_feature_table(
        warehouse.features, export, calendar, prices, reports, stale_days, versions
    )
    return _store_scores(
        warehouse,
        forecaster.predict(features.filter(F.col("d") > last_export_day(export))),
    )
