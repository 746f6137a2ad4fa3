"""Tests that replayed, split, out-of-order or interrupted batches produce the same tables."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillcast.columns import PRICE_KEY, SERIES_KEY
from tillcast.jobs import updates
from tillcast.jobs.ingest import ingest_price_lines
from tillcast.operators.features import (
    build_feature_rows,
    pack_feature_days,
    build_priced_series,
)
from tillcast.operators.series import last_export_day
from tillcast.plans.workspace import Workspace


def piece(df, id_column: str, batch_index: int):
    return df.filter(F.col(id_column) % 2 == batch_index)


def test_sales_merge_handles_out_of_order_and_replayed_batches(data, tiny, warehouse):
    updates.seed_sales(warehouse, data.export)
    for batch_index in (1, 0, 1):
        reports_df = piece(data.table("sales_feed"), "report_id", batch_index)
        merged_df = updates.merge_sales_feed(warehouse, reports_df, data.calendar)
    assert_same_rows(
        merged_df.drop("reported_at", "report_id"), tiny.table("merge_sales_feed")
    )
    expected_rejected = tiny.table(
        "validate_sales_feed", "delay_days IS NULL"
    ).drop_columns("delay_days")
    assert_same_rows(
        warehouse.rejected_reports.read().selectExpr("report_id", "reason AS status"),
        expected_rejected,
    )


def test_price_upsert_handles_out_of_order_and_replayed_batches(data, tiny, warehouse):
    for batch_index in (1, 0, 1):
        updates.seed_prices(warehouse, data.prices)
        merged_df = updates.upsert_prices(
            warehouse, piece(data.table("price_lines"), "line_id", batch_index)
        )
    assert_same_rows(
        merged_df.select(*PRICE_KEY, "sell_price", "line_id"),
        tiny.table("stream_price_upsert"),
    )
    assert_same_rows(
        merged_df.select(*PRICE_KEY, "sell_price", "outcome"),
        tiny.table("upsert_prices"),
    )


def test_price_lines_are_stored_or_quarantined(data, tiny, warehouse):
    ingest_price_lines(data.table("price_lines"), warehouse)
    expected_valid = tiny.table("ingest_price_lines", "status = 'ok'").drop_columns(
        "status"
    )
    assert_same_rows(
        warehouse.price_changes.read().select(expected_valid.column_names),
        expected_valid,
    )
    lines_sql = "SELECT DISTINCT price_lines.* FROM price_lines JOIN ingest_price_lines USING (line_id)"
    assert_same_rows(
        warehouse.malformed_lines.read(),
        tiny.query(f"{lines_sql} WHERE status = 'malformed'"),
    )


def test_daily_update_for_all_series_writes_only_the_new_day(spark, sample, warehouse):
    data = Workspace(spark, sample.folder)
    last_day = last_export_day(data.export)
    n_series = data.export.count()
    for d in (last_day + 1, last_day + 2):
        feed_df = data.export.selectExpr(
            f"xxhash64(id, {d}) AS report_id",
            "timestamp_ntz'2024-04-01' AS reported_at",
            *SERIES_KEY,
            f"'d_{d}' AS d",
            "3 AS sales",
        )
        scores_df = updates.daily_update(
            warehouse,
            data,
            feed_df,
            data.table("price_lines").limit(0),
            data.forecaster,
        )
    for table in (warehouse.sales, warehouse.features.rows, warehouse.scores):
        assert (
            0.5 * n_series
            < table.changes_since(table.newest().number - 1).count()
            <= 1.1 * n_series
        )

    extended_df = data.export.withColumns(
        {f"d_{d}": F.lit(3) for d in (last_day + 1, last_day + 2)}
    )
    rebuilt_df = build_feature_rows(
        pack_feature_days(build_priced_series(extended_df, data.calendar, data.prices)),
        data.calendar,
    )
    assert_same_rows(warehouse.features.read(), rebuilt_df)
    assert_same_rows(
        scores_df,
        data.forecaster.predict(rebuilt_df.filter(F.col("d") > last_day)).select(
            scores_df.columns
        ),
    )
