"""Tests that packing series and training blocks is lossless and avoids redundant per-day or per-block work."""

import numpy as np
from tillcast.operators.features import pack_feature_days
from tillcast.operators.series import pack_prices


def test_price_weeks_are_clipped_to_history_regardless_of_calendar_order(spark):
    keys = ["'A' AS item_id", "'S' AS store_id"]
    calendar = spark.range(34, -1, -1).selectExpr(
        "int(id) AS d", "int(id DIV 7) AS wm_yr_wk"
    )
    prices = spark.range(5).selectExpr(
        *keys, "int(id) AS wm_yr_wk", "double(id) AS sell_price"
    )
    series = spark.range(1).selectExpr(
        *keys, "10 AS first_d", "array_repeat(1, 17) AS units"
    )
    packed = pack_prices(series, prices, calendar).first()
    assert (
        packed.priced_days == list(range(10, 27))
        and packed.mean_price == (4 * 1 + 7 * 2 + 6 * 3) / 17
    )


def test_only_null_sales_exclude_feature_days(spark):
    days_by_tail = {
        (0, 0): [29, 30],
        (-1, 0): [29, 30],
        (0, None): [29],
        (-1, None): [29],
        (None, -1): [],
    }
    series = spark.createDataFrame(
        [([1] * 28 + list(tail),) for tail in days_by_tail], "units array<int>"
    )
    packed = pack_feature_days(
        series.selectExpr("*", "1 AS first_d", "sequence(1, 30) AS priced_days")
    )
    assert {
        tuple(row.units[-2:]): row.feature_days for row in packed.collect()
    } == days_by_tail
