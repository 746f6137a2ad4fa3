"""Tests for the feature table, using a series small enough to verify by hand."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import settings, collect_sorted_tuples
from tillcast.columns import ID_COLUMNS
from tillcast.operators.calendar import normalize_calendar
from tillcast.operators.encoding import FeatureEncoder, select_features
from tillcast.operators.features import (
    build_feature_rows,
    pack_feature_days,
    build_priced_series,
    add_rolling_means,
)
from tillcast.operators.series import pack_weekly_units, unpivot_sales
from tillcast.operators.splits import Cutoffs, compute_split_cutoffs
from tillcast.sources.schemas import to_ddl, get_table_schema


def make_single_series(spark, days=100, unknown=(), unpriced_weeks=()):
    """Build feature rows for one series with daily sales of d % 5, priced at 2 for four weeks and 4 afterwards."""
    day_numbers = range(1, days + 1)
    schema = to_ddl(
        dict.fromkeys(ID_COLUMNS, "string") | {f"d_{d}": "int" for d in day_numbers}
    )
    wide_sales_df = spark.createDataFrame(
        [(*"abcdef", *(None if d in unknown else d % 5 for d in day_numbers))], schema
    )
    dates = [
        (f"d_{d}", str(date(2011, 1, 28) + timedelta(d)), (d - 1) // 7)
        for d in day_numbers
    ]
    calendar = normalize_calendar(
        spark.createDataFrame(dates, "d string, date string, wm_yr_wk int")
    )
    prices = [
        ("e", "b", week, 2.0 if week < 4 else 4.0)
        for week in range(20)
        if week not in unpriced_weeks
    ]
    series = build_priced_series(
        wide_sales_df,
        calendar,
        spark.createDataFrame(prices, get_table_schema("sell_prices")),
    )
    return build_feature_rows(pack_feature_days(series), calendar)


def test_features_match_hand_computed_values(spark):
    features = make_single_series(spark)
    rows_by_day = {row.d: row for row in features.collect()}
    assert sorted(rows_by_day) == list(range(29, 101))
    assert rows_by_day[29][7:] == (
        4,
        date(2011, 2, 26),
        4,
        4.0,
        2,
        1,
        15 / 7,
        2.0,
        4 / 3.44,
        6,
        2,
        2011,
    )
    assert (
        rows_by_day[100].rmean_7,
        rows_by_day[100].rmean_28,
        rows_by_day[100].wday,
    ) == (17 / 7, 59 / 28, 7)
    assert compute_split_cutoffs(features) == Cutoffs(
        date(2011, 3, 13), date(2011, 4, 10)
    )


@pytest.mark.parametrize(
    "flaw, kept",
    [
        ({"unpriced_weeks": [5]}, [*range(29, 36), *range(43, 101)]),
        ({"unknown": [50]}, [*range(29, 50), *range(79, 101)]),
        ({"days": 28}, []),
        ({"days": 1}, []),
    ],
)
def test_incomplete_days_are_dropped(spark, flaw, kept):
    rows = make_single_series(spark, **flaw).collect()
    assert sorted(row.d for row in rows) == kept
    assert all(row.lag_7 == (row.d - 7) % 5 for row in rows)


def test_split_rejects_too_few_dates(spark):
    with pytest.raises(ValueError, match="57 distinct dates, but there are 56"):
        compute_split_cutoffs(make_single_series(spark, days=84))


def test_rolling_means_support_custom_window_sizes_and_shift(spark):
    daily_sales_df = unpivot_sales(
        pack_weekly_units(
            spark.sql("SELECT 1 AS first_d, array(1, 2, 6, 10, NULL, 3, 3) AS units")
        )
    )
    means_df = add_rolling_means(daily_sales_df, sizes=[1, 3], shift=2).select(
        "d", "rmean_1", "rmean_3"
    )
    assert collect_sorted_tuples(means_df)[1:] == [
        (2, None, None),
        (3, 1, None),
        (4, 2, None),
        (5, 6, 3),
        (6, 10, 6),
        (7, None, None),
    ]


def test_target_encoding_is_smoothed_and_handles_unseen_items(spark):
    train = spark.createDataFrame(
        [("A", 0), ("A", 2), ("A", 4), ("B", 10)], "item_id string, sales int"
    )
    labels = spark.createDataFrame(
        [("C", "Highly Volatile")], get_table_schema("item_archetypes")
    )
    items = spark.createDataFrame([(item,) for item in "ABCD"], "item_id string")
    encoded = FeatureEncoder.fit(train, labels).attach(items)
    assert collect_sorted_tuples(encoded) == [
        ("A", 46 / 13, "Unknown"),
        ("B", 50 / 11, "Unknown"),
        ("C", 4, "Highly Volatile"),
        ("D", 4, "Unknown"),
    ]
    assert select_features(train, ["lag_7", "item_id"]).columns == ["item_id", "sales"]
