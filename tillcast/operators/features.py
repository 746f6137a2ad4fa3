"""Daily feature rows, unpacked from packed series without a shuffle or a sort."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import FEATURE_TABLE_COLUMNS, SERIES_KEY, SERIES_DATE_KEY
from tillcast.operators.calendar import add_calendar_features, join_calendar
from tillcast.operators.keyed import repartition_by_row_count
from tillcast.operators.series import (
    PACKED_COLUMNS,
    pack_prices,
    pack_sales,
    unpivot_sales,
)

LAGS = (7, 28)
ROLLING_DAYS = (7, 28)
LOOKBACK_DAYS = max(*LAGS, *ROLLING_DAYS)
HORIZON_DAYS = 28
HORIZON_SAFE_FEATURES = ["lag_28", "lag_35", "safe_rmean_7", "safe_rmean_28"]


def build_priced_series(
    export: DataFrame, calendar: DataFrame, prices: DataFrame
) -> DataFrame:
    """Convert the sales export to packed series and add their prices."""
    return pack_prices(pack_sales(export), prices, calendar)


def pack_feature_days(series: DataFrame, shift: int = 1) -> DataFrame:
    """Add ``feature_days`` to priced series, so that readers unpack only days with complete features.

    A priced day qualifies if sales are non-null on that day and in the four weeks ending ``shift`` days earlier.
    """
    lookback = shift + LOOKBACK_DAYS - 1
    null_days = "filter(sequence(first_d, first_d + size(units) - 1), (d, place) -> units[place] IS NULL)"
    # With no match, array_contains returns null if the array has a null. This is far cheaper than a lambda per day.
    null_days = f"IF(NOT array_contains(units, -1), array(), {null_days})"
    invalid_days = f"flatten(transform({null_days}, d -> array_append(sequence(d + {shift}, d + {lookback}), d)))"
    valid_days = f"array_except(priced_days, concat(sequence(first_d, first_d + {lookback - 1}), {invalid_days}))"
    return series.withColumn("feature_days", F.expr(valid_days))


def join_prices(days: DataFrame) -> DataFrame:
    """Add the ``sell_price`` for each day's week. Missing weeks stay null and are not forward-filled."""
    return days.selectExpr("*", "prices[wm_yr_wk] AS sell_price")


def build_daily_panel(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per priced series and day with its date and price, retaining the packed columns."""
    return join_prices(join_calendar(unpivot_sales(series), calendar))


def _unpack_days(series: DataFrame, calendar: DataFrame, days_col: str) -> DataFrame:
    """Explode the day numbers in ``days_col`` into rows with their sales and price."""
    weeks = F.broadcast(calendar.selectExpr("d", "wm_yr_wk"))
    days = series.selectExpr("*", f"explode_outer({days_col}) AS d").join(weeks, "d")
    return join_prices(
        days.selectExpr(
            "*", "d - first_d AS position", "get(units, d - first_d) AS sales"
        )
    )


def _finalize_daily_rows(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Drop the packed columns, then join the date and calendar features.

    The order matters: the join acts as an optimizer barrier. Without it, Spark would inline the array
    lookups into downstream Python UDFs or sketches, copying a series' arrays for every day.
    """
    dates = F.broadcast(add_calendar_features(calendar.selectExpr("d", "date")))
    return days.drop(*PACKED_COLUMNS, "position").join(dates, "d")


def add_sales_lags(days: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add ``lag_<k>``: the series' sales k days earlier."""
    return days.selectExpr(
        "*", *(f"get(units, position - {lag}) AS lag_{lag}" for lag in lags)
    )


def add_rolling_means(
    days: DataFrame,
    sizes: Sequence[int] = ROLLING_DAYS,
    shift: int = 1,
    prefix: str = "rmean",
) -> DataFrame:
    """Add ``<prefix>_<k>``: mean sales over the k days ending ``shift`` days earlier, null if any are missing.

    Whole weeks are read from ``weekly_units`` if present. For windows of a few weeks, per-day lookups in
    generated code are faster than precomputing those totals, which Spark interprets element by element.
    """
    if shift < 1:
        raise ValueError("A rolling mean must end before the day that it describes")

    def build_mean_expr(size: int) -> str:
        weeks, extra_days = (
            divmod(size, 7) if "weekly_units" in days.columns else (0, size)
        )
        terms = [
            f"get(weekly_units, position - {shift - 1 + 7 * week})"
            for week in range(weeks)
        ]
        terms += [
            f"double(get(units, position - {shift + 7 * weeks + day}))"
            for day in range(extra_days)
        ]
        return f"({' + '.join(terms)}) / {size} AS {prefix}_{size}"

    return days.selectExpr("*", *map(build_mean_expr, sizes))


def add_relative_price(days: DataFrame) -> DataFrame:
    """Add ``price_rel_mean``: the price divided by the series' mean price, or null if the mean is 0."""
    return days.selectExpr("*", "try_divide(sell_price, mean_price) AS price_rel_mean")


def _trim_history(series: DataFrame, last_n: int | None) -> DataFrame:
    """Keep the last ``last_n`` feature days (all if None) and drop sales before their lookback window."""
    if last_n is not None:
        tail = f"slice(feature_days, greatest(size(feature_days) - {last_n}, 0) + 1, {last_n})"
        series = series.withColumn("feature_days", F.expr(tail))
    start_day = f"array_min(feature_days) - {LOOKBACK_DAYS}"
    units = f"slice(units, {start_day} - first_d + 1, size(units))"
    return series.withColumns({"units": F.expr(units), "first_d": F.expr(start_day)})


def build_feature_rows(
    series: DataFrame, calendar: DataFrame, last_n: int | None = None
) -> DataFrame:
    """Build the feature table: one row per series and day on which every feature is defined.

    Excluded days still contribute to later lags. If ``last_n`` is set, only that many rows at the end of
    each series are unpacked. Extra columns on ``series`` are passed through.
    """
    trimmed = _trim_history(series.filter("mean_price != 0"), last_n)
    days = _unpack_days(trimmed, calendar, "feature_days")
    passthrough_cols = [
        name
        for name in series.columns
        if name not in (*FEATURE_TABLE_COLUMNS, *PACKED_COLUMNS)
    ]
    features = add_rolling_means(add_sales_lags(add_relative_price(days)))
    return _finalize_daily_rows(features, calendar).selectExpr(
        *FEATURE_TABLE_COLUMNS, *passthrough_cols
    )


class PackedFeatures(NamedTuple):
    """The feature table in packed form, with one row per series."""

    series: DataFrame
    calendar: DataFrame

    def rows(self, last_n: int | None = None) -> DataFrame:
        return build_feature_rows(self.series, self.calendar, last_n)

    def rows_by_item(self) -> DataFrame:
        """Return all feature rows in bounded partitions keyed by item. Only the packed series are shuffled."""
        row_count = self.series.count() * self.calendar.count()
        return build_feature_rows(
            repartition_by_row_count(self.series, ["item_id"], row_count), self.calendar
        )


def build_horizon_safe_features(
    series: DataFrame, calendar: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Unpack priced series into complete rows of lags and rolling means known ``horizon`` days in advance."""
    days = _unpack_days(
        pack_feature_days(series, shift=horizon), calendar, "feature_days"
    )
    features = add_rolling_means(
        add_sales_lags(days, (horizon, horizon + 7)), shift=horizon, prefix="safe_rmean"
    )
    return _finalize_daily_rows(features, calendar)


def expanding_relative_price(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each feature row's price relative to the expanding mean price of its series.

    ``price_rel_mean`` averages the whole series and so leaks future prices; ``price_rel_past`` does not.
    Series are repartitioned by their unpacked row count to keep each task's window sort small.
    """
    row_count = series.count() * calendar.count()
    series = pack_feature_days(series).selectExpr(
        "*", "array_except(priced_days, feature_days) AS dropped"
    )
    series = repartition_by_row_count(series, SERIES_KEY, row_count)
    is_feature_row = "mean_price != 0 AND NOT array_contains(dropped, d) AS is_kept"
    days = add_relative_price(_unpack_days(series, calendar, "priced_days")).selectExpr(
        "*", is_feature_row
    )
    prices = _finalize_daily_rows(days, calendar).select(
        *SERIES_DATE_KEY, "sell_price", "price_rel_mean", "is_kept"
    )
    window = (
        Window.partitionBy(SERIES_KEY)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    relative_price = F.try_divide("sell_price", F.avg("sell_price").over(window))
    return (
        prices.withColumn("price_rel_past", relative_price)
        .filter("is_kept")
        .drop("sell_price", "is_kept")
    )
