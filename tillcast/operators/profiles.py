"""Per-item demand and price statistics, aggregated over all stores and days."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import PROFILE_STATISTICS
from tillcast.operators.series import (
    normalize_prices,
    pack_and_repartition_sales,
    unpivot_sales,
)


def item_sales_stats(daily_sales: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation and fraction of zeros of each item's non-null daily sales."""
    return daily_sales.groupBy("item_id").agg(
        F.avg("sales").alias("avg_daily_sales"),
        F.stddev_samp("sales").alias("sales_volatility"),
        F.avg((F.col("sales") == 0).cast("int")).alias("zero_sales_pct"),
    )


def item_price_stats(prices: DataFrame) -> DataFrame:
    """Compute each item's mean price, weighting every store and week equally."""
    return (
        normalize_prices(prices)
        .groupBy("item_id")
        .agg(F.avg("sell_price").alias("avg_price"))
    )


def item_profile_from_daily_sales(
    daily_sales: DataFrame, prices: DataFrame
) -> DataFrame:
    """Build item profiles from long-format daily sales, such as the stored sales panel."""
    return (
        item_sales_stats(daily_sales)
        .join(item_price_stats(prices), "item_id")
        .fillna(0.0, PROFILE_STATISTICS)
    )


def item_profile(export: DataFrame, prices: DataFrame) -> DataFrame:
    """Build a profile for each item in both the sales export and the price list. Undefined statistics are 0."""
    return item_profile_from_daily_sales(
        unpivot_sales(pack_and_repartition_sales(export)), prices
    )


def item_profile_as_of(
    export: DataFrame, prices: DataFrame, calendar: DataFrame, as_of: date
) -> DataFrame:
    """Build point-in-time profiles from days up to ``as_of`` and weeks started by then, to avoid leakage."""
    past_days = F.broadcast(calendar.filter(F.col("date") <= as_of))
    daily_sales = unpivot_sales(pack_and_repartition_sales(export)).join(
        past_days, "d", "left_semi"
    )
    profile = item_profile_from_daily_sales(
        daily_sales, prices.join(past_days, "wm_yr_wk", "left_semi")
    )
    return profile.select("item_id", F.lit(as_of).alias("as_of"), *PROFILE_STATISTICS)


def listing_profile(listings: DataFrame) -> DataFrame:
    """Build cold-start profiles for items with no sales yet: department, category and mean launch price."""
    return listings.groupBy("item_id").agg(
        F.min("dept_id").alias("dept_id"),
        F.min("cat_id").alias("cat_id"),
        F.avg("sell_price").alias("launch_price"),
    )


def max_price_listing_profile(listings: DataFrame) -> DataFrame:
    """Like :func:`listing_profile`, with the item's highest finite price as its ``launch_price``."""
    return listings.groupBy("item_id").agg(
        F.min("dept_id").alias("dept_id"),
        F.min("cat_id").alias("cat_id"),
        F.max(F.when(F.abs("sell_price") < math.inf, F.col("sell_price"))).alias(
            "launch_price"
        ),
    )
