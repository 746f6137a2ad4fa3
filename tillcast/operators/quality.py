"""Data quality checks for raw tables, dropped feature rows and feature drift."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import PRICE_KEY, SERIES_KEY
from tillcast.operators.features import (
    LOOKBACK_DAYS,
    pack_feature_days,
    build_daily_panel,
    build_priced_series,
)
from tillcast.session import local_table

# The largest count that fits the 16-bit columns in which sales are often stored.
MAX_EXPECTED_SALES = 32_767


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute a load's control totals per column: row count, missing count and sum or total string length.

    Empty strings count as missing, since CSV cannot distinguish them from null.
    """
    measures = [
        (
            f"double(nullif(length(`{name}`), 0))"
            if dtype == "string"
            else f"double(`{name}`)"
        )
        for name, dtype in df.dtypes
    ]
    packed = df.selectExpr(f"array({', '.join(measures)}) AS measures")
    cells = packed.selectExpr("posexplode_outer(measures) AS (place, measure)")
    totals = cells.groupBy("place").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("measure").isNull()).alias("missing"),
        F.sum("measure").alias("total"),
    )
    names = [
        {"place": index, "column_name": name} for index, name in enumerate(df.columns)
    ]
    columns = local_table(df.sparkSession, names, "place int, column_name string")
    return columns.join(totals, "place", "left").fillna(0).drop("place")


def _count_violations(df: DataFrame, checks: dict[str, str]) -> DataFrame:
    totals = df.selectExpr(
        *(
            f"coalesce(sum(bigint({expr})), 0) AS {name}"
            for name, expr in checks.items()
        )
    )
    return totals.unpivot([], list(checks), "check_name", "violations")


def count_input_violations(
    export: DataFrame, calendar: DataFrame, prices: DataFrame
) -> DataFrame:
    """Count, per check, the input violations that would duplicate, drop or distort feature rows."""
    sales_checks = {
        "null_sales": "sales IS NULL",
        "negative_sales": "sales < 0",
        "oversized_sales": f"sales > {MAX_EXPECTED_SALES}",
        "unpriced_sales": "sales > 0 AND sell_price IS NULL",
    }
    weekly_prices = prices.groupBy(PRICE_KEY).agg(
        F.count("*").alias("copies"), F.max("sell_price").alias("price")
    )
    stats = weekly_prices.groupBy(SERIES_KEY).agg(
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.count_if(F.col("price").isNull()).alias("nulls"),
        F.count_if(F.col("price") <= 0).alias("nonpositive"),
    )
    series_checks = {
        "repeated_price_rows": "repeats",
        "null_prices": "nulls",
        "nonpositive_prices": "nonpositive",
        "series_without_prices": "repeats IS NULL",
        "prices_without_series": "sold IS NULL",
    }
    results = [
        _count_violations(
            build_daily_panel(build_priced_series(export, calendar, prices), calendar),
            sales_checks,
        ),
        _count_violations(
            export.selectExpr(*SERIES_KEY, "true AS sold").join(
                stats, SERIES_KEY, "full"
            ),
            series_checks,
        ),
    ]
    return reduce(DataFrame.unionByName, results)


def audit_dropped_rows(series: DataFrame) -> DataFrame:
    """Count each priced series' days by the first reason that excludes them from the feature table."""
    counts = pack_feature_days(series).selectExpr(
        *SERIES_KEY,
        "mean_price",
        "size(units) AS total_days",
        f"least(size(units), {LOOKBACK_DAYS}) AS warm_up",
        f"coalesce(array_size(filter(priced_days, d -> d >= first_d + {LOOKBACK_DAYS})), 0) AS priced",
        "coalesce(array_size(feature_days), 0) AS complete",
    )
    return counts.selectExpr(
        *SERIES_KEY,
        "total_days",
        "warm_up",
        "total_days - warm_up - priced AS unpriced",
        "priced - complete AS null_sales",
        "IF(mean_price = 0, complete, 0) AS zero_mean_price",
        "IF(mean_price = 0, 0, complete) AS kept",
    )


def compute_feature_drift(
    df: DataFrame, features: Sequence[str], is_recent: Column
) -> DataFrame:
    """Measure each numeric feature's drift between the recent rows and the remaining (baseline) rows.

    ``stability_index`` is the population stability index (PSI) over baseline deciles, with 0.5 added to
    each bin count. A value that spans a decile boundary, such as the regular price, gets its own bin, so
    drift away from it is detected in either direction. A PSI above 0.25 usually indicates that a model
    needs retraining. Values are quantized in steps of about 0.5%, which bounds the window sizes.
    """
    values = df.select(
        is_recent.alias("is_recent"), *(F.col(name).cast("double") for name in features)
    )
    counts = (
        values.unpivot("is_recent", list(features), "feature", "value")
        .groupBy("feature", F.expr("rint(200 * asinh(100 * value))").alias("step"))
        .agg(
            F.expr("count_if(NOT is_recent) AS old"),
            F.expr("count_if(is_recent) AS new"),
        )
    )

    def to_decile(rank: Column) -> Column:
        return F.least(
            F.floor(
                F.try_divide(
                    10 * rank, F.sum("old").over(Window.partitionBy("feature"))
                )
            ),
            F.lit(9),
        )

    cumulative_count = F.sum("old").over(Window.partitionBy("feature").orderBy("step"))
    binned = counts.withColumn(
        "bin", to_decile(cumulative_count - F.col("old")) + to_decile(cumulative_count)
    )
    bins = binned.groupBy("feature", "bin").agg(
        F.expr("sum(old) + 0.5D AS old"), F.expr("sum(new) + 0.5D AS new")
    )
    expected, actual = (
        F.col(name) / F.sum(name).over(Window.partitionBy("feature"))
        for name in ("old", "new")
    )
    psi_terms = bins.select(
        "feature", ((actual - expected) * F.log(actual / expected)).alias("shift")
    )
    return psi_terms.groupBy("feature").agg(
        F.count("*").alias("bins"), F.sum("shift").alias("stability_index")
    )
