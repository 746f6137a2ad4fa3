"""Tables maintained incrementally from the stream of daily store sales reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import (
    HISTORY_FEATURES,
    PRICE_KEY,
    SERIES_KEY,
    SERIES_DATE_KEY,
    SERIES_DAY_KEY,
)
from tillcast.jobs.ingest import quarantine_reports
from tillcast.operators.features import LOOKBACK_DAYS, add_rolling_means, add_sales_lags
from tillcast.operators.feeds import REPORT_ORDER, get_accepted_reports
from tillcast.operators.keyed import filter_by_keys
from tillcast.operators.series import (
    apply_reports,
    normalize_prices,
    pack_reports,
    pack_sales,
    pack_weekly_units,
    unpivot_sales,
)
from tillcast.session import run_concurrently
from tillcast.sources.tables import StoredTable
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming.runner import (
    LiveTable,
    recompute_totals,
    start,
    upsert_newer_rows,
    union_with_stored,
)


def follow_daily_sales(
    feed: DataFrame,
    calendar: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> LiveTable:
    """Maintain the latest sales and report count per series and day, and quarantine rejected reports."""
    reports_table = warehouse.table("live/sales_reports", ["date", "report_id"], "date")
    sales_table = warehouse.table("live/daily_sales", SERIES_DATE_KEY, "date")

    def upsert_daily_sales(batch: DataFrame, tag: str) -> None:
        new_reports = upsert_newer_rows(
            reports_table,
            get_accepted_reports(batch, calendar).drop("d", "wm_yr_wk"),
            ["reported_at"],
            tag,
        )
        grouped = union_with_stored(
            new_reports.selectExpr("*", "1L AS reports"), sales_table, tag
        ).groupBy("date", *SERIES_KEY)
        latest = grouped.agg(
            F.max(F.struct(*REPORT_ORDER, "sales")).alias("last"),
            F.sum("reports").alias("reports"),
        )
        sales_table.upsert(
            latest.select(
                *SERIES_DATE_KEY,
                "last.sales",
                "last.report_id",
                "reports",
                "last.reported_at",
            ),
            tag,
        )

    def process_batch(batch: DataFrame, tag: str) -> None:
        tasks = [
            lambda: upsert_daily_sales(batch, tag),
            lambda: quarantine_reports(batch, calendar, warehouse),
        ]
        run_concurrently(warehouse.spark, tasks)

    return start(feed, sales_table, process_batch, interval)


def _recompute_affected_features(
    changes: DataFrame, reports_table: StoredTable, export: DataFrame
) -> DataFrame:
    """Recompute lags and rolling means for the changed days and any reported days in the following 28 days.

    Reads only the export columns and reports within the lookback window of the affected days, and
    shuffles only the affected series.
    """
    bound_exprs = [
        F.min("d").alias("since"),
        (F.max("d") + LOOKBACK_DAYS).alias("until"),
    ]
    start_day, end_day = changes.agg(*bound_exprs).fillna(0).first()
    changed_keys = changes.select(SERIES_KEY).distinct()
    day_range = changes.sparkSession.range(
        start_day - LOOKBACK_DAYS, end_day + 1, numPartitions=1
    ).toDF("d")
    reports_in_range = filter_by_keys(reports_table.read_near(day_range), changed_keys)
    exported_sales = filter_by_keys(
        pack_sales(export, start_day - LOOKBACK_DAYS), changed_keys
    )
    affected_series = (
        pack_reports(reports_in_range)
        .hint("merge")
        .join(changes.groupBy(SERIES_KEY).agg(*bound_exprs), SERIES_KEY)
    )
    series = apply_reports(
        affected_series.join(exported_sales.hint("merge"), SERIES_KEY, "left")
    )
    features = add_rolling_means(
        add_sales_lags(unpivot_sales(pack_weekly_units(series)))
    )
    affected_features = features.filter(
        "d BETWEEN since AND until AND get(reported, d - first_reported) IS NOT NULL"
    )
    return affected_features.select(*SERIES_DAY_KEY, "sales", *HISTORY_FEATURES)


def follow_lag_features(
    feed: DataFrame,
    export: DataFrame,
    calendar: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> LiveTable:
    """Maintain lags and rolling means for every reported day, recomputing them when late reports arrive."""
    reports_table = warehouse.table("live/lag_reports", SERIES_DAY_KEY, "d")
    features_table = warehouse.table("live/lag_features", SERIES_DAY_KEY, "d")

    def process_batch(batch: DataFrame, tag: str) -> None:
        features_table.upsert(
            _recompute_affected_features(
                upsert_newer_rows(reports_table, batch, REPORT_ORDER, tag),
                reports_table,
                export,
            ),
            tag,
        )

    return start(
        get_accepted_reports(feed, calendar).drop("date", "wm_yr_wk"),
        features_table,
        process_batch,
        interval,
    )


def _signed_sales_deltas(daily_sales: DataFrame, sign: int) -> DataFrame:
    return daily_sales.selectExpr(
        "item_id",
        f"{sign}L AS observed_days",
        f"{sign}L * sales AS units",
        f"({sign}L * sales * sales)::decimal(38,0) AS squares",
        f"IF(sales = 0, {sign}L, 0L) AS zero_days",
    )


def _profiles_from_sums(sums: DataFrame) -> DataFrame:
    totals = sums.groupBy("item_id").agg(
        *(F.sum(name).alias(name) for name in sums.drop("item_id").columns)
    )
    sum_squared_deviations = (
        "double(observed_days * squares - units::decimal(19,0) * units) / observed_days"
    )
    return totals.selectExpr(
        "*",
        "units / observed_days AS avg_daily_sales",
        f"coalesce(sqrt(try_divide({sum_squared_deviations}, observed_days - 1)), 0D) AS sales_volatility",
        "zero_days / observed_days AS zero_sales_pct",
    )


def follow_item_profiles(
    feed: DataFrame,
    calendar: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> LiveTable:
    """Incrementally maintain each item's demand statistics without rescanning its history.

    The table holds exact running sums. Each micro-batch adds its daily sales and retracts superseded values.
    Updates read the pre-batch table snapshots, so a replay after a restart does not double-count.
    """
    reports_table = warehouse.table("live/profile_reports", SERIES_DAY_KEY, "d")
    profiles_table = warehouse.table("live/item_profiles", ["item_id"], "item_id")

    def process_batch(batch: DataFrame, tag: str) -> None:
        changes = upsert_newer_rows(reports_table, batch, REPORT_ORDER, tag)
        deltas = _signed_sales_deltas(changes, 1)
        if reports_table.exists(before=tag):
            superseded = filter_by_keys(
                reports_table.read_near(changes, before=tag),
                changes.select(SERIES_DAY_KEY),
            )
            deltas = deltas.unionByName(_signed_sales_deltas(superseded, -1))
        profiles_table.upsert(
            _profiles_from_sums(union_with_stored(deltas, profiles_table, tag)), tag
        )

    return start(
        get_accepted_reports(feed, calendar).drop("date", "wm_yr_wk"),
        profiles_table,
        process_batch,
        interval,
    )


def follow_store_totals(
    feed: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> LiveTable:
    """Maintain units and revenue per store and week. Late reports count toward the week of their sales date."""
    reports_table = warehouse.table("live/store_reports", [*PRICE_KEY, "d"], "wm_yr_wk")
    totals_table = warehouse.table(
        "live/store_totals", ["store_id", "wm_yr_wk"], "wm_yr_wk"
    )

    def aggregate_store_totals(
        daily_sales: DataFrame, is_affected: Column
    ) -> DataFrame:
        weekly_sales = daily_sales.groupBy(PRICE_KEY).agg(
            F.count("*").alias("days"), F.sum("sales").alias("units")
        )
        priced_sales = weekly_sales.join(
            normalize_prices(prices.filter(is_affected)).hint("merge"),
            PRICE_KEY,
            "left",
        )
        return priced_sales.groupBy(totals_table.key).agg(
            F.sum("days").alias("series_days"),
            F.sum("units").alias("units"),
            F.expr("sum(units * coalesce(sell_price, 0)) AS revenue"),
            F.expr("sum(IF(sell_price IS NULL, units, 0)) AS unpriced_units"),
        )

    def process_batch(batch: DataFrame, tag: str) -> None:
        recompute_totals(
            upsert_newer_rows(reports_table, batch, REPORT_ORDER, tag),
            reports_table,
            totals_table,
            aggregate_store_totals,
            tag,
        )

    return start(
        get_accepted_reports(feed, calendar).drop("date"),
        totals_table,
        process_batch,
        interval,
    )
