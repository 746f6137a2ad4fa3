"""Packed series: one row per item and store, with its whole history in arrays.

Daily rows are hundreds of times more numerous than series and repeat every identifier. So all
joins and shuffles happen on packed rows, and days are unpacked last, inside the task that uses
them. A packed row is bounded by the calendar, however large the item or the store. Its columns,
which the ``pack_`` functions add as they are needed:

``first_d``       the day number of the first element of ``units``
``units``         units sold per day, null where unknown
``weekly_units``  per day, the total of the seven days before it, null unless all are known
``prices``        a map from week code to price, without unpriced weeks
``priced_days``   the numbers of the days in ``units`` that have a price, ascending
``mean_price``    the mean price over those days
``feature_days``  the priced days whose sales, lags and rolling means are all known
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import ID_COLUMNS, PRICE_KEY, SERIES_KEY
from tillcast.operators.keyed import repartition_small_scan
from tillcast.sources.schemas import day_columns

PACKED_COLUMNS = [
    "first_d",
    "units",
    "weekly_units",
    "prices",
    "priced_days",
    "mean_price",
    "feature_days",
]


def last_export_day(export: DataFrame) -> int:
    return max(day_columns(export.columns))


def export_as_of(export: DataFrame, last_day: int) -> DataFrame:
    """The export as it would have been on day ``last_day``."""
    return export.drop(
        *(name for d, name in day_columns(export.columns).items() if d > last_day)
    )


def pack_sales(export: DataFrame, since: int = 0) -> DataFrame:
    """Gather the export's day columns, whatever their number and order, into ``units``.

    Columns of days before ``since`` are not read, though the last day always is.
    """
    days = day_columns(export.columns)
    last = max(days)
    first = min(max(min(days), since), last)
    cells = ", ".join(days.get(d, "NULL") for d in range(first, last + 1))
    return export.selectExpr(
        *ID_COLUMNS, f"{first} AS first_d", f"array({cells}) AS units"
    )


def pack_and_repartition_sales(export: DataFrame) -> DataFrame:
    """The packed export, in enough partitions for work on every day."""
    return repartition_small_scan(pack_sales(export), SERIES_KEY)


def normalize_prices(prices: DataFrame) -> DataFrame:
    """One row per store, item and week. Repeated rows of the price list are copies and count once."""
    return prices.groupBy(PRICE_KEY).agg(F.max("sell_price").alias("sell_price"))


def pack_prices(series: DataFrame, prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``prices``, ``priced_days`` and ``mean_price``.

    Copies of a price row collapse before the shuffle, and weeks outside the calendar are left out,
    so a series gathers at most one price per calendar week. Only weeks that reach beyond the series'
    history are looked at day by day.
    """
    weeks = (
        calendar.coalesce(1)
        .groupBy("wm_yr_wk")
        .agg(F.sort_array(F.collect_list("d")).alias("days"))
    )
    weekly = (
        prices.filter(F.col("sell_price").isNotNull())
        .join(F.broadcast(weeks), "wm_yr_wk")
        .groupBy(SERIES_KEY)
        .agg(
            F.expr(
                "sort_array(collect_set(struct(wm_yr_wk, sell_price, days))) AS weeks"
            )
        )
    )
    is_inside = (
        "week.days[0] >= first_d AND element_at(week.days, -1) < first_d + size(units)"
    )
    in_history = f"IF({is_inside}, week.days, filter(week.days, d -> d >= first_d AND d < first_d + size(units)))"
    total = (
        "aggregate(lived, 0D, (total, week) -> total + week.price * size(week.days))"
    )
    return (
        series.join(weekly.hint("merge"), SERIES_KEY, "left")
        .selectExpr(
            "*",
            f"transform(weeks, week -> (week.sell_price AS price, {in_history} AS days)) AS lived",
        )
        .selectExpr("*", "sort_array(flatten(lived.days)) AS priced_days")
        .selectExpr(
            *series.columns,
            "map_from_arrays(weeks.wm_yr_wk, weeks.sell_price) AS prices",
            "priced_days",
            f"try_divide({total}, size(priced_days)) AS mean_price",
        )
    )


def pack_weekly_units(series: DataFrame) -> DataFrame:
    """Add ``weekly_units``, from which a rolling total takes one look-up per week instead of seven."""
    week = " + ".join(f"double(get(units, place - {back}))" for back in range(1, 8))
    return series.selectExpr(
        "*", f"transform(units, (_, place) -> {week}) AS weekly_units"
    )


def pack_days(days: DataFrame, by: Sequence[str] = tuple(ID_COLUMNS)) -> DataFrame:
    """Pack a long table, such as the stored sales panel, with one row per series and day number at most.

    Days that it skips are unknown.
    """
    skipped = "coalesce(day.d - get(days, place - 1).d - 1, 0)"
    units = f"flatten(transform(days, (day, place) -> array_append(array_repeat(int(NULL), {skipped}), day.sales)))"
    series = days.groupBy(*by).agg(
        F.expr("sort_array(collect_list(struct(d, sales))) AS days")
    )
    return series.selectExpr(*by, "days[0].d AS first_d", f"{units} AS units")


def pack_reports(reports: DataFrame) -> DataFrame:
    """Per series, its current reports as ``reported`` units from day ``first_reported`` on."""
    return pack_days(reports, SERIES_KEY).withColumnsRenamed(
        {"first_d": "first_reported", "units": "reported"}
    )


def apply_reports(series: DataFrame) -> DataFrame:
    """Lay reported days over ``units``, for packed sales joined with :func:`pack_reports`.

    The history grows to cover every reported day, with nulls for the days nobody reported. Either
    side of the join may be missing.
    """
    kept = (
        "least(greatest(first_reported - first_d, 0), coalesce(array_size(units), 0))"
    )
    first = "least(first_d, first_reported)"
    last = "greatest(first_d + array_size(units), first_reported + size(reported)) - 1"
    units = f"""
        IF(reported IS NULL, units, concat(
            slice(coalesce(units, array()), 1, {kept}),
            transform(
                sequence({first} + {kept}, {last}),
                d -> coalesce(get(reported, d - first_reported), get(units, d - first_d)))))"""
    return series.withColumns({"units": F.expr(units), "first_d": F.expr(first)})


def unpivot_sales(series: DataFrame) -> DataFrame:
    """One row per series and day, zeros and nulls included, with ``position``, ``sales`` and ``d``.

    The packed columns stay in reach for look-ups. Generated code shares them among a series' rows;
    drop them before anything that stores rows, such as a shuffle, a sort or a Python function.
    """
    days = series.selectExpr("*", "posexplode_outer(units) AS (position, sales)")
    return days.selectExpr("*", "first_d + position AS d")
