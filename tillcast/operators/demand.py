"""Demand analysis from sales history: intermittency, stockouts, event lift and price response."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import SERIES_KEY
from tillcast.operators.calendar import join_calendar, join_events
from tillcast.operators.keyed import explode_dimensions
from tillcast.operators.series import pack_and_repartition_sales, unpivot_sales

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14
DELISTED_AFTER_DAYS = 28


def compute_intermittency(sales_export: DataFrame) -> DataFrame:
    """Compute each series' average demand interval, squared CV of demand size and longest zero-sales run.

    Days before the first sale are excluded because the item may not have been available yet.
    """
    zero_runs_expr = """
        aggregate(
            since_launch,
            named_struct('run', 0, 'longest', 0),
            (spell, sold) -> IF(
                sold <=> 0,
                named_struct('run', spell.run + 1, 'longest', greatest(spell.longest, spell.run + 1)),
                named_struct('run', 0, 'longest', spell.longest)))"""
    series_stats = (
        pack_and_repartition_sales(sales_export)
        .selectExpr(*SERIES_KEY, "units", "filter(units, sold -> sold > 0) AS sizes")
        .selectExpr(
            "*",
            "size(sizes) AS selling_days",
            "int(array_position(units, get(sizes, 0))) AS launch",
        )
        .selectExpr(
            "*",
            "coalesce(slice(units, launch, size(units)), array()) AS since_launch",
            "try_divide(aggregate(sizes, 0L, (total, sold) -> total + sold), selling_days) AS mean_size",
        )
        .selectExpr(
            "*",
            "size(array_compact(since_launch)) AS observed_days",
            "aggregate(sizes, 0D, (sum, sold) -> sum + (sold - mean_size) * (sold - mean_size)) AS squares",
        )
    )
    return series_stats.selectExpr(
        *SERIES_KEY,
        "selling_days",
        "observed_days",
        "try_divide(observed_days, selling_days) AS mean_interval",
        "IF(selling_days > 1, squares / (selling_days - 1) / (mean_size * mean_size), NULL) AS size_cv2",
        f"{zero_runs_expr}.longest AS longest_zero_run",
    )


def croston_forecast(sales_export: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Forecast each series with Croston's method (1972): smoothed demand size divided by smoothed interval.

    ``alpha`` is the exponential smoothing factor for both averages. Days with null sales are skipped.
    """

    def smooth(average: str, observation: str) -> str:
        return f"{1 - alpha!r}D * {average} + {alpha!r}D * {observation}"

    state_expr = f"""
        aggregate(
            array_compact(units),
            named_struct('size', double(NULL), 'gap', double(NULL), 'waited', 1),
            (state, sold) -> IF(
                sold > 0,
                named_struct(
                    'size', coalesce({smooth("state.size", "sold")}, sold),
                    'gap', coalesce({smooth("state.gap", "state.waited")}, 1),
                    'waited', 1),
                named_struct('size', state.size, 'gap', state.gap, 'waited', state.waited + 1)))"""
    smoothed = pack_and_repartition_sales(sales_export).selectExpr(
        *SERIES_KEY, f"{state_expr} AS state"
    )
    return smoothed.selectExpr(
        *SERIES_KEY,
        "state.size AS demand_size",
        "state.gap AS demand_gap",
        "coalesce(state.size / state.gap, 0D) AS daily_forecast",
    )


def detect_stockouts(sales_export: DataFrame, threshold: float = 1e-6) -> DataFrame:
    """Detect likely stockouts: improbably long zero-sales runs, which a model would mistake for zero demand.

    A run is flagged if its probability is below ``threshold``, given how often the series sells on its other
    days since launch. A run that is ongoing on the last day (``is_open``) and has lasted at least
    ``DELISTED_AFTER_DAYS`` is a probable delisting (``is_delisting``) with no lost sales. Otherwise,
    ``lost_units`` is the run length times the series' mean daily sales outside all flagged runs.
    """
    breaks_expr = (
        "filter(sequence(launch, size(units)), place -> NOT get(units, place) <=> 0)"
    )
    runs_expr = "transform(breaks, (place, n) -> (place + 1 AS start, get(breaks, n + 1) - place - 1 AS days))"
    probability_expr = (
        "pow(1 - selling_days / (observed_days - spell.days + 1), spell.days)"
    )
    return (
        pack_and_repartition_sales(sales_export)
        .selectExpr(
            *SERIES_KEY, "first_d", "units", "filter(units, sold -> sold > 0) AS sizes"
        )
        .selectExpr("*", "int(array_position(units, get(sizes, 0))) - 1 AS launch")
        .selectExpr(
            *SERIES_KEY,
            "first_d",
            "size(units) AS all_days",
            "size(sizes) AS selling_days",
            "aggregate(sizes, 0L, (total, sold) -> total + sold) AS total",
            "size(array_compact(slice(units, launch + 1, size(units)))) AS observed_days",
            f"{breaks_expr} AS breaks",
        )
        .selectExpr(
            "*",
            f"filter({runs_expr}, spell -> spell.days > 0 AND {probability_expr} < {threshold!r}D) AS spells",
        )
        .selectExpr(
            "*",
            "observed_days - aggregate(spells.days, 0, (total, days) -> total + days) AS usual_days",
        )
        .selectExpr("*", "inline_outer(spells)")
        .filter("days IS NOT NULL")
        .selectExpr("*", "start + days = all_days AS is_open")
        .selectExpr("*", f"is_open AND days >= {DELISTED_AFTER_DAYS} AS is_delisting")
        .selectExpr(
            *SERIES_KEY,
            "first_d + start AS from_d",
            "days",
            "IF(is_delisting, 0D, total / usual_days * days) AS lost_units",
            "is_open",
            "is_delisting",
        )
    )


def compute_event_lift(features: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute sales lift over the trailing 28-day mean per event and department."""
    event_sales = join_events(features, calendar).filter(
        F.col("event_name").isNotNull()
    )
    totals = event_sales.groupBy("event_name", "dept_id").agg(
        F.count("*").alias("row_count"),
        F.sum("sales").alias("units"),
        F.sum("rmean_28").alias("expected_units"),
    )
    return totals.withColumn("lift", F.try_divide("units", "expected_units"))


def price_response(features: DataFrame) -> DataFrame:
    """Compute sales lift over the trailing 28-day mean per department and relative price band."""
    # Add an epsilon so floating-point error does not push a boundary price into the lower band.
    rel_price = F.col("price_rel_mean") + 5e-10
    band = (
        F.when(rel_price < 0.8, "deep_cut")
        .when(rel_price < 0.95, "cut")
        .when(rel_price < 1.05, "usual")
    )
    return features.groupBy(
        "dept_id", band.otherwise("raised").alias("price_band")
    ).agg(
        F.count("*").alias("row_count"),
        F.sum("sales").alias("units"),
        F.sum(F.col("sales") * F.col("sell_price")).alias("revenue"),
        F.try_divide(F.sum("sales"), F.sum("rmean_28")).alias("lift"),
    )


def selling_items(sales_export: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute weekly units and approximate distinct items sold at the store, state and chain levels.

    HyperLogLog sketches are built once per store and week, then merged up the hierarchy.
    """
    series = pack_and_repartition_sales(sales_export).withColumn(
        "item_hash", F.xxhash64("item_id")
    )
    positive_sales = join_calendar(unpivot_sales(series).filter("sales > 0"), calendar)
    store_week_key = ["wm_yr_wk", "store_id", "state_id"]
    weekly_sales = positive_sales.groupBy(*store_week_key, "item_id", "item_hash").agg(
        F.sum("sales").alias("units")
    )
    store_sketches = weekly_sales.groupBy(store_week_key).agg(
        F.sum("units").alias("units"),
        F.hll_sketch_agg("item_hash", SKETCH_BITS).alias("items"),
    )
    levels = explode_dimensions(
        store_sketches, {"state": "state_id", "store": "store_id"}
    )
    return levels.groupBy("dimension", "member", "wm_yr_wk").agg(
        F.sum("units").alias("units"),
        F.hll_sketch_estimate(F.hll_union_agg("items")).alias("selling_items"),
    )
