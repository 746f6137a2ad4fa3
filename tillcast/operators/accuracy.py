"""Forecast accuracy reports. All use partial aggregation, so large groups do not cause shuffle skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import HISTORY_FEATURES, SERIES_KEY, SERIES_DATE_KEY
from tillcast.functions.numbers import absolute_error
from tillcast.operators.calendar import join_events
from tillcast.operators.encoding import attach_archetype
from tillcast.operators.keyed import explode_dimensions
from tillcast.session import materialize

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

HIERARCHY = {
    "state": "state_id",
    "store": "store_id",
    "cat": "cat_id",
    "dept": "dept_id",
}


def forecast_errors(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the row count, MAE and bias of ``predicted_sales``."""
    return scored.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.avg(absolute_error("predicted_sales")).alias("mae"),
        F.avg(F.col("predicted_sales") - F.col("sales")).alias("bias"),
    )


def errors_by_segment(scored: DataFrame) -> DataFrame:
    """Compute each split's error metrics overall and by store, department and archetype."""
    segments = explode_dimensions(
        scored, {"store": "store_id", "dept": "dept_id", "archetype": "llm_archetype"}
    )
    return forecast_errors(segments, ["split", "dimension", "member"])


def compare_forecasts(holdout: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compare the base and hybrid (LLM-adjusted) forecasts. ``hybrid_wins`` requires a strictly lower MAE."""
    errors = holdout.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.count_if("used_fallback").alias("fallback_rows"),
        F.avg(absolute_error("base_forecast")).alias("base_mae"),
        F.avg(absolute_error("hybrid_forecast")).alias("hybrid_mae"),
    )
    return errors.selectExpr(
        "*",
        "try_divide(base_mae - hybrid_mae, base_mae) * 100 AS improvement_pct",
        "hybrid_mae < base_mae AS hybrid_wins",
    )


def compare_by_series(holdout: DataFrame) -> DataFrame:
    return compare_forecasts(holdout, SERIES_KEY).selectExpr(
        *SERIES_KEY,
        "int(row_count) AS days",
        "base_mae",
        "hybrid_mae",
        "improvement_pct",
        "hybrid_wins"
    )


def compare_by_segment(
    holdout: DataFrame, labels: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compare the base and hybrid forecasts overall and by store, archetype and event or non-event day."""
    day_type = F.when(F.col("event_name").isNull(), "plain").otherwise("event")
    enriched = attach_archetype(join_events(holdout, calendar), labels).withColumn(
        "day_type", day_type
    )
    segments = explode_dimensions(
        enriched,
        {"store": "store_id", "archetype": "llm_archetype", "day_type": "day_type"},
    )
    return compare_forecasts(segments, ["dimension", "member"])


def _errors_by_archetype(
    df: DataFrame, label_col: str, forecasts: Mapping[str | int, Column]
) -> DataFrame:
    """Evaluate multiple forecasts in a single aggregation, returning one row per archetype and forecast."""
    errors = {
        label: forecast.cast("double") - F.col("sales")
        for label, forecast in forecasts.items()
    }
    metrics = [
        F.struct(
            F.lit(label).alias(label_col),
            F.count("*").alias("row_count"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
        for label, error in errors.items()
    ]
    archetype_metrics = df.groupBy("llm_archetype").agg(
        F.array(*metrics).alias("measures")
    )
    return archetype_metrics.select("llm_archetype", F.inline("measures"))


def evaluate_naive_baselines(scored: DataFrame) -> DataFrame:
    """Compare the model's errors per archetype with naive baselines that predict zero or a single feature."""
    methods = {"model": F.col("predicted_sales"), "zero": F.lit(0)}
    methods |= {name: F.col(name) for name in (*HISTORY_FEATURES, "item_target_enc")}
    return _errors_by_archetype(scored, "method", methods)


def evaluate_blend_weights(
    holdout: DataFrame, labels: DataFrame, step_pct: int = 10
) -> DataFrame:
    """Compute the MAE of each weighted blend of hybrid and base forecasts per archetype, and flag the best."""
    blends = {
        pct: pct / 100 * F.col("hybrid_forecast")
        + (1 - pct / 100) * F.col("base_forecast")
        for pct in range(0, 101, step_pct)
    }
    errors = _errors_by_archetype(
        attach_archetype(holdout, labels), "weight_pct", blends
    ).drop("rmse")
    rank_window = Window.partitionBy("llm_archetype").orderBy(
        F.round("mae", 9), "weight_pct"
    )
    return errors.withColumn("is_best", F.row_number().over(rank_window) == 1)


def rank_worst_series(scored: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` series per store with the largest price-weighted absolute error.

    Spark keeps only each task's top rows per store before the ranking shuffle.
    """
    series_errors = scored.groupBy(SERIES_KEY).agg(
        F.sum(absolute_error("predicted_sales") * F.col("sell_price")).alias(
            "error_value"
        ),
        F.sum("sales").alias("units"),
        F.sum("predicted_sales").alias("forecast_units"),
    )
    rank_window = Window.partitionBy("store_id").orderBy(
        F.round("error_value", 6).desc(), "item_id"
    )
    ranked = series_errors.withColumn(
        "rank_no", F.row_number().over(rank_window)
    ).filter(F.col("rank_no") <= top_n)
    return ranked.select(
        "store_id", "rank_no", "item_id", "error_value", "units", "forecast_units"
    )


def aggregate_hierarchy(scored: DataFrame) -> DataFrame:
    """Aggregate daily actuals and forecasts at the state, store, category, department and chain levels."""
    measures = {
        "series_count": F.lit(1),
        "units": F.col("sales"),
        "forecast_units": F.col("predicted_sales"),
        "forecast_revenue": F.col("predicted_sales") * F.col("sell_price"),
    }
    grouped = explode_dimensions(scored, HIERARCHY).groupBy(
        "dimension", "member", "date"
    )
    return grouped.agg(*(F.sum(value).alias(name) for name, value in measures.items()))


def hierarchy_errors(scored: DataFrame) -> DataFrame:
    """Compute the weighted absolute percentage error (WAPE) of daily totals per hierarchy level, as a fraction.

    Series-level errors cancel under aggregation but bias does not, so a model that is accurate per series
    can be inaccurate at higher levels. ``naive_error`` is the WAPE of the seasonal naive forecast, ``lag_7``.
    """
    grouped = explode_dimensions(scored, HIERARCHY | {"item": "item_id"}).groupBy(
        "dimension", "member", "date"
    )
    daily_totals = grouped.agg(
        *(F.sum(name).alias(name) for name in ("sales", "predicted_sales", "lag_7"))
    )
    return daily_totals.groupBy("dimension").agg(
        F.count("*").alias("daily_totals"),
        F.try_divide(F.sum(absolute_error("predicted_sales")), F.sum("sales")).alias(
            "model_error"
        ),
        F.try_divide(F.sum(absolute_error("lag_7")), F.sum("sales")).alias(
            "naive_error"
        ),
    )


def horizon_errors(scored: DataFrame, recursive_forecasts: DataFrame) -> DataFrame:
    """Compare recursive forecast errors per horizon with the one-step errors of ``scored``, which uses actual lags."""
    recursive_sales = recursive_forecasts.withColumnRenamed(
        "predicted_sales", "recursive_sales"
    )
    by_horizon = scored.join(recursive_sales.hint("merge"), SERIES_DATE_KEY).groupBy(
        "horizon"
    )
    return by_horizon.agg(
        F.count("*").alias("row_count"),
        F.avg(absolute_error("predicted_sales")).alias("one_step_mae"),
        F.avg(absolute_error("recursive_sales")).alias("recursive_mae"),
        F.avg(F.col("recursive_sales") - F.col("sales")).alias("recursive_bias"),
    )


def add_prediction_intervals(
    calibration: DataFrame, scored: DataFrame, coverage: float = 0.9
) -> DataFrame:
    """Add prediction interval bounds ``low`` and ``high`` to ``scored`` for the target ``coverage``.

    Bounds come from each archetype's residual quantiles on ``calibration``, which must be held out from training.
    Residuals are divided by the square root of the forecast because count noise grows at that rate.
    """
    forecast = F.col("predicted_sales")
    scale = F.sqrt("predicted_sales")
    quantiles = [(1 - coverage) / 2, (1 + coverage) / 2]
    band = F.percentile_approx(
        (F.col("sales") - forecast) / scale, quantiles, QUANTILE_ACCURACY
    )
    archetype_bands = materialize(
        calibration.rollup("llm_archetype").agg(band.alias("band"))
    )
    global_band = (
        archetype_bands.filter(F.col("llm_archetype").isNull()).select("band").scalar()
    )
    with_bands = scored.join(F.broadcast(archetype_bands), "llm_archetype", "left")
    low, high = (
        F.greatest(forecast + F.coalesce("band", global_band)[i] * scale, F.lit(0.0))
        for i in (0, 1)
    )
    return with_bands.select(*scored.columns, low.alias("low"), high.alias("high"))


def compute_residual_quantiles(
    scored: DataFrame, quantiles: Sequence[float] = (0.05, 0.5, 0.95)
) -> DataFrame:
    """Compute ``low``, ``middle`` and ``high`` quantiles of sales minus forecast per store and archetype."""
    residual = F.col("sales") - F.col("predicted_sales")
    bands = scored.groupBy("store_id", "llm_archetype").agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(residual, list(quantiles), QUANTILE_ACCURACY).alias("band"),
    )
    return bands.selectExpr(
        "*", "band[0] AS low", "band[1] AS middle", "band[2] AS high"
    ).drop("band")
