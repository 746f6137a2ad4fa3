"""One-step-ahead forecasts for the last rows of each series, using actual lags and no refitting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import SERIES_KEY, SERIES_DATE_KEY
from tillcast.functions.numbers import absolute_error
from tillcast.models.forecaster import Forecaster
from tillcast.operators.adjustment import add_final_prediction, forecast_prompts
from tillcast.operators.calendar import join_events
from tillcast.operators.encoding import attach_archetype
from tillcast.operators.keyed import repartition_by_row_count
from tillcast.operators.requests import CONTEXT_DAYS
from tillcast.operators.splits import HOLDOUT_ROWS, series_tail

BACKTEST_ROWS = HOLDOUT_ROWS + CONTEXT_DAYS
REPORT_ROWS = 90
# Approximate memory footprint of a row with a prompt, relative to a narrow row of ids and numbers.
PROMPT_WEIGHT = 6


def add_trailing_context(
    df: DataFrame, calendar: DataFrame, context_rows: int = CONTEXT_DAYS
) -> DataFrame:
    """Add ``event_name`` and ``history``: (date, sales, event_name) of the preceding rows, oldest first."""
    window = (
        Window.partitionBy(SERIES_KEY).orderBy("date").rowsBetween(-context_rows, -1)
    )
    history = F.collect_list(F.struct("date", "sales", "event_name")).over(window)
    return join_events(df, calendar).withColumn("history", history)


def build_series_holdout(
    features: DataFrame,
    calendar: DataFrame,
    num_rows: int = HOLDOUT_ROWS,
    context_rows: int = CONTEXT_DAYS,
) -> DataFrame:
    """Return each series' last ``num_rows`` rows with ``step_no`` and a ``history`` that may predate them."""
    tail = add_trailing_context(
        series_tail(features, num_rows + context_rows), calendar, context_rows
    )
    step_no = F.row_number().over(Window.partitionBy(SERIES_KEY).orderBy("date"))
    return tail.filter(F.col("rows_from_end") <= num_rows).withColumn(
        "step_no", step_no
    )


def build_holdout_prompts(
    features: DataFrame,
    calendar: DataFrame,
    forecaster: Forecaster,
    num_rows: int = HOLDOUT_ROWS,
    context_rows: int = CONTEXT_DAYS,
) -> DataFrame:
    """Return the model's forecast and the LLM adjustment prompt for each holdout row.

    Scored rows are repartitioned by series before histories and prompts are added, so joining replies shuffles
    neither and each partition can be sorted in memory. Long series are first trimmed to their last rows.
    """
    row_count, series_count = features.agg(
        F.count("*"), F.approx_count_distinct(F.xxhash64(*SERIES_KEY))
    ).first()
    if row_count > 2 * series_count * (num_rows + context_rows):
        features = series_tail(features, num_rows + context_rows).select(
            features.columns
        )
    scored = repartition_by_row_count(
        forecaster.predict(features),
        SERIES_KEY,
        series_count * num_rows * PROMPT_WEIGHT,
    )
    holdout = build_series_holdout(scored, calendar, num_rows, context_rows)
    history_units = (
        "array_join(CAST(history.sales AS array<string>), ',') AS history_units"
    )
    return forecast_prompts(holdout, with_rolling_means=False).selectExpr(
        *SERIES_DATE_KEY, "step_no", "sales", history_units, "predicted_sales", "prompt"
    )


def holdout_forecasts(replies: DataFrame) -> DataFrame:
    """Return the base and adjusted forecasts, given :func:`build_holdout_prompts` rows with a ``reply`` column."""
    return add_final_prediction(replies).selectExpr(
        *SERIES_DATE_KEY,
        "step_no",
        "sales",
        "history_units",
        "predicted_sales AS base_forecast",
        "final_prediction AS hybrid_forecast",
        "used_fallback",
    )


def sample_series(
    features: DataFrame, labels: DataFrame, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Take a stratified sample of about ``fraction`` of the series, with at least one per archetype.

    Sampling uses a hash of the series key and the seed, so it needs no ranking within an
    archetype and does not depend on row order.
    """
    normalized_hash = F.xxhash64(F.lit(seed), *SERIES_KEY) / 2.0**64 + 0.5
    series = attach_archetype(
        features.select(SERIES_KEY).distinct(), labels
    ).withColumn("lot", normalized_hash)
    archetype_stats = series.groupBy("llm_archetype").agg(
        F.count("*").alias("archetype_series"), F.min("lot").alias("lowest_lot")
    )
    candidates = series.join(F.broadcast(archetype_stats), "llm_archetype")
    sampled = candidates.filter(
        (F.col("lot") < fraction) | (F.col("lot") == F.col("lowest_lot"))
    )
    return sampled.select(*SERIES_KEY, "llm_archetype", "archetype_series")


def compute_scaled_errors(
    features: DataFrame,
    forecaster: Forecaster,
    num_rows: int = HOLDOUT_ROWS,
    recent: DataFrame | None = None,
) -> DataFrame:
    """Compute MASE per series: holdout MAE divided by the weekly seasonal naive MAE before the holdout.

    Pre-holdout totals are the series totals minus the holdout totals, so only the last rows are shuffled.
    Pass ``recent`` if it is a cheaper source for the last rows of each series.
    """
    naive_error = F.sum(F.abs(F.col("sales").cast("bigint") - F.col("lag_7")))
    totals = features.groupBy(SERIES_KEY).agg(
        F.count("*").alias("all_rows"), naive_error.alias("all_change")
    )
    holdout = (
        forecaster.predict(
            series_tail(features if recent is None else recent, num_rows)
        )
        .groupBy(SERIES_KEY)
        .agg(
            F.count("*").alias("holdout_rows"),
            naive_error.alias("holdout_change"),
            F.avg(absolute_error("predicted_sales")).alias("holdout_mae"),
        )
    )
    errors = holdout.join(totals.hint("merge"), SERIES_KEY).selectExpr(
        *SERIES_KEY,
        "int(all_rows - holdout_rows) AS history_rows",
        "holdout_mae",
        "try_divide(all_change - holdout_change, all_rows - holdout_rows) AS naive_mae",
    )
    return errors.withColumn("scaled_error", F.try_divide("holdout_mae", "naive_mae"))


def build_forecast_report(
    features: DataFrame,
    forecaster: Forecaster,
    num_rows: int = REPORT_ROWS,
    holdout_rows: int = HOLDOUT_ROWS,
    recent: DataFrame | None = None,
) -> DataFrame:
    """Build the dashboard report: recent actuals, holdout forecasts and summary metrics per series.

    Pass ``recent`` if it is a cheaper source for the last rows of each series.
    """
    if holdout_rows > num_rows:
        raise ValueError("The holdout must fit within the rows of the report")
    totals = features.groupBy(SERIES_KEY).agg(
        F.count("*").alias("all_rows"), F.sum("sales").alias("all_units")
    )
    is_holdout = F.col("rows_from_end") <= holdout_rows
    window = Window.partitionBy(SERIES_KEY)
    history_units = F.col("all_units") - F.sum(F.when(is_holdout, F.col("sales"))).over(
        window
    )
    history_rows = F.col("all_rows") - F.count(F.when(is_holdout, 1)).over(window)
    report_cols = {
        "is_holdout": is_holdout,
        "split_date": F.min(F.when(is_holdout, F.col("date"))).over(window),
        "max_sales": F.max("sales").over(window),
        "history_avg": F.rint(F.try_divide(history_units * 100, history_rows)) / 100,
        "validation_mae": F.bround(F.lit(forecaster.mae).cast("double"), 4),
    }
    tail = series_tail(features if recent is None else recent, num_rows)
    report = tail.join(totals.hint("merge"), SERIES_KEY).withColumns(report_cols)
    return forecaster.predict(report, where=F.col("is_holdout")).select(
        *SERIES_DATE_KEY,
        "sales",
        "is_holdout",
        "predicted_sales",
        "split_date",
        "max_sales",
        "history_avg",
        "llm_archetype",
        "validation_mae",
    )
