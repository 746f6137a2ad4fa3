"""Forecast request validation and feature lookup.

Requests are skewed towards popular items, so they are deduplicated to distinct *lookup keys* (series,
date and history length) before any lookup, and the results are joined back with a salted join. A filter
on the requested items is pushed down to the single feature scan, so small batches skip most of a sorted table.

``features`` may be the feature table or the packed series it is built from. The latter is much
faster, because only the days required by the lookups are unpacked.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import SERIES_KEY, SERIES_DATE_KEY
from tillcast.functions.dates import parse_strict_date
from tillcast.operators import keyed
from tillcast.operators.calendar import join_events
from tillcast.operators.features import build_feature_rows
from tillcast.operators.keyed import (
    build_pushdown_filter,
    filter_by_keys,
    salted_left_join,
    repartition_by_row_count,
)
from tillcast.session import stage

CONTEXT_DAYS = 7
REQUEST_LOOKUP_KEY = [*SERIES_DATE_KEY, "context_rows"]


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add the parsed ``date`` and a ``fault`` code, which is null for valid requests."""
    parsed = requests.dropDuplicates(["request_id"]).select(
        "request_id",
        *SERIES_KEY,
        "target_date",
        parse_strict_date(F.col("target_date")).alias("date"),
        F.coalesce("context_days", F.lit(CONTEXT_DAYS)).alias("context_days"),
    )
    is_invalid = F.expr(
        "item_id IS NULL OR store_id IS NULL OR target_date IS NULL OR context_days < 0"
    )
    error_code = F.when(is_invalid, "invalid_request").when(
        F.col("date").isNull(), "invalid_date"
    )
    return parsed.withColumn("fault", error_code)


def _request_status(is_found: Column) -> Column:
    return F.coalesce("fault", F.when(is_found, "ok").otherwise("not_found")).alias(
        "status"
    )


def filter_by_series(features: DataFrame, series: DataFrame) -> DataFrame:
    """Filter ``features`` to the given series, pushing the item filter down to the scan."""
    return filter_by_keys(
        features.filter(build_pushdown_filter(series, "item_id")),
        series.select(SERIES_KEY).distinct(),
    )


def _with_capped_context_rows(parsed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``context_rows``, capped at the calendar length (the longest possible history) to bound lookups per series."""
    return parsed.withColumn(
        "context_rows",
        F.least("context_days", calendar.agg(F.count("*").cast("int")).scalar()),
    )


def _collect_targets(parsed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Collect ``targets`` per requested series: each target day and its requested history lengths (``asked``)."""
    valid = _with_capped_context_rows(parsed, calendar).filter(F.col("fault").isNull())
    by_day = valid.join(F.broadcast(calendar.select("date", "d")), "date").groupBy(
        *SERIES_KEY, "d"
    )
    requested_lengths = by_day.agg(F.collect_set("context_rows").alias("asked"))
    return requested_lengths.groupBy(SERIES_KEY).agg(
        F.collect_list(F.struct("d", "asked")).alias("targets")
    )


def _select_required_features(
    parsed: DataFrame, features: DataFrame, calendar: DataFrame, with_history: bool
) -> DataFrame:
    """Return feature rows covering every target day and, if ``with_history`` is set, its requested history."""
    features = filter_by_series(features, parsed.filter(F.col("fault").isNull()))
    if "feature_days" not in features.columns:
        return features
    required_days = "array_intersect(feature_days, targets.d)"
    if with_history:
        position = "int(array_position(feature_days, t.d))"
        indexed_targets = f"transform(targets, t -> ({position} AS place, array_max(t.asked) AS rows))"
        day_slice = "slice(feature_days, greatest(t.place - t.rows, 1), least(t.place - 1, t.rows) + 1)"
        required_days = (
            f"array_distinct(flatten(transform({indexed_targets}, t -> {day_slice})))"
        )
    with_targets = features.join(
        _collect_targets(parsed, calendar).hint("merge"), SERIES_KEY
    )
    return build_feature_rows(
        with_targets.withColumn("feature_days", F.expr(required_days)).drop("targets"),
        calendar,
    )


def validate_requests(
    parsed: DataFrame, features: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each request's ``status``: its ``fault`` code, 'not_found' if the exact date has no feature row, or 'ok'."""
    targets = _select_required_features(parsed, features, calendar, with_history=False)
    feature_keys = targets.select(*SERIES_DATE_KEY, F.lit(True).alias("found"))
    joined = salted_left_join(parsed, feature_keys, SERIES_DATE_KEY, "request_id")
    return joined.select("request_id", "context_days", _request_status(F.col("found")))


def lookup_request_features(
    parsed: DataFrame, features: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the target feature row, with ``event_name`` and ``history``, for each matched lookup.

    The history lists (date, sales, event_name) for up to ``context_days`` rows before the target, oldest
    first. Requested lengths that yield the same history share one row and are listed in ``asked``. Histories
    are sliced from one array per series, bounded by the calendar length. The targets are then repartitioned
    so that a hot series is not scored in a single task.
    """
    feature_rows = join_events(
        _select_required_features(parsed, features, calendar, with_history=True),
        calendar,
    )
    days = F.sort_array(
        F.collect_list(F.struct("d", *feature_rows.drop("d", *SERIES_KEY).columns))
    )
    series = (
        feature_rows.groupBy(SERIES_KEY)
        .agg(days.alias("days"))
        .join(_collect_targets(parsed, calendar).hint("merge"), SERIES_KEY)
    )
    max_length = "least(earlier, array_max(asked))"
    start = f"earlier - {max_length} + 1"
    to_history_entry = (
        "day -> (day.date AS date, day.sales AS sales, day.event_name AS event_name)"
    )
    targets = (
        series.selectExpr(
            *SERIES_KEY,
            "days",
            "days.d AS numbers",
            f"transform(days, {to_history_entry}) AS lines",
            "targets",
        )
        .selectExpr("*", "inline_outer(targets)")
        .selectExpr("*", "int(array_position(numbers, d)) - 1 AS earlier")
        .filter("earlier >= 0")
        .selectExpr(
            *SERIES_KEY,
            "days[earlier] AS target",
            "asked",
            f"slice(lines, {start}, {max_length}) AS history",
        )
    )
    lengths = "array_distinct(transform(asked, wish -> least(wish, size(history)))) AS lengths"
    return (
        targets.repartition(*SERIES_KEY, "target.d")
        .selectExpr("*", lengths)
        .selectExpr("*", "explode_outer(lengths) AS length")
        .selectExpr(
            *SERIES_KEY,
            "target.*",
            "filter(asked, wish -> least(wish, size(history)) = length) AS asked",
            "slice(history, size(history) - length + 1, length) AS history",
        )
    )


def join_request_results(
    parsed: DataFrame, results: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Join each request to its :func:`lookup_request_features` row in ``results`` and add its ``status``."""
    results_by_key = results.withColumns(
        {"context_rows": F.explode_outer("asked"), "found": F.lit(True)}
    ).drop("asked")
    joined = salted_left_join(
        _with_capped_context_rows(parsed, calendar),
        results_by_key,
        REQUEST_LOOKUP_KEY,
        "request_id",
    )
    return joined.select("*", _request_status(F.col("found"))).drop(
        "fault", "found", "context_rows"
    )


def request_context(
    parsed: DataFrame, features: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one row per valid request and history entry."""
    histories = lookup_request_features(parsed, features, calendar).select(
        *SERIES_DATE_KEY, "asked", "history"
    )
    joined = join_request_results(parsed, histories, calendar)
    history_rows = joined.selectExpr(
        "request_id", "posexplode(history) AS (place, day)"
    )
    return history_rows.selectExpr("request_id", "place + 1 AS line_no", "day.*")


def build_forecast_responses(
    parsed: DataFrame, adjusted: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build a response for each request. Numeric columns are null unless the status is 'ok'."""
    final_prediction = F.col("final_prediction")
    response_columns = {
        "actual_sales": F.col("sales"),
        "baseline": F.bround("predicted_sales", 2),
        "final_prediction": final_prediction,
        "adjustment_made": F.bround(
            F.abs(final_prediction - F.col("predicted_sales")), 2
        ),
        "error": F.abs(final_prediction - F.col("sales")),
    }
    results = adjusted.withColumns(response_columns).select(
        *SERIES_DATE_KEY, "asked", *response_columns
    )
    return join_request_results(parsed, results, calendar).select(
        "request_id", *SERIES_KEY, "target_date", "status", *response_columns
    )


def _numbered_history(df: DataFrame) -> DataFrame:
    row_no = F.row_number().over(Window.partitionBy(SERIES_KEY).orderBy("date"))
    return df.select(*SERIES_DATE_KEY, row_no.alias("row_no"), "sales", "sell_price")


def get_requested_histories(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Return the history of each requested series, up to its latest requested date.

    Rows are shuffled once, into partitions of bounded size that are used for both filtering and numbering.
    """
    cutoffs = stage(
        requests.groupBy(SERIES_KEY)
        .agg(F.max(parse_strict_date(F.col("target_date"))).alias("until"))
        .dropna()
    )
    if cutoffs.count() <= keyed.BROADCAST_ROWS:
        features = filter_by_keys(features, cutoffs.select(SERIES_KEY))
    joined = repartition_by_row_count(features, SERIES_KEY, features.count()).join(
        cutoffs.hint("merge"), SERIES_KEY
    )
    return _numbered_history(joined.filter("date <= until"))


def get_series_history(
    features: DataFrame, item_id: str, store_id: str, until: date | None = None
) -> DataFrame:
    """Return the history of one series. The stored feature table is sorted by item, so the scan skips most of it."""
    history = features.filter(
        (F.col("item_id") == item_id) & (F.col("store_id") == store_id)
    )
    return _numbered_history(
        history if until is None else history.filter(F.col("date") <= until)
    )


def find_hot_series(requests: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find series that receive at least ``min_share`` of all requests. Duplicates count, since each adds load.

    Partial aggregation before the shuffle makes exact counts as cheap as an approximate sketch.
    """
    keyed_requests = requests.dropna(subset=SERIES_KEY)
    counts = keyed_requests.groupBy(SERIES_KEY).agg(F.count("*").alias("requests"))
    counts = counts.withColumn(
        "total_requests", keyed_requests.agg(F.count("*")).scalar()
    )
    return counts.filter(F.col("requests") / F.col("total_requests") >= min_share)


def get_most_requested_series(
    requests: DataFrame, export: DataFrame
) -> tuple[str | None, str | None]:
    """Return the item and store of the exported series with the most distinct requests, breaking ties by key."""
    counts = requests.groupBy(SERIES_KEY).agg(
        F.count_distinct("request_id").alias("requests")
    )
    ranked = (
        export.select(SERIES_KEY)
        .join(counts, SERIES_KEY, "left")
        .orderBy(F.desc_nulls_last("requests"), *SERIES_KEY)
    )
    return tuple(ranked.select(SERIES_KEY).first() or (None, None))
