"""Streaming metrics for LLM forecasts: unusable reply rates and forecast error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import SERIES_KEY, SERIES_DATE_KEY
from tillcast.functions.replies import classify_reply, reply_units
from tillcast.operators.feeds import REPORT_ORDER, get_accepted_reports
from tillcast.session import staged
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming.runner import (
    LiveTable,
    recompute_totals,
    start,
    upsert_newer_rows,
    union_with_stored,
)


def follow_reply_health(
    replies: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    length: str = "6 hours",
    slide: str = "1 hour",
) -> LiveTable:
    """Maintain sliding-window counts of LLM calls that failed or returned no usable number.

    Each micro-batch is deduplicated against the stored calls before it is added to the window counts.
    """
    calls_table = warehouse.table("live/reply_calls", ["date", "reply_id"], "date")
    health_table = warehouse.table(
        "live/reply_health", ["window_start"], "window_start"
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        windows = upsert_newer_rows(calls_table, batch, ["replied_at"], tag).groupBy(
            F.window("replied_at", length, slide)
        )
        batch_counts = windows.agg(
            F.count("*").alias("calls"),
            F.count_if(F.col("outcome") == "failed").alias("failed"),
            F.count_if(F.col("outcome").isin("no_number", "overflow")).alias(
                "unusable"
            ),
        ).selectExpr("window.start AS window_start", "calls", "failed", "unusable")
        sum_exprs = [
            F.sum(name).alias(name) for name in ("calls", "failed", "unusable")
        ]
        totals = (
            union_with_stored(batch_counts, health_table, tag)
            .groupBy("window_start")
            .agg(*sum_exprs)
        )
        health_table.upsert(
            totals.withColumn("fallback_share", F.expr("(failed + unusable) / calls")),
            tag,
        )

    derived_cols = {
        "date": F.col("replied_at").cast("date"),
        "outcome": classify_reply(F.col("reply")),
    }
    return start(
        replies.withColumns(derived_cols).select(
            "reply_id", "replied_at", *derived_cols
        ),
        health_table,
        process_batch,
        interval,
    )


def follow_forecast_errors(
    replies: DataFrame,
    feed: DataFrame,
    calendar: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> LiveTable:
    """Maintain LLM forecast error metrics per store and day as replies and actuals arrive.

    A stream-stream join would retain and match every version of both sides. Instead, their union is
    upserted into a table that holds only the latest reply and report for each series and day.
    """
    pairs_table = warehouse.table("live/forecast_pairs", SERIES_DATE_KEY, "date")
    errors_table = warehouse.table("live/forecast_errors", ["store_id", "date"], "date")
    reply = F.struct(
        "replied_at", "reply_id", reply_units(F.col("reply")).alias("units")
    )
    forecasts = replies.select(
        *SERIES_KEY, F.col("target_date").alias("date"), reply.alias("reply")
    )
    report = F.struct(*REPORT_ORDER, "sales")
    actuals = get_accepted_reports(feed, calendar).select(
        *SERIES_DATE_KEY, report.alias("report")
    )

    def get_latest_pairs(df: DataFrame) -> DataFrame:
        return df.groupBy("date", *SERIES_KEY).agg(
            F.max("reply").alias("reply"), F.max("report").alias("report")
        )

    def aggregate_errors(pairs: DataFrame, _: Column) -> DataFrame:
        errors = pairs.dropna().withColumn("miss", F.expr("reply.units - report.sales"))
        return errors.groupBy(errors_table.key).agg(
            F.count("*").alias("pairs"),
            F.count("miss").alias("scored"),
            F.avg(F.abs("miss")).alias("mae"),
            F.avg("miss").alias("bias"),
        )

    def process_batch(batch: DataFrame, tag: str) -> None:
        with staged(get_latest_pairs(batch)) as incoming:
            changes = pairs_table.upsert(
                get_latest_pairs(union_with_stored(incoming, pairs_table, tag)), tag
            )
        recompute_totals(changes, pairs_table, errors_table, aggregate_errors, tag)

    return start(
        forecasts.unionByName(actuals, allowMissingColumns=True),
        errors_table,
        process_batch,
        interval,
    )
