"""Retail calendar normalization, joins and date-derived features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import (
    encode_cyclical,
    parse_day_number,
    parse_strict_date,
)


def _require_parsed(parsed: Column, column_name: str) -> Column:
    message = F.format_string(f"Malformed calendar {column_name}: %s", column_name)
    return F.coalesce(parsed, F.raise_error(message)).alias(column_name)


def normalize_calendar(raw_calendar: DataFrame) -> DataFrame:
    """Return one row per day with ``day_name``, day number ``d``, ``date``, ``wm_yr_wk`` and ``event_name``.

    A malformed day name or date fails the job that reads it. Day names are unique and may have at
    most five digits, which bounds the calendar's size and makes it safe to broadcast. The source represents
    "no event" as null, an empty string or 'None'; all three are normalized to null.
    """
    event = (
        F.col("event_name_1")
        if "event_name_1" in raw_calendar.columns
        else F.lit(None).cast("string")
    )
    return raw_calendar.select(
        F.col("d").alias("day_name"),
        _require_parsed(parse_day_number(F.col("d")), "d"),
        _require_parsed(parse_strict_date(F.col("date")), "date"),
        "wm_yr_wk",
        F.when(~event.isin("", "None"), event).alias("event_name"),
    )


def join_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left-join ``date`` and ``wm_yr_wk`` on day number; both are null for days missing from the calendar."""
    return df.join(F.broadcast(calendar.select("d", "date", "wm_yr_wk")), "d", "left")


def join_events(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left-join ``event_name`` on date; it is null for days without an event."""
    return df.join(F.broadcast(calendar.select("date", "event_name")), "date", "left")


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add ``wday`` (Monday is 1), ``month`` and ``year`` from ``date``."""
    return df.selectExpr(
        "*",
        "tinyint(weekday(date) + 1) AS wday",
        "tinyint(month(date)) AS month",
        "smallint(year(date)) AS year",
    )


def add_cyclical_features(df: DataFrame) -> DataFrame:
    """Add sine/cosine encodings of weekday and month, so Sunday is adjacent to Monday and December to January."""
    wday_sin, wday_cos = encode_cyclical("wday", 7)
    month_sin, month_cos = encode_cyclical("month", 12)
    return df.withColumns(
        {
            "wday_sin": wday_sin,
            "wday_cos": wday_cos,
            "month_sin": month_sin,
            "month_cos": month_cos,
        }
    )
