"""Validation of daily store reports and price files. The checks also support streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import PRICE_KEY, SERIES_KEY, SERIES_DAY_KEY
from tillcast.operators.keyed import get_latest_records

REPORT_ORDER = ["reported_at", "report_id"]
LINE_ORDER = ["received_at", "line_id"]

_ID_FIELD = r'("[^"]++"|[^",]++)'
_WEEK = r"[0-9]{1,9}"
_PRICE = r"[0-9]{1,9}(?:\.[0-9]++)?"
_PRICE_LINE = rf'\A{_ID_FIELD},{_ID_FIELD},("{_WEEK}"|{_WEEK}),("{_PRICE}"|{_PRICE})\z'
_HEADER_LINE = r'\A("?)store_id\1,("?)item_id\2,("?)wm_yr_wk\3,("?)sell_price\4\z'
_PRICE_FIELDS = {
    "store_id": "string",
    "item_id": "string",
    "wm_yr_wk": "int",
    "sell_price": "double",
}


def validate_reports(feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add calendar columns (``d``, ``date``, ``wm_yr_wk``) and a ``rejection`` reason, null for valid reports.

    The raw day value sent by the store is preserved in ``day_name``.
    """
    days = F.broadcast(calendar.select("day_name", "d", "date", "wm_yr_wk"))
    rejection = (
        F.when(F.col("item_id").isNull() | F.col("store_id").isNull(), "missing_key")
        .when(F.col("d").isNull(), "unknown_day")
        .when(F.col("sales").isNull() | (F.col("sales") < 0), "bad_sales")
    )
    reports = feed.withColumnRenamed("d", "day_name").join(days, "day_name", "left")
    return reports.withColumn("rejection", rejection)


def get_accepted_reports(feed: DataFrame, calendar: DataFrame) -> DataFrame:
    accepted = validate_reports(feed, calendar).filter(F.col("rejection").isNull())
    return accepted.select(*SERIES_DAY_KEY, "date", "wm_yr_wk", "sales", *REPORT_ORDER)


def rejected_reports(feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return rejected reports with their raw values and a ``reason``. Duplicates are not removed."""
    rejected = validate_reports(feed, calendar).filter(F.col("rejection").isNotNull())
    return rejected.selectExpr(
        "report_id",
        "reported_at",
        *SERIES_KEY,
        "day_name AS d",
        "sales",
        "rejection AS reason",
    )


def current_reports(feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the latest accepted report per series and day, so corrections supersede earlier reports."""
    return get_latest_records(
        get_accepted_reports(feed, calendar), ["d", *SERIES_KEY], REPORT_ORDER
    )


def classify_reports(feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each report's status (its rejection reason, 'current' or 'superseded') and delay in days.

    The latest reports are joined back on the unique report id, which avoids skew from a hot series or day.
    """
    delay = F.when(
        F.col("rejection").isNull(),
        F.datediff(F.col("reported_at").cast("date"), "date"),
    )
    reports = validate_reports(feed, calendar).select(
        "report_id", "rejection", delay.alias("delay_days")
    )
    latest = current_reports(feed, calendar).select(
        "report_id", F.lit("current").alias("standing")
    )
    status = F.coalesce("rejection", "standing", F.lit("superseded"))
    joined = reports.dropDuplicates(["report_id"]).join(latest, "report_id", "left")
    return joined.select("report_id", status.alias("status"), "delay_days")


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Add each raw line's ``status`` ('ok', 'header' or 'malformed') and, if ok, its typed fields.

    Uses a regex because Spark's CSV reader would accept signs, NaN and stray quotes.
    """
    line = F.col("line")
    status = F.when(line.rlike(_PRICE_LINE), "ok").when(
        line.rlike(_HEADER_LINE), "header"
    )
    fields = {
        name: F.when(
            F.col("status") == "ok",
            F.btrim(F.regexp_extract(line, _PRICE_LINE, group), F.lit('"')).cast(dtype),
        )
        for group, (name, dtype) in enumerate(_PRICE_FIELDS.items(), start=1)
    }
    return lines.withColumn("status", status.otherwise("malformed")).withColumns(fields)


def get_valid_price_lines(lines: DataFrame) -> DataFrame:
    return (
        parse_price_lines(lines)
        .filter("status = 'ok'")
        .select(*_PRICE_FIELDS, *LINE_ORDER)
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    return parse_price_lines(lines).filter("status = 'malformed'").select(lines.columns)


def get_latest_prices(lines: DataFrame) -> DataFrame:
    """Return the most recently received valid price line per store, item and week."""
    return get_latest_records(get_valid_price_lines(lines), PRICE_KEY, LINE_ORDER)
