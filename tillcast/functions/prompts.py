"""Column expressions that build LLM prompts."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.columns import ARCHETYPES
from tillcast.functions.numbers import format_decimal

NO_HISTORY = "No earlier sales are on record."
NO_EVENT = "There is no event on the forecast day."


class ItemDescription(NamedTuple):
    """Item format for a labelling prompt: a legend describing the fields and a formatter for each item's line."""

    legend: str
    line: Callable[[], Column]


def _format_profile_line() -> Column:
    return F.format_string(
        "- item %s | mean %s | deviation %s | zero days %s%% | price %s",
        "item_id",
        format_decimal(F.col("avg_daily_sales"), 2),
        format_decimal(F.col("sales_volatility"), 2),
        format_decimal(F.col("zero_sales_pct") * 100, 1),
        format_decimal(F.col("avg_price"), 2),
    )


def _format_listing_line(rounded: bool = True) -> Column:
    price = F.col("launch_price")
    price_text = F.when(
        price.isNotNull(), format_decimal(price, 2) if rounded else price.cast("string")
    )
    fields = [
        F.coalesce(field, F.lit("not given"))
        for field in (F.col("dept_id"), F.col("cat_id"), price_text)
    ]
    return F.format_string(
        "- item %s | department %s | category %s | launch price %s", "item_id", *fields
    )


BY_PROFILE = ItemDescription(
    "Each line gives an item's id, the mean and standard deviation of its daily unit sales, "
    "its share of days without a sale and its average price.",
    _format_profile_line,
)
BY_LISTING = ItemDescription(
    "The items are new and have not sold yet. Each line gives an item's id, department, category and price.",
    _format_listing_line,
)
BY_EXACT_PRICE = BY_LISTING._replace(line=partial(_format_listing_line, rounded=False))


def build_archetype_prompt(batch_no: Column, item_lines: Column, legend: str) -> Column:
    """Build a prompt requesting one archetype for each item in ``item_lines``."""
    choices = ", ".join(f'"{archetype}"' for archetype in ARCHETYPES)
    return F.concat_ws(
        "\n",
        F.format_string(
            "Batch %d: give each retail item below the demand archetype that fits best.",
            batch_no,
        ),
        F.lit(f"The archetypes are {choices}.\n{legend}"),
        item_lines,
        F.lit(
            "Answer with one JSON object from item id, exactly as written, to label, and nothing else."
        ),
    )


def history_text(history: Column) -> Column:
    """Format an array of (date, sales, event_name) structs as one line each, e.g. '2024-03-01: 4 (Spring Fair)'."""

    def format_line(day: Column) -> Column:
        sales_text = F.concat(
            day["date"].cast("string"), F.lit(": "), day["sales"].cast("string")
        )
        return F.concat_ws(
            " ", sales_text, F.concat(F.lit("("), day["event_name"], F.lit(")"))
        )

    return F.array_join(F.transform(history, format_line), "\n")


def build_forecast_prompt(with_rolling_means: bool = True) -> Column:
    """Build a single-day sales forecast prompt from a scored feature row with ``history_text`` and ``event_name``.

    The forecast day's actual sales are excluded to avoid target leakage.
    """
    fields = {
        "Price": format_decimal(F.col("sell_price"), 2),
        "Usual daily sales of the item": format_decimal(F.col("item_target_enc"), 2),
        "Sales one week before": F.col("lag_7").cast("string"),
        "Sales four weeks before": F.col("lag_28").cast("string"),
    }
    if with_rolling_means:
        fields["Daily mean of the last week"] = format_decimal(F.col("rmean_7"), 2)
        fields["Daily mean of the last four weeks"] = format_decimal(
            F.col("rmean_28"), 2
        )
    fields["Baseline of the statistical model"] = format_decimal(
        F.col("predicted_sales"), 2
    )

    history = F.concat(
        F.lit("Recent daily sales, oldest first:\n"),
        F.nullif(F.col("history_text"), F.lit("")),
    )
    event = F.concat(
        F.lit("The forecast day has an event: "), "event_name", F.lit(" takes place.")
    )
    return F.concat_ws(
        "\n",
        F.concat(
            F.lit("Forecast how many units of one item a store sells on "),
            F.col("date").cast("string"),
        ),
        F.coalesce(history, F.lit(NO_HISTORY)),
        F.coalesce(event, F.lit(NO_EVENT)),
        *(F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()),
        F.lit(
            "Adjust the baseline as you see fit. Answer with a single integer and nothing else."
        ),
    )
