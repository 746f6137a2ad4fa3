"""LLM-based adjustment of the statistical forecast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import round_to_units
from tillcast.functions.prompts import build_forecast_prompt, history_text
from tillcast.functions.replies import reply_units


def forecast_prompts(scored: DataFrame, with_rolling_means: bool = True) -> DataFrame:
    """Add ``history_text`` and ``prompt`` to scored rows. Requires ``history`` and ``event_name`` columns."""
    with_history_text = scored.withColumn(
        "history_text", history_text(F.col("history"))
    )
    return with_history_text.withColumn(
        "prompt", build_forecast_prompt(with_rolling_means)
    )


def add_final_prediction(replies: DataFrame) -> DataFrame:
    """Parse ``final_prediction`` from the LLM reply, or use the rounded base forecast and set ``used_fallback``."""
    parsed_units = reply_units(F.col("reply"))
    final_prediction = F.coalesce(
        parsed_units, round_to_units(F.col("predicted_sales"))
    )
    return replies.withColumns(
        {"final_prediction": final_prediction, "used_fallback": parsed_units.isNull()}
    )
