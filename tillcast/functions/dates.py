"""Strict date parsing and cyclical encoding of calendar features."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_strict_date(text: Column) -> Column:
    """Parse ``text`` strictly as yyyy-MM-dd, returning null if invalid. A plain cast is more lenient."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_day_number(day_id: Column) -> Column:
    """Extract the day number from an id like ``d_17``. Return null for other formats or more than five digits."""
    return F.regexp_extract(day_id, r"\Ad_([0-9]{1,5})\z", 1).try_cast("int")


def encode_cyclical(column: str, period: int) -> tuple[Column, Column]:
    """Encode a column that cycles from 1 to ``period`` as sine and cosine, rounded to 12 decimal places.

    With so few distinct values, a precomputed lookup is faster than per-row trigonometry and rounding.
    """

    def build_lookup(trig_fn) -> Column:
        values = (
            round(trig_fn(step * 2 * math.pi / period), 12) + 0.0
            for step in range(period + 1)
        )
        return F.expr(
            f"get(array({', '.join(f'{value!r}D' for value in values)}), {column})"
        )

    return build_lookup(math.sin), build_lookup(math.cos)
