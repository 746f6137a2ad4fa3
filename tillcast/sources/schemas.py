"""Declared schemas of the input tables."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillcast.columns import ID_COLUMNS

RAW_TABLES = ("sales_wide", "retail_calendar", "sell_prices")

NODES_TYPE = (
    "array<struct<tree:int,node:int,feature:string,threshold:double,categories:array<string>,"
    "left_node:int,right_node:int,leaf_value:double>>"
)

# The sales export also has one int column per day, named d_1, d_2 and so on.
COLUMN_TYPES = {
    "sales_wide": dict.fromkeys(ID_COLUMNS, "string"),
    "retail_calendar": {
        "d": "string",
        "date": "string",
        "wm_yr_wk": "int",
        "wday": "int",
        "event_name_1": "string",
        "event_type_1": "string",
    },
    "sell_prices": {
        "store_id": "string",
        "item_id": "string",
        "wm_yr_wk": "int",
        "sell_price": "double",
    },
    "sales_feed": {
        "report_id": "bigint",
        "reported_at": "timestamp_ntz",
        "item_id": "string",
        "store_id": "string",
        "d": "string",
        "sales": "int",
    },
    "price_lines": {
        "line_id": "bigint",
        "received_at": "timestamp_ntz",
        "file_name": "string",
        "line": "string",
    },
    "new_listings": {
        "listing_id": "bigint",
        "item_id": "string",
        "dept_id": "string",
        "cat_id": "string",
        "store_id": "string",
        "launch_date": "date",
        "sell_price": "double",
    },
    "item_archetypes": {"item_id": "string", "llm_archetype": "string"},
    "label_replies": {
        "reply_id": "bigint",
        "replied_at": "timestamp_ntz",
        "item_ids": "array<string>",
        "reply": "string",
    },
    "forecast_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "item_id": "string",
        "store_id": "string",
        "target_date": "string",
        "context_days": "int",
    },
    "forecast_replies": {
        "reply_id": "bigint",
        "replied_at": "timestamp_ntz",
        "item_id": "string",
        "store_id": "string",
        "target_date": "date",
        "reply": "string",
    },
    "model_runs": {
        "run_id": "bigint",
        "trained_at": "timestamp_ntz",
        "mae": "double",
        "features": "array<string>",
        "base_score": "double",
        "nodes": NODES_TYPE,
    },
}

OPTIONAL_COLUMNS = {"retail_calendar": {"wday", "event_name_1", "event_type_1"}}


def to_ddl(types: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in types.items()
    )


def get_table_schema(table: str) -> str:
    return to_ddl(COLUMN_TYPES[table])


def day_columns(columns: Sequence[str]) -> dict[int, str]:
    """Map day numbers to the non-identifier columns of a sales export, in ascending day order."""
    columns_by_day = {}
    for name in columns:
        if name in ID_COLUMNS:
            continue
        if not re.fullmatch("d_[0-9]{1,5}", name):
            raise ValueError(
                f"Sales column {name!r} is neither an identifier nor a day such as 'd_17'"
            )
        if columns_by_day.setdefault(int(name[2:]), name) != name:
            raise ValueError(f"Sales column {name!r} repeats a day")
    if not columns_by_day:
        raise ValueError("The sales export has no day columns")
    return dict(sorted(columns_by_day.items()))


def expected_types(table: str, columns: Sequence[str]) -> dict[str, str]:
    """Return the declared types of ``columns``, skipping undeclared ones. Raises if a required column is missing."""
    types = dict(COLUMN_TYPES[table])
    missing = types.keys() - set(columns) - OPTIONAL_COLUMNS.get(table, set())
    if missing:
        raise ValueError(f"{table} lacks the columns {sorted(missing)}")
    if table == "sales_wide":
        types |= dict.fromkeys(day_columns(columns).values(), "int")
    return {name: types[name] for name in columns if name in types}


def check_schema(table: str, df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, or raise if a required column is missing or a declared column has the wrong type."""
    actual_types = dict(df.dtypes)
    for name, expected_type in expected_types(table, list(actual_types)).items():
        if actual_types[name] != expected_type:
            raise ValueError(
                f"{table}.{name} must be {expected_type}, not {actual_types[name]}"
            )
    return df
