"""Readers for the raw sales, calendar and price CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources import files
from tillcast.sources.schemas import to_ddl, expected_types

# RFC 4180: quotes inside a quoted field are escaped by doubling, and whitespace is part of the value.
CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# File names used for these exports in the public M5 competition dataset.
EXPORT_ALIASES = {
    "sales_wide": ["sales_train_validation", "sales_train_evaluation"],
    "retail_calendar": ["calendar"],
}


def find_export(spark: SparkSession, folder: str, table: str) -> str:
    """Return the path of ``<table>.csv`` in ``folder``, falling back to the table's known aliases."""
    for name in (table, *EXPORT_ALIASES.get(table, ())):
        if files.exists(spark, path := f"{folder}/{name}.csv"):
            return path
    raise FileNotFoundError(f"{folder} has no {table}.csv")


def read_export(
    spark: SparkSession, path: str, table: str, multi_line: bool = False
) -> DataFrame:
    """Read a CSV file or directory using the declared column types of ``table``.

    The header determines the columns and their order; undeclared columns are read as strings. The read
    fails on a malformed value or a file with a mismatched header. ``multi_line`` allows line breaks
    inside quoted fields, but prevents Spark from splitting a large file across tasks.
    """

    def create_reader():
        return spark.read.options(**CSV_DIALECT, multiLine=multi_line)

    header = create_reader().csv(path).columns
    declared_types = expected_types(table, header)
    schema = to_ddl({name: declared_types.get(name, "string") for name in header})
    return create_reader().csv(
        path, schema=schema, mode="FAILFAST", enforceSchema=False
    )
