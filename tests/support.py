"""Test helpers for computing expected results in DuckDB and comparing tables."""

import json
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillcast.language.backends import Client, LiveBackend
from tillcast.plans.sql import definitions, resolve_dependencies
from tillcast.sources.schemas import COLUMN_TYPES

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "12",
}


class ExpectedResults:
    """Run the library's SQL statements in DuckDB on a folder of input tables, caching each result."""

    def __init__(self, folder):
        self.folder = str(folder)
        self._database = duckdb.connect()
        for table in COLUMN_TYPES:
            self._database.read_parquet(f"{folder}/{table}.parquet").create_view(table)

    def table(self, name: str, where: str = "true") -> pa.Table:
        for table_name in (*resolve_dependencies(name), name):
            self._database.execute(
                f"CREATE TABLE IF NOT EXISTS {table_name} AS {definitions()[table_name]}"
            )
        return self.query(f"SELECT * FROM {name} WHERE {where}")

    def frame(self, name: str, where: str = "true") -> pd.DataFrame:
        return self.table(name, where).to_pandas()

    def query(self, statement: str) -> pa.Table:
        return pa.table(self._database.sql(statement))


def frame(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=repr)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles with a 1e-9 tolerance."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    sort_keys = [
        (name, "ascending")
        for name, _ in sorted(actual_schema, key=lambda field: field[1] == pa.float64())
    ]
    left, right = (table.sort_by(sort_keys) for table in tables)
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows, not {right.num_rows}"
    for name, dtype in actual_schema:
        if not left[name].equals(right[name]):
            columns = (
                table[name].to_pandas(integer_object_nulls=True)
                for table in (left, right)
            )
            tolerance = (
                {"rtol": 1e-9, "atol": 1e-9}
                if dtype == pa.float64()
                else {"check_exact": True}
            )
            pd.testing.assert_series_equal(*columns, obj=name, **tolerance)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class SpyBackend:
    """A test spy that records every prompt, across all Spark tasks, before delegating to ``client``."""

    def __init__(self, folder: Path, client: Client, **options):
        path = self._path = folder / "calls.jsonl"

        def recording_client(prompt: str) -> str:
            with path.open("ab", buffering=0) as log_file:
                log_file.write(f"{json.dumps(prompt)}\n".encode())
            return client(prompt)

        self.backend = LiveBackend.of(recording_client, **options)

    def prompts(self) -> list[str]:
        return [json.loads(line) for line in self._path.read_text().splitlines()]
