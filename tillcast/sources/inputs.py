"""Batch and streaming readers for a directory of input tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import SERIES_KEY
from tillcast.operators.calendar import normalize_calendar
from tillcast.operators.keyed import repartition_small_scan
from tillcast.sources import files
from tillcast.sources.schemas import check_schema, get_table_schema
from tillcast.sources.tables import StoredTable

# Approximate micro-batch size when processing a backlog. Also bounds how much data one hot key can send to a task.
STREAM_BATCH_BYTES = 4 << 30


class InputFolder:
    """Resolves each table to ``<name>.parquet`` (a file or directory), or else to the stored table ``<name>``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table. Raises if the table or a required column is missing, or a column has the wrong type."""
        path = f"{self.folder}/{name}.parquet"
        if files.exists(self.spark, path):
            return check_schema(name, self.spark.read.parquet(path))
        stored_table = StoredTable(self.spark, f"{self.folder}/{name}")
        if not stored_table.exists():
            raise FileNotFoundError(f"{self.folder} has no table {name}")
        return check_schema(name, stored_table.read())

    def stream(self, name: str, batch_bytes: int = STREAM_BATCH_BYTES) -> DataFrame:
        """Read ``<name>.parquet`` as a stream with its declared schema, picking up new files."""
        path = f"{self.folder}/{name}.parquet"
        if files.is_file(self.spark, path):
            # The file source requires a directory or glob, so match a single file with a glob.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(get_table_schema(name)).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(path)

    @cached_property
    def export(self) -> DataFrame:
        return self.table("sales_wide")

    @cached_property
    def calendar(self) -> DataFrame:
        return normalize_calendar(self.table("retail_calendar"))

    @cached_property
    def prices(self) -> DataFrame:
        return repartition_small_scan(self.table("sell_prices"), SERIES_KEY)

    @cached_property
    def labels(self) -> DataFrame:
        return self.table("item_archetypes")
