"""Definitions and locations of the stored tables maintained by the recurring jobs."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillcast.columns import PRICE_KEY, SERIES_DATE_KEY, SERIES_DAY_KEY
from tillcast.sources.feature_store import FeatureStore
from tillcast.sources.tables import PERIOD_DAYS, PERIOD_WEEKS, StoredTable

# Partition period length for each time column.
PERIOD_LENGTHS = {"d": PERIOD_DAYS, "date": PERIOD_DAYS, "wm_yr_wk": PERIOD_WEEKS}


class Warehouse:
    """A directory containing sales, prices, features, labels, models, forecasts and quarantined input."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.model_folder = f"{folder}/models"
        self.sales = self.table("sales", SERIES_DAY_KEY, "d")
        self.prices = self.table("prices", PRICE_KEY, "wm_yr_wk")
        self.price_changes = self.table("price_changes", ["line_id"])
        self.features = FeatureStore(spark, f"{folder}/features")
        self.labels = self.table("labels", ["item_id"])
        self.category_codes = self.table("category_codes")
        self.scores = self.table("scores", SERIES_DATE_KEY, "date")
        self.test_forecasts = self.table("test_forecasts")
        self.listing_forecasts = self.table("listing_forecasts")
        self.assortment_forecast = self.table("assortment_forecast")
        self.responses = self.table("responses", ["request_id"], "request_id")
        self.rejected_reports = self.table("quarantine/reports", ["report_id"])
        self.malformed_lines = self.table("quarantine/price_lines", ["line_id"])

    def table(
        self, name: str, key: Sequence[str] = (), sort_column: str | None = None
    ) -> StoredTable:
        """Return a table clustered by ``sort_column`` and, if that is a time column, partitioned by period."""
        cluster_by = [sort_column] if sort_column else []
        return StoredTable(
            self.spark,
            f"{self.folder}/{name}",
            key,
            cluster_by,
            PERIOD_LENGTHS.get(sort_column),
        )
