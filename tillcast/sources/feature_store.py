"""Feature storage that supports adding new days without rewriting historical rows."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import SERIES_KEY, SERIES_DAY_KEY
from tillcast.operators.keyed import with_join_hint
from tillcast.sources.tables import StoredTable


class FeatureStore:
    """A table of feature ``rows`` plus a lookup table with the mean price of each refreshed series.

    Each new priced day changes a series' mean price, and therefore ``price_rel_mean`` on all of its rows.
    A refresh stores one new mean per series, which is applied at read time. Means are written first and
    become visible only once the feature rows are committed. Each full build creates its own means table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.rows = StoredTable(
            spark, folder, SERIES_DAY_KEY, cluster_by=SERIES_DAY_KEY, along="d"
        )
        self.folder = self.rows.folder

    def exists(self) -> bool:
        return self.rows.exists()

    def mark(self) -> str:
        """Return the input marker recorded by the last refresh, or an empty string after a full build."""
        return self.rows.newest().tag.partition("-")[2]

    def read(self) -> DataFrame:
        return self.with_current_prices(self.rows.read())

    def with_current_prices(self, df: DataFrame) -> DataFrame:
        """Recompute ``price_rel_mean`` from the current mean prices, dropping series whose mean price is 0."""
        if self.rows.newest().kind == "snapshot":
            return df
        means = self.mean_prices()
        joined_df = df.join(
            with_join_hint(means, means.count()), SERIES_KEY, "left"
        ).filter("NOT mean_price <=> 0")
        relative_price = F.coalesce(
            F.try_divide("sell_price", "mean_price"), "price_rel_mean"
        )
        return joined_df.withColumn("price_rel_mean", relative_price).select(df.columns)

    def mean_prices(self) -> DataFrame:
        """Return ``mean_price`` for refreshed series and for series excluded because their mean price is 0."""
        return self._means(self._build()).read(before=self._pending())

    def replace(self, sorted_df: DataFrame, means: DataFrame) -> DataFrame:
        build_id = uuid.uuid4().hex[:12]
        self._means(build_id).replace(means.filter("mean_price = 0"))
        return self.rows.replace(sorted_df, build_id, in_order=True)

    def upsert(
        self, sorted_df: DataFrame, means: DataFrame, input_marker: str = ""
    ) -> DataFrame:
        build_id = self._build()
        self._means(build_id).upsert(means, self._pending())
        return self.rows.upsert(
            sorted_df, f"{build_id}-{input_marker}".rstrip("-"), in_order=True
        )

    def _build(self) -> str:
        return self.rows.newest().tag.partition("-")[0]

    def _pending(self) -> str:
        return f"after{self.rows.newest().number}"

    def _means(self, build_id: str) -> StoredTable:
        return StoredTable(
            self.rows.spark, f"{self.folder}/mean_prices/{build_id}", SERIES_KEY
        )
