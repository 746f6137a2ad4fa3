"""Item and categorical feature encoding, fitted on training rows only."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.columns import MODEL_FEATURES, UNKNOWN
from tillcast.functions.numbers import smoothed_mean
from tillcast.operators.calendar import add_cyclical_features
from tillcast.operators.keyed import with_join_hint
from tillcast.operators.ordering import add_row_numbers
from tillcast.session import stage


def attach_archetype(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each item's ``llm_archetype``, defaulting to 'Unknown'."""
    labelled = df.join(labels.select("item_id", "llm_archetype"), "item_id", "left")
    return labelled.fillna({"llm_archetype": UNKNOWN})


def select_features(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Select ``features`` in order, then sales, date and split, skipping columns missing from ``df``."""
    return df.select(
        [name for name in (*features, "sales", "date", "split") if name in df.columns]
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Per-item encodings fitted on training data. The same instance is used for training and scoring.

    ``items`` has ``item_id``, ``train_rows``, ``train_units``, ``llm_archetype`` and
    ``item_target_enc``. It grows with the catalogue, so it is stored in Parquet and broadcast only
    when ``item_count`` is small.
    """

    items: DataFrame
    global_mean: float
    item_count: int

    @classmethod
    def fit(cls, train: DataFrame, labels: DataFrame | None = None) -> "FeatureEncoder":
        """Target-encode each item by its mean sales in ``train``, smoothed towards the global mean."""
        totals = train.groupBy("item_id").agg(
            F.count("*").alias("train_rows"), F.sum("sales").alias("train_units")
        )
        if labels is None:
            items = totals.withColumn("llm_archetype", F.lit(UNKNOWN))
        else:
            items = totals.join(
                labels.select("item_id", "llm_archetype"), "item_id", "full"
            )
        items = stage(
            items.fillna({"train_rows": 0, "train_units": 0, "llm_archetype": UNKNOWN})
        )
        item_count, row_count, total_units = items.selectExpr(
            "count(*)", "sum(train_rows)", "sum(train_units)"
        ).first()
        if not row_count:
            raise ValueError("There are no training rows to fit the encoder on")
        encoding = smoothed_mean(
            F.col("train_units"), F.col("train_rows"), total_units / row_count
        )
        return cls(
            items.withColumn("item_target_enc", encoding),
            total_units / row_count,
            item_count,
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``item_target_enc`` and ``llm_archetype``; unseen items get the global mean and 'Unknown'."""
        items = self.items.select("item_id", "item_target_enc", "llm_archetype")
        encoded = df.join(with_join_hint(items, self.item_count), "item_id", "left")
        return encoded.fillna(
            {"item_target_enc": self.global_mean, "llm_archetype": UNKNOWN}
        )

    def transform(self, features: DataFrame) -> DataFrame:
        """Add the model inputs not stored in the feature table: item encodings and cyclical features."""
        return add_cyclical_features(self.attach(features))

    def save(self, path: str) -> None:
        self.items.withColumn("global_mean", F.lit(self.global_mean)).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        items = spark.read.parquet(path)
        return cls(
            items.drop("global_mean"),
            *items.selectExpr("max(global_mean)", "count(*)").first()
        )


def expanding_target_encoding(features: DataFrame) -> DataFrame:
    """Compute the target encoding per item and date from strictly earlier dates, to avoid target leakage.

    Both cumulative sums run over daily aggregates, so a window holds at most one row per calendar day.
    If ``features`` is partitioned by item, the per-item aggregates and windows need no shuffle.
    """
    aggs = F.count("*").alias("rows"), F.sum("sales").alias("units")
    item_daily = features.groupBy("item_id", "date").agg(*aggs)
    global_daily = features.groupBy("date").agg(*aggs)
    window = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    prior = global_daily.select(
        "date",
        (F.sum("units").over(window) / F.sum("rows").over(window)).alias("prior"),
    )

    def item_cumulative_sum(column: str) -> Column:
        return F.coalesce(F.sum(column).over(window.partitionBy("item_id")), F.lit(0))

    past = item_daily.withColumns(
        {
            "past_rows": item_cumulative_sum("rows"),
            "past_units": item_cumulative_sum("units"),
        }
    )
    encoding = smoothed_mean(F.col("past_units"), F.col("past_rows"), F.col("prior"))
    return past.join(F.broadcast(prior), "date").select(
        "item_id", "date", "past_rows", encoding.alias("item_target_enc")
    )


def category_codes(
    df: DataFrame, features: Sequence[str], is_train: Column
) -> DataFrame:
    """Build ordinal codes per feature: 0 to k - 1 for its k sorted training values, and k for unseen values."""
    combinations = df.groupBy(*features).agg(F.count_if(is_train).alias("train_rows"))
    counts = (
        combinations.unpivot("train_rows", list(features), "feature", "category")
        .groupBy("feature", "category")
        .agg(F.sum("train_rows").alias("train_rows"))
        .withColumn("unseen", F.col("train_rows") == 0)
    )
    numbered = add_row_numbers(
        counts, ["unseen", "category"], "place", within=["feature"]
    )
    cardinalities = numbered.groupBy("feature").agg(
        F.count_if(~F.col("unseen")).alias("seen")
    )
    return numbered.join(F.broadcast(cardinalities), "feature").select(
        "feature", "category", F.least("place", "seen").alias("code"), "train_rows"
    )
