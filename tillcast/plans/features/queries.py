"""Queries that build features and describe the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import HISTORY_FEATURES, SERIES_KEY, SERIES_DATE_KEY
from tillcast.operators import encoding, features, quality, splits
from tillcast.operators.calendar import join_events
from tillcast.operators.ordering import add_row_numbers
from tillcast.operators.requests import get_requested_histories
from tillcast.plans.workspace import Workspace
from tillcast.session import new_scratch_path

_DRIFT_FEATURES = ["sell_price", *HISTORY_FEATURES, "price_rel_mean"]


def dropped_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days dropped from the feature table by series and reason."""
    return quality.audit_dropped_rows(Workspace(spark, data_dir).priced_series)


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct items and stores that have feature rows, with sort positions for a UI selector."""
    series = (
        Workspace(spark, data_dir)
        .recent(1)
        .selectExpr("item_id AS item", "store_id AS store")
    )
    entities = series.unpivot([], ["item", "store"], "kind", "entity").distinct()
    numbered = add_row_numbers(entities, ["entity"], "place", within=["kind"])
    return numbered.selectExpr("kind", "entity", "place + 1 AS sort_no")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the date ranges and sizes of the train, validation and test splits."""
    data = Workspace(spark, data_dir)
    return splits.summarize_splits(data.features, data.cutoffs)


def fit_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoder on the train split, save it for scoring and return each item's smoothed mean sales."""
    data = Workspace(spark, data_dir)
    encoder = encoding.FeatureEncoder.fit(data.train)
    encoder.save(data.output("encoder"))
    items = data.recent(1).select("item_id").distinct()
    return (
        items.join(
            encoder.items.select("item_id", "train_rows", "item_target_enc"),
            "item_id",
            "left",
        )
        .fillna({"train_rows": 0, "item_target_enc": encoder.global_mean})
        .withColumn("global_mean", F.lit(encoder.global_mean))
    )


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's 15 features for every series and day, with sales, date and split."""
    return encoding.select_features(Workspace(spark, data_dir).encoded)


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save category codes for the train split's items, stores and archetypes, with one code for unseen values."""
    data = Workspace(spark, data_dir)
    feature_rows = features.build_feature_rows(
        encoding.attach_archetype(data.series, data.labels), data.calendar
    )
    codes = encoding.category_codes(
        feature_rows, [*SERIES_KEY, "llm_archetype"], data.cutoffs.is_train
    )
    return data.warehouse.category_codes.replace(codes)


def buffered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lags and rolling means that are available 28 days ahead."""
    data = Workspace(spark, data_dir)
    feature_rows = features.build_horizon_safe_features(
        data.priced_series, data.calendar
    )
    return feature_rows.select(
        *SERIES_DATE_KEY, "sales", "sell_price", *features.HORIZON_SAFE_FEATURES
    )


def calendar_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature row's sales with that day's calendar event, if any."""
    data = Workspace(spark, data_dir)
    with_events = join_events(data.features_in_one_pass(), data.calendar)
    return with_events.selectExpr(
        *SERIES_DATE_KEY, "sales", "event_name", "event_name IS NOT NULL AS has_event"
    )


def as_of_relative_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative price from past prices only, alongside the version based on the full-series mean."""
    data = Workspace(spark, data_dir)
    return features.expanding_relative_price(data.priced_series, data.calendar)


def as_of_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target encoding for each item and date, using earlier dates only."""
    return encoding.expanding_target_encoding(
        Workspace(spark, data_dir).packed.rows_by_item()
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each price and sales feature between the train and test splits."""
    data = Workspace(spark, data_dir)
    train_and_test = data.features.filter(~data.cutoffs.is_validation)
    return quality.compute_feature_drift(
        train_and_test, _DRIFT_FEATURES, data.cutoffs.is_test
    )
