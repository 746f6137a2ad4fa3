"""Queries that describe demand."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import demand, profiles
from tillcast.plans.workspace import Workspace


def item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's mean sales, volatility, share of zero-sales days and average price."""
    data = Workspace(spark, data_dir)
    return profiles.item_profile(data.export, data.prices)


def as_of_item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item profiles from the training period only."""
    data = Workspace(spark, data_dir)
    return profiles.item_profile_as_of(
        data.export, data.prices, data.calendar, data.cutoffs.train_end
    )


def series_intermittency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' sales frequency, sales variability and gaps between sales."""
    return demand.compute_intermittency(Workspace(spark, data_dir).export)


def smoothed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily Croston forecast per series from smoothed demand sizes and intervals."""
    return demand.croston_forecast(Workspace(spark, data_dir).export)


def stockout_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely stockouts from improbably long zero-sales runs, and estimate the lost units."""
    return demand.detect_stockouts(Workspace(spark, data_dir).export)


def event_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales lift per event and department, relative to recent sales."""
    data = Workspace(spark, data_dir)
    return demand.compute_event_lift(data.features_in_one_pass(), data.calendar)


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each department's sales respond to prices below or above their usual level."""
    return demand.price_response(Workspace(spark, data_dir).features_in_one_pass())


def approx_selling_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly units and approximate distinct items sold at the store, state and chain levels."""
    data = Workspace(spark, data_dir)
    return demand.selling_items(data.export, data.calendar)
