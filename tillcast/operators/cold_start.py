"""Cold-start forecasts for newly listed items, which have an archetype but no sales history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import SERIES_KEY, SERIES_DATE_KEY
from tillcast.functions.numbers import absolute_error, smoothed_mean
from tillcast.operators.calendar import add_calendar_features
from tillcast.operators.encoding import FeatureEncoder, attach_archetype

LAUNCH_DAYS = 28


def add_archetype_baselines(
    listings: DataFrame, encoder: FeatureEncoder, labels: DataFrame | None = None
) -> DataFrame:
    """Add ``llm_archetype``, its ``train_rows`` and its ``baseline`` (smoothed mean daily sales in training).

    Archetypes come from ``labels`` if given, otherwise from the labels the encoder was fitted with.
    """
    labelled = (
        encoder.attach(listings)
        if labels is None
        else attach_archetype(listings, labels)
    )
    archetype_totals = encoder.items.groupBy("llm_archetype").agg(
        F.sum("train_rows").alias("train_rows"),
        F.sum("train_units").alias("train_units"),
    )
    with_totals = labelled.join(F.broadcast(archetype_totals), "llm_archetype", "left")
    baseline = smoothed_mean(
        F.col("train_units"), F.col("train_rows"), encoder.global_mean
    )
    return with_totals.fillna(0, ["train_rows", "train_units"]).select(
        *listings.columns, "llm_archetype", "train_rows", baseline.alias("baseline")
    )


def evaluate_baselines(
    listings: DataFrame,
    sales_reports: DataFrame,
    encoder: FeatureEncoder,
    num_days: int = LAUNCH_DAYS,
) -> DataFrame:
    """Compare the MAE of each archetype's baseline and the global mean over the first ``num_days`` from launch."""
    launches = add_archetype_baselines(
        listings.groupBy(SERIES_KEY).agg(F.min("launch_date").alias("launch")), encoder
    )
    actuals = sales_reports.join(launches, SERIES_KEY).filter(
        F.datediff("date", "launch").between(0, num_days - 1)
    )
    return actuals.groupBy("llm_archetype").agg(
        F.count_distinct(*SERIES_KEY).alias("series_count"),
        F.count("*").alias("row_count"),
        F.avg(absolute_error("baseline")).alias("archetype_mae"),
        F.avg(F.abs(F.col("sales") - encoder.global_mean)).alias("global_mae"),
    )


def aggregate_department_prices(features: DataFrame) -> DataFrame:
    """Return the log sum and count of positive prices per department, for computing geometric means."""
    valid_prices = features.filter(F.col("sell_price") > 0)
    return valid_prices.groupBy("dept_id").agg(
        F.sum(F.log("sell_price")).alias("logs"), F.count("*").alias("rows")
    )


def explode_launch_days(
    listings: DataFrame, price_totals: DataFrame, num_days: int = LAUNCH_DAYS
) -> DataFrame:
    """Explode each listing into ``num_days`` daily rows starting at launch, with calendar features.

    Impute missing prices with the department geometric mean (:func:`aggregate_department_prices`), else the chain's.
    """
    chain_price = price_totals.agg(F.exp(F.sum("logs") / F.sum("rows"))).scalar()
    price = F.coalesce("sell_price", F.exp(F.col("logs") / F.col("rows")), chain_price)
    imputed = (
        listings.join(price_totals, "dept_id", "left")
        .withColumn("sell_price", price)
        .select(listings.columns)
    )
    dates = F.explode(
        F.sequence("launch_date", F.date_add("launch_date", num_days - 1))
    )
    return add_calendar_features(imputed.withColumn("date", dates))


def attach_actuals(forecasts: DataFrame, sales_reports: DataFrame) -> DataFrame:
    """Left-join ``actual_sales`` from the current sales reports; it is null for unreported days."""
    return forecasts.join(
        sales_reports.selectExpr(*SERIES_DATE_KEY, "sales AS actual_sales"),
        SERIES_DATE_KEY,
        "left",
    )
