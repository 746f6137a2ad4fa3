"""One log-linear Tweedie model per store.

Features are bucketed onto a coarse grid. Rows in the same cell share a prediction, and the Tweedie
loss needs only their count and total sales. Spark therefore aggregates the training rows by cell,
and each store's model is fitted on a few thousand cells regardless of its row count.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.models.linear import loss_sums, minimize_loss
from tillcast.models.settings import TWEEDIE_POWER
from tillcast.operators.calendar import add_cyclical_features

MIN_TRAIN_ROWS = 100
RIDGE = 1.0

GRID_TERMS = {
    "month_level": "rint(ln(rmean_28 + 0.05D) * 6) / 6",
    "week_level": "rint(ln(rmean_7 + 0.1D) * 3) / 3",
    "price_level": "rint(least(greatest(price_rel_mean, 0.5D), 1.5D) * 20) / 20 - 1",
    "weekday_sin": "wday_sin",
    "weekday_cos": "wday_cos",
}


def _fit_store(cells: pd.DataFrame, power: float) -> pd.DataFrame:
    cells = cells.sort_values(list(GRID_TERMS))
    row_counts = cells["rows"].to_numpy()
    units = cells["units"].to_numpy()
    weights = None
    if row_counts.sum() >= MIN_TRAIN_ROWS and units.any():
        design = np.column_stack([np.ones(len(cells)), cells[list(GRID_TERMS)]])
        objective = partial(loss_sums, design, units, row_counts, power=power)
        weights = minimize_loss(
            objective, units.sum() / row_counts.sum(), len(GRID_TERMS), RIDGE
        )
    totals = {
        "store_id": cells["store_id"].iloc[0],
        "train_rows": row_counts.sum(),
        "train_units": units.sum(),
    }
    return pd.DataFrame(totals | {"weights": [weights]})


def fit_store_models(train_df: DataFrame, power: float = TWEEDIE_POWER) -> DataFrame:
    """Fit a model per store. Return ``train_rows``, ``train_units`` and ``weights`` (null if data is insufficient)."""
    terms = [F.expr(term).alias(name) for name, term in GRID_TERMS.items()]
    cells = add_cyclical_features(train_df).groupBy("store_id", *terms)
    totals_df = cells.agg(F.count("*").alias("rows"), F.sum("sales").alias("units"))
    schema = (
        "store_id string, train_rows bigint, train_units bigint, weights array<double>"
    )
    return totals_df.groupBy("store_id").applyInPandas(
        lambda store_cells: _fit_store(store_cells, power), schema
    )


def predict_by_store(features: DataFrame, models_df: DataFrame) -> DataFrame:
    """Add ``predicted_sales``. Stores without a model use the global mean and are flagged with ``used_fallback``."""
    global_mean = models_df.agg(F.sum("train_units") / F.sum("train_rows")).scalar()
    terms = (
        f"weights[{i}] * ({term})" for i, term in enumerate(["1", *GRID_TERMS.values()])
    )
    joined_df = add_cyclical_features(features).join(models_df, "store_id", "left")
    return joined_df.select(
        *features.columns,
        F.coalesce("train_rows", F.lit(0)).alias("train_rows"),
        F.col("weights").isNull().alias("used_fallback"),
        F.coalesce(F.exp(F.expr(" + ".join(terms))), global_mean).alias(
            "predicted_sales"
        ),
    )
