"""Recursive multi-step forecasting, where each day's forecast feeds the features of later days.

Series are independent, so instead of running one Spark job per day, each task forecasts a batch of
series over the full horizon. This avoids shuffles and keeps the query plan from growing.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import CYCLICAL_FEATURES, SERIES_KEY
from tillcast.models.forecaster import Forecaster
from tillcast.models.trees import TreeEnsemble
from tillcast.operators.calendar import (
    add_calendar_features,
    add_cyclical_features,
    join_calendar,
)
from tillcast.operators.features import HORIZON_DAYS, LAGS, LOOKBACK_DAYS, ROLLING_DAYS


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return np.asarray(lists.flatten(), float).reshape(len(lists), -1)


def _forecast_batch(
    model: TreeEnsemble, batch: pa.RecordBatch, days: list[dict]
) -> np.ndarray:
    """Return a matrix of daily forecasts with one row per series in the batch."""
    num_series = batch.num_rows
    static_features = model.encode(batch)
    units = np.hstack(
        [_to_matrix(batch["recent_units"]), np.empty((num_series, len(days)))]
    )
    price = np.asarray(batch["sell_price"])
    mean_price = np.asarray(batch["mean_price"])
    for step, (day, listed_price) in enumerate(
        zip(days, _to_matrix(batch["listed_prices"]).T, strict=True)
    ):
        day_index = LOOKBACK_DAYS + step
        price = np.where(np.isnan(listed_price), price, listed_price)
        columns = static_features | {
            name: np.full(num_series, value) for name, value in day.items()
        }
        columns |= {"sell_price": price, "price_rel_mean": price / mean_price}
        columns |= {f"lag_{lag}": units[:, day_index - lag] for lag in LAGS}
        columns |= {
            f"rmean_{window}": units[:, day_index - window : day_index].mean(axis=1)
            for window in ROLLING_DAYS
        }
        units[:, day_index] = model.predict(columns, num_series)
    return units[:, LOOKBACK_DAYS:]


def recursive_paths(
    series: DataFrame,
    calendar: DataFrame,
    forecaster: Forecaster,
    origin: int,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return the forecast ``path`` after day ``origin`` for each packed series with a feature row on that day.

    Prices are forward-filled for weeks with no listed price. The job fails if a series extends past the
    origin, because its mean price would leak future data; truncate it with ``export_as_of``.
    """
    model = forecaster.model
    if not isinstance(model, TreeEnsemble):
        raise TypeError("A recursive forecast needs a boosted-tree model")
    calendar_days = add_cyclical_features(
        add_calendar_features(
            calendar.filter(F.col("d").between(origin, origin + horizon))
        )
    )
    calendar_days = sorted(calendar_days.collect(), key=lambda day: day["d"])
    if len(calendar_days) != horizon + 1:
        raise ValueError(
            f"The calendar must cover d_{origin} and the {horizon} days after it"
        )
    days = [
        {name: day[name] for name in (*CYCLICAL_FEATURES, "year")}
        for day in calendar_days[1:]
    ]
    origin_price, *future_prices = (
        f"prices[{day['wm_yr_wk']}]" for day in calendar_days
    )

    extends_past_origin = f"first_d + size(units) - 1 > {origin}"
    initial_state_df = series.filter(
        f"mean_price != 0 AND array_contains(feature_days, {origin})"
    ).selectExpr(
        *SERIES_KEY,
        f"IF({extends_past_origin}, raise_error('A series runs past the origin'), mean_price) AS mean_price",
        f"{origin_price} AS sell_price",
        f"array({', '.join(future_prices)}) AS listed_prices",
        f"slice(units, {origin + 2 - LOOKBACK_DAYS} - first_d, {LOOKBACK_DAYS}) AS recent_units",
    )

    def forecast_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = pa.array(list(_forecast_batch(model, batch, days)))
            yield batch.select(SERIES_KEY).append_column("path", paths)

    schema = "item_id string, store_id string, path array<double>"
    return forecaster.encoder.attach(initial_state_df).mapInArrow(
        forecast_partition, schema
    )


def recursive_forecast(
    series: DataFrame,
    calendar: DataFrame,
    forecaster: Forecaster,
    origin: int,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Explode the forecasts from :func:`recursive_paths` into one row per series and day."""
    paths_df = recursive_paths(series, calendar, forecaster, origin, horizon)
    steps_df = paths_df.selectExpr(
        *SERIES_KEY, "posexplode(path) AS (step, predicted_sales)"
    )
    dated_df = join_calendar(
        steps_df.withColumn("d", F.col("step") + origin + 1), calendar
    )
    return dated_df.selectExpr(
        *SERIES_KEY, "step + 1 AS horizon", "date", "predicted_sales"
    )
