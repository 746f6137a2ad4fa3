"""Tests for drift and stockout alerts on synthetic histories with and without injected anomalies."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_tuples
from tillcast.columns import ID_COLUMNS
from tillcast.operators.demand import detect_stockouts
from tillcast.operators.quality import compute_feature_drift
from tillcast.session import local_table


@pytest.mark.parametrize("factor, drifts", [(1.0, False), (0.9, True), (1.04, True)])
def test_drift_flags_global_price_shift_but_not_noise(spark, factor, drifts):
    distributions = {
        "fixed": "1",
        "promoted": "IF(rand(1) < 0.15, 0.8, 1.03)",
        "wavering": "0.95 + rand(2) / 10",
    }
    price_exprs = [
        f"({expr}) * IF(id >= 18000, {factor}, 1) AS {name}"
        for name, expr in distributions.items()
    ]
    df = spark.range(20_000).selectExpr(
        "id", "int(pow(rand(3), 4) * 9) AS units", *price_exprs
    )
    drift_scores = dict(
        compute_feature_drift(df, [*distributions, "units"], F.col("id") >= 18_000)
        .drop("bins")
        .collect()
    )
    assert drift_scores.pop("units") < 0.02
    assert all(
        score > 0.25 if drifts else score < 0.02 for score in drift_scores.values()
    )


def test_detects_stockouts_and_estimates_lost_sales_at_baseline_rate(spark):
    histories = {
        "twice out": [4] * 40 + [0] * 12 + [4] * 40 + [0] * 20 + [4] * 8,
        "still out": [2] * 110 + [0] * 10,
        "delisted": [3] * 60 + [0] * 60,
        "slow": ([1] + [0] * 29) * 4,
        "launched late": [0] * 90 + [5] * 30,
        "not counted": [4] * 50 + [None] * 30 + [4] * 40,
    }
    day_columns = [f"d_{d}" for d in range(1, 121)]
    records = [
        dict.fromkeys(ID_COLUMNS, name) | dict(zip(day_columns, units))
        for name, units in histories.items()
    ]
    schema = ", ".join(
        [
            *(f"{name} string" for name in ID_COLUMNS),
            *(f"{day} int" for day in day_columns),
        ]
    )
    assert collect_sorted_tuples(
        detect_stockouts(local_table(spark, records, schema)).drop("store_id")
    ) == [
        ("delisted", 61, 60, 0, True, True),
        ("still out", 111, 10, 20, True, False),
        ("twice out", 41, 12, 48, False, False),
        ("twice out", 93, 20, 80, False, False),
    ]
