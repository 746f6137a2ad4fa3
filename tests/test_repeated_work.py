"""Tests that training and table updates avoid redundant computation, comparisons and sorts."""

import re
from unittest.mock import Mock

import numpy as np
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_executed_plan
from tillcast.models import boosting
from tillcast.models.settings import BoostingSettings
from tillcast.operators import keyed, splits
from tillcast.operators.features import build_horizon_safe_features
from tillcast.plans.training import queries
from tillcast.sources.tables import StoredTable


def test_fit_evaluates_input_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    df = spark.range(1000).selectExpr(
        "nullif(id % 10, 9) AS level", "int(id % 10) AS sales", "id >= 900 AS late"
    )
    stump_settings = BoostingSettings(("level",), trees=1, leaves=2)
    (fit,) = boosting.fit_boosted_trees(
        df.mapInArrow(count_rows, df.schema), F.col("late"), [stump_settings]
    )
    assert row_counter.value == 1000 and list(fit.model.inputs) == ["level"]


def test_appended_keys_are_not_shuffled_on_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", 0)
    table = StoredTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(100).selectExpr("id", "false AS is_new"))
    table.upsert(spark.range(100, 200).selectExpr("id", "true AS is_new"))
    assert (
        "Exchange" not in get_executed_plan(table.read())
        and table.read().count() == 200
    )
    table.upsert(spark.range(90, 300).selectExpr("id", "true AS is_new"))
    assert re.search(r"id#\d+L <= 99", get_executed_plan(table.read()))
    assert_same_rows(
        table.read(), spark.range(300).selectExpr("id", "id >= 90 AS is_new")
    )


def test_rolling_means_avoid_interpreted_weekly_totals(data):
    for df in (data.features, build_horizon_safe_features(data.series, data.calendar)):
        assert "weekly_units" not in get_executed_plan(df)


def test_model_roundtrip_computes_split_dates_once(spark, tiny, monkeypatch):
    monkeypatch.setattr(
        splits, "latest_dates", latest_dates_spy := Mock(wraps=splits.latest_dates)
    )
    assert (
        queries.model_roundtrip(spark, tiny.folder).count()
        == tiny.table("model_input", "split = 'test'").num_rows
    )
    assert latest_dates_spy.call_count == 1
