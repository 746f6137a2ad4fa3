"""Tests for query plan properties that matter on a cluster, and for the helpers that mitigate data skew."""

import re
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    frame,
    get_executed_plan,
    settings,
    collect_sorted_tuples,
)
from tillcast.operators import features, keyed, splits
from tillcast.operators.keyed import get_latest_records, salted_left_join
from tillcast.operators.ordering import add_row_numbers
from tillcast.plans import catalog


def test_daily_rows_are_never_shuffled_or_sorted(spark, data):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_executed_plan(
            features.build_feature_rows(
                features.pack_feature_days(data.priced_series), data.calendar
            )
        )
    after_explode, _ = plan.split("Generate")
    assert not re.search("Exchange|Sort|Window", after_explode)
    assert plan.count("Exchange hashpartitioning") == 2


def test_packed_arrays_are_pruned_from_daily_rows(data):
    """Inlining an array lookup into a Python UDF or a sketch aggregate would copy the series into every daily row."""
    buffered = features.build_horizon_safe_features(data.series, data.calendar)
    consumers = [
        data.encoded.select(data.forecaster.model.prediction()),
        data.features.groupBy("store_id").agg(F.percentile_approx("rmean_28", 0.5)),
        buffered.groupBy("store_id").agg(F.percentile_approx("lag_35", 0.5)),
    ]
    for df in consumers:
        assert not re.search(
            r"(ArrowEvalPython|ObjectHashAggregate).*(units|prices)#",
            get_executed_plan(df),
        )


def test_series_tail_applies_partial_limit_before_shuffle(data):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(splits.series_tail(data.features, 28)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "model_input",
        "price_response",
        "buffered_features",
        "as_of_relative_price",
        "forecast_prompts",
    ],
)
def test_explode_uses_codegen_within_jit_method_size_limit(spark, tiny, name, capsys):
    """Without codegen, each daily row copies its series' arrays. Methods over 8,000 bytes are not JIT-compiled."""
    df = catalog.queries()[name](spark, tiny.folder)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df.select("*").explain("codegen")
    explain_output = capsys.readouterr().out
    assert (
        0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain_output))) < 8000
    )
    assert not re.search(r"- Generate|CartesianProduct|NestedLoop", explain_output)


@pytest.mark.parametrize(
    "name",
    ["validate_requests", "forecast_prompts", "holdout_forecasts", "horizon_errors"],
)
def test_series_and_daily_rows_are_never_broadcast(spark, tiny, name):
    lines = get_executed_plan(catalog.queries()[name](spark, tiny.folder)).splitlines()
    nodes = [(re.search(r"\w", line).start(), line) for line in lines]
    for i, (depth, line) in enumerate(nodes):
        if "BroadcastExchange" in line:
            descendants = takewhile(
                lambda node, depth=depth: node[0] > depth, nodes[i + 1 :]
            )
            assert not any(
                "Scan ExistingRDD" in descendant for _, descendant in descendants
            )


@pytest.mark.parametrize(
    "name", ["predict_requests", "encode_categoricals", "backtest", "merge_sales_feed"]
)
def test_results_match_with_broadcast_disabled(spark, tiny, name, monkeypatch):
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", 0)
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(catalog.queries()[name](spark, tiny.folder), tiny.table(name))


@pytest.mark.parametrize("name", ["distinct_entities", "early_stopping"])
def test_results_survive_loss_of_cache_and_shuffle_data(spark, tiny, name):
    df = catalog.queries()[name](spark, tiny.folder)
    df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_same_rows(df, tiny.table(name))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 500, 7)) AS k"
    )
    lookup_df = spark.range(400).selectExpr("id AS k", "id * 2 AS v")
    with settings(spark, LARGE_DATA_CONF):
        joined_df = salted_left_join(skewed_df, lookup_df, ["k"], "id")
        partition_sizes = frame(joined_df.groupBy(F.spark_partition_id()).count())[
            "count"
        ]
        assert partition_sizes.max() < 1.5 * partition_sizes.mean()
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "k", "left"))


def test_latest_records_use_partial_aggregation_before_shuffle(spark):
    latest_df = get_latest_records(
        spark.range(9).selectExpr("id % 2 AS k", "id DIV 6 AS t", "id"),
        ["k"],
        ["t", "id"],
    )
    assert "partial_max" in get_executed_plan(latest_df) and collect_sorted_tuples(
        latest_df
    ) == [(0, 1, 8), (1, 1, 7)]


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(3000).selectExpr(
        "string(id % 3) AS kind", "md5(string(id)) AS name"
    )
    with settings(spark, LARGE_DATA_CONF):
        numbered_df = add_row_numbers(df, ["name"], "place", within=["kind"])
        assert numbered_df.rdd.getNumPartitions() == 12
    assert (
        list(frame(numbered_df).sort_values(["kind", "name"]).place)
        == list(range(1000)) * 3
    )
    assert add_row_numbers(df.limit(0), ["name"], "place").isEmpty()
