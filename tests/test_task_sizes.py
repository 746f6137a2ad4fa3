"""Tests that operations that buffer rows in memory scale the task count, not the task size, with their input."""

import re
from unittest.mock import Mock

import pytest

from tests.support import LARGE_DATA_CONF, assert_same_rows, get_executed_plan, settings
from tillcast.jobs import updates
from tillcast.operators import holdout, keyed
from tillcast.plans import catalog
from tillcast.sources.schemas import day_columns


def get_planned_shuffles(df) -> list[tuple[list[str], int]]:
    """Return the key columns and partition count of each planned hash shuffle, last shuffle first."""
    matches = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\)", get_executed_plan(df)
    )
    return [
        (re.findall(r"(\w+)#", key), int(num_partitions))
        for key, num_partitions in matches
    ]


@pytest.fixture
def fill_seven_tasks(monkeypatch):
    return lambda row_count: monkeypatch.setattr(keyed, "TASK_ROWS", row_count / 6.5)


def test_as_of_relative_price_sizes_partitions_by_daily_row_count(
    spark, tiny, data, fill_seven_tasks
):
    fill_seven_tasks(data.export.count() * data.calendar.count())
    df = catalog.queries()["as_of_relative_price"](spark, tiny.folder)
    assert get_planned_shuffles(df)[0] == (["item_id", "store_id"], 7)
    assert "Exchange" not in get_executed_plan(df).split("Generate")[0]
    assert_same_rows(df, tiny.table("as_of_relative_price"))


def test_as_of_target_encoding_partitions_by_item(spark, tiny, data, fill_seven_tasks):
    fill_seven_tasks(data.export.count() * data.calendar.count())
    df = catalog.queries()["as_of_target_encoding"](spark, tiny.folder)
    assert get_planned_shuffles(df)[0] == (["item_id"], 7)
    assert "Exchange" not in get_executed_plan(df).split("Generate")[0]
    assert_same_rows(df, tiny.table("as_of_target_encoding"))


def test_seed_sales_sizes_partitions_by_daily_row_count(
    data, warehouse, fill_seven_tasks
):
    fill_seven_tasks(data.export.count() * len(day_columns(data.export.columns)))
    warehouse.sales.replace = replace_mock = Mock()
    updates.seed_sales(warehouse, data.export)
    (df,) = replace_mock.call_args.args
    assert get_planned_shuffles(df) == [(["item_id", "store_id"], 7)]
    assert "Exchange" not in get_executed_plan(df).split("Generate")[0]


def test_seed_prices_sizes_partitions_by_row_count(data, warehouse, fill_seven_tasks):
    fill_seven_tasks(data.prices.count())
    warehouse.prices.replace = replace_mock = Mock()
    updates.seed_prices(warehouse, data.prices)
    assert get_planned_shuffles(*replace_mock.call_args.args) == [
        (["item_id", "store_id"], 7)
    ]


def test_holdout_prompts_are_not_shuffled_when_joined_to_replies(spark, data):
    forecaster = data.forecaster
    with settings(spark, LARGE_DATA_CONF):
        prompts = holdout.build_holdout_prompts(
            data.recent(holdout.BACKTEST_ROWS), data.calendar, forecaster
        )
        after_prompts, _ = get_executed_plan(
            data.recorded_replies.answer(prompts)
        ).split("AS prompt#")
    assert "SortMergeJoin" in after_prompts and "Exchange" not in after_prompts


def test_large_price_upsert_sizes_join_partitions_by_row_count(
    data, tiny, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", 0)
    updates.seed_prices(warehouse, data.prices)
    warehouse.prices.upsert = upsert_spy = Mock(wraps=warehouse.prices.upsert)
    merged = updates.upsert_prices(warehouse, data.table("price_lines"))
    expected = tiny.table("stream_price_upsert")
    plan = get_executed_plan(*upsert_spy.call_args.args)
    assert (
        plan.count("REPARTITION_BY_NUM") == plan.count("Exchange") == 2
        and plan.count("SortMergeJoin") == 1
    )
    assert_same_rows(merged.select(expected.column_names), expected)


def test_partition_count_accounts_for_both_join_sides(
    spark, fill_seven_tasks, monkeypatch
):
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", 0)
    fill_seven_tasks(1000)
    for side in keyed.prepare_join_sides(spark.range(300), spark.range(700), ["id"]):
        assert get_planned_shuffles(side) == [(["id"], 7)]


def test_holdout_rows_are_shuffled_once_without_histories(spark, data):
    forecaster = data.forecaster
    with settings(spark, LARGE_DATA_CONF):
        prompts = holdout.build_holdout_prompts(
            data.recent(holdout.BACKTEST_ROWS), data.calendar, forecaster
        )
        assert [key for key, _ in get_planned_shuffles(prompts)] == [
            ["item_id", "store_id"]
        ]
