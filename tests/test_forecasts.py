"""Test prompts, adjusted forecasts, sampling and recursive forecasts against Python reference implementations."""

import math
import os
import re
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import SpyBackend, assert_same_rows, frame, settings
from tests.tiny_chain import LAST_DAY
from tillcast.columns import SERIES_KEY, SERIES_DATE_KEY
from tillcast.jobs import forecasting
from tillcast.jobs.calls import CallLog
from tillcast.language.backends import LiveBackend
from tillcast.language.stand_ins import forecast_by_lags
from tillcast.models.recursive import recursive_forecast
from tillcast.operators import requests
from tillcast.operators.holdout import sample_series
from tillcast.plans.accuracy.queries import backtest_sample, horizon_errors
from tillcast.plans.forecasts import queries
from tillcast.plans.training.queries import explain_forecasts


def valid_requests(chain):
    """Return each valid request joined with its scored target row, event and history lines."""
    valid = chain.frame("validate_requests", "status = 'ok'").merge(
        chain.frame("dated_requests")
    )
    targets = valid.merge(chain.frame("scored_rows"), on=SERIES_DATE_KEY).merge(
        chain.frame("calendar_days")
    )
    history_lines = {request_id: [] for request_id in targets.request_id}
    for day in chain.frame("request_context").sort_values("line_no").itertuples():
        history_lines[day.request_id].append(
            f"{day.date}: {day.sales}"
            + (f" ({day.event_name})" if day.event_name else "")
        )
    return targets.assign(lines=targets.request_id.map(history_lines).str.join("\n"))


def test_prompts_contain_history_features_and_baseline(spark, chain):
    prompts = frame(queries.forecast_prompts(spark, chain.folder)).merge(
        valid_requests(chain), how="outer"
    )
    for row in prompts.itertuples():
        assert (row.history_text, row.target_event) == (row.lines, row.event_name)
        assert all(
            text in row.prompt
            for text in (row.lines, str(row.date), row.event_name or "no event")
        )
        prompt_values = [
            float(line.rpartition(" ")[2]) for line in row.prompt.splitlines()[-8:-1]
        ]
        feature_values = [
            row.sell_price,
            row.item_target_enc,
            row.lag_7,
            row.lag_28,
            row.rmean_7,
            row.rmean_28,
        ]
        assert prompt_values == pytest.approx(
            [*feature_values, row.predicted_sales], rel=0, abs=0.005001
        )


def test_adjustment_falls_back_to_baseline(spark, chain):
    rows = frame(queries.llm_adjust_forecasts(spark, chain.folder)).merge(
        valid_requests(chain), how="outer"
    )
    expected_outcome = np.select(
        [rows.lines == "", rows.event_name.notna()], ["failed", "no_number"], "adjusted"
    )
    expected_prediction = np.where(
        expected_outcome == "adjusted",
        (rows.lag_7 + rows.lag_28) // 2,
        rows.predicted_sales.round(),
    )
    assert len(set(expected_outcome)) == 3
    assert (rows.outcome == expected_outcome).all() and (
        rows.final_prediction == expected_prediction
    ).all()
    assert (rows.reply.isna() == (expected_outcome == "failed")).all()


def test_request_context_from_feature_table_matches_reference(data, tiny):
    parsed = requests.parse_requests(data.table("forecast_requests"))
    assert_same_rows(
        requests.request_context(parsed, data.features, data.calendar),
        tiny.table("request_context"),
    )


def test_logged_calls_are_not_repeated(data, tmp_path):
    spy = SpyBackend(tmp_path, forecast_by_lags)
    parsed = requests.parse_requests(data.table("forecast_requests"))
    prompts = forecasting.build_request_prompts(
        parsed, data.series, data.calendar, data.forecaster
    )
    first_run, second_run = (
        forecasting.adjust_requested_forecasts(prompts, spy.backend, f"{tmp_path}/log")
        for _ in "12"
    )
    assert_same_rows(first_run, second_run)
    assert len(spy.prompts()) == first_run.count()


def test_calls_are_deduplicated_for_requests_with_identical_histories(
    data, tiny, warehouse, tmp_path
):
    spy = SpyBackend(tmp_path, forecast_by_lags)
    args = data.series, data.calendar, data.forecaster, spy.backend, warehouse.responses
    for id_offset in (0, 0, 10**6):
        requests_df = data.table("forecast_requests").withColumn(
            "request_id", F.col("request_id") + id_offset
        )
        forecasting.predict_requests(requests_df, *args).collect()
    assert len(spy.prompts()) == len(
        valid_requests(tiny).drop_duplicates([*SERIES_DATE_KEY, "lines"])
    )


def test_recorded_replies_are_logged_with_their_prompts(data, tiny, tmp_path):
    forecasting.backtest(
        data.features,
        data.calendar,
        data.forecaster,
        data.recorded_replies,
        str(tmp_path),
    )
    logged_calls = frame(
        CallLog(data.spark, f"{tmp_path}/calls", SERIES_KEY).table.read()
    )
    assert (
        len(logged_calls) == len(tiny.table("holdout_forecasts"))
        and logged_calls.reply.notna().any()
    )
    assert all(str(call.date) in call.prompt for call in logged_calls.itertuples())


def test_rerun_after_crash_retries_only_calls_from_failed_task(spark, tmp_path):
    def crash_on_last_prompt(prompt: str) -> str:
        return os._exit(1) if prompt == "199" else prompt

    prompts_df = spark.range(200).selectExpr("id", "string(id) AS prompt")
    log = CallLog(spark, f"{tmp_path}/log", ["id"])
    with pytest.raises(Exception, match="exited unexpectedly"):
        log.ask(
            prompts_df,
            LiveBackend.of(crash_on_last_prompt, calls_per_task=20, tasks_per_job=9),
            F.col("id"),
        )
    retry_spy = SpyBackend(tmp_path, str, calls_per_task=20)
    assert log.ask(prompts_df, retry_spy.backend).where("reply = prompt").count() == 200
    assert sorted(map(int, retry_spy.prompts())) == list(range(180, 200))
    other_backend = LiveBackend.of(lambda _: "other", name="another model")
    assert log.ask(prompts_df, other_backend).where("reply = 'other'").count() == 200


def test_sampled_backtest_matches_full_backtest_on_sampled_series(spark, sample):
    sampled = frame(backtest_sample(spark, sample.folder))
    full = sample.frame("backtest").merge(sample.frame("scored_rows", "from_end = 1"))
    for archetype, size in full.llm_archetype.value_counts().items():
        stratum = sampled[sampled.llm_archetype == archetype]
        assert (
            set(stratum.archetype_series) == {size}
            and abs(len(stratum) - size / 10) <= 1 + 1.5 * size**0.5
        )
    metric_columns = ["days", "base_mae", "hybrid_mae"]
    np.testing.assert_allclose(
        sampled[metric_columns], sampled[SERIES_KEY].merge(full)[metric_columns]
    )


def test_backtest_calls_llm_only_for_sampled_series(data, tmp_path):
    sampled_df = sample_series(data.features, data.labels)
    assert_same_rows(
        sampled_df, sample_series(data.features.repartition(7), data.labels)
    )
    spy = SpyBackend(tmp_path, forecast_by_lags)
    backtest_df = forecasting.backtest(
        data.features,
        data.calendar,
        data.forecaster,
        spy.backend,
        f"{tmp_path}/out",
        sampled_df,
    )
    assert_same_rows(
        backtest_df.select(SERIES_KEY).distinct(), sampled_df.select(SERIES_KEY)
    )
    prompt_histories = [
        ",".join(re.findall(r"(?m)^[\d-]{10}: (\d+)", prompt))
        for prompt in spy.prompts()
    ]
    assert sorted(prompt_histories) == sorted(frame(backtest_df).history_units)


def get_latest_run(tiny) -> dict:
    (run,) = tiny.query(
        "SELECT * FROM model_runs ORDER BY trained_at DESC, run_id DESC LIMIT 1"
    ).to_pylist()
    return run | {
        "nodes": {(node["tree"], node["node"]): node for node in run["nodes"]}
    }


def tree_paths(run: dict, features: dict) -> list[list[tuple]]:
    paths = [[(tree_id, node_id)] for tree_id, node_id in run["nodes"] if node_id == 0]
    for path in paths:
        while (node := run["nodes"][path[-1]])["feature"]:
            value = features[node["feature"]]
            go_left = (
                value <= node["threshold"]
                if node["categories"] is None
                else value in node["categories"]
            )
            path.append((node["tree"], node["left_node" if go_left else "right_node"]))
    return paths


def reference_predict(run: dict, features: dict) -> float:
    return math.exp(
        run["base_score"]
        + sum(
            run["nodes"][path[-1]]["leaf_value"] for path in tree_paths(run, features)
        )
    )


def test_recursive_forecast_rejects_series_extending_past_origin(data):
    with pytest.raises(Exception, match="past the origin"):
        recursive_forecast(
            data.series, data.calendar, data.forecaster, LAST_DAY - 28
        ).collect()


def test_attribution_factors_match_tree_traversal_and_multiply_to_forecast(spark, tiny):
    run, expected = get_latest_run(tiny), {}
    train, test = (
        tiny.table("model_input", f"split = '{split}'").to_pylist()
        for split in ("train", "test")
    )
    node_counts = Counter(
        node for row in train for path in tree_paths(run, row) for node in path
    )

    @cache
    def get_node_value(key: tuple) -> float:
        node = run["nodes"][key]
        if not node["feature"]:
            return node["leaf_value"]
        children = [(key[0], node[side]) for side in ("left_node", "right_node")]
        weights = (
            [node_counts[child] for child in children] if node_counts[key] else None
        )
        return np.average(list(map(get_node_value, children)), weights=weights)

    for row in test:
        key = tuple(row[name] for name in SERIES_DATE_KEY)
        expected |= {(*key, feature): 1.0 for feature in run["features"]}
        for parent, child in (
            edge for path in tree_paths(run, row) for edge in pairwise(path)
        ):
            expected[*key, run["nodes"][parent]["feature"]] *= math.exp(
                get_node_value(child) - get_node_value(parent)
            )
    actual = frame(explain_forecasts(spark, tiny.folder))
    assert actual.set_index(
        [*SERIES_DATE_KEY, "feature"]
    ).factor.to_dict() == pytest.approx(expected)
    factor_products = (
        actual.groupby([*SERIES_DATE_KEY, "base_forecast"]).factor.prod().reset_index()
    )
    factor_products = factor_products.merge(tiny.frame("score_panel"))
    np.testing.assert_allclose(
        factor_products.base_forecast * factor_products.factor,
        factor_products.predicted_sales,
    )


def test_unknown_series_lookup_returns_no_rows(data, tmp_path):
    args = (
        data.features,
        data.calendar,
        data.forecaster,
        LiveBackend.of(forecast_by_lags),
        str(tmp_path),
    )
    assert forecasting.look_up_series("A", "nowhere", *args).isEmpty()
