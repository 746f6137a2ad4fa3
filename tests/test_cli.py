"""End-to-end tests that run the CLI commands in typical workflow order."""

import shlex

import pytest

from tests.support import SpyBackend, assert_same_rows
from tillcast.cli import main
from tillcast.jobs import end_to_end
from tillcast.language.stand_ins import label_by_profile
from tillcast.models.settings import QUICK_FIT
from tillcast.sources.csv_exports import CSV_DIALECT
from tillcast.sources.schemas import RAW_TABLES


def test_resumed_pipeline_matches_uninterrupted_run(
    spark, data, warehouse, tmp_path, monkeypatch
):
    for name in RAW_TABLES:
        data.table(name).write.options(**CSV_DIALECT).csv(f"{tmp_path}/raw/{name}.csv")
    main(
        [
            "chain",
            "--raw",
            f"{tmp_path}/raw",
            "--warehouse",
            warehouse.folder,
            "--stand-in",
            "--quick",
        ]
    )

    spy = SpyBackend(tmp_path, label_by_profile)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(end_to_end, "train_forecaster", None)
        end_to_end.run_forecast_pipeline(
            spark, f"{tmp_path}/raw", f"{tmp_path}/second", spy.backend
        )
    initial_call_count = len(spy.prompts())
    folders = f"{tmp_path}/gone", f"{tmp_path}/second"
    resumed_df = end_to_end.run_forecast_pipeline(
        spark, *folders, spy.backend, settings=QUICK_FIT
    )
    assert_same_rows(resumed_df, warehouse.test_forecasts.read())

    for completed_stage in ("build_feature_table", "train_forecaster"):
        monkeypatch.setattr(end_to_end, completed_stage, None)
    assert_same_rows(
        end_to_end.run_forecast_pipeline(
            spark, *folders, spy.backend, settings=QUICK_FIT
        ),
        resumed_df,
    )
    assert len(spy.prompts()) == initial_call_count > 0
