"""Tests for labelling prompts, LLM calls, resumable runs, and the item classification and clustering models."""

import json
import os
import re
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.support import SpyBackend, assert_same_rows, frame, collect_sorted_tuples
from tillcast.columns import ARCHETYPES, PROFILE_STATISTICS
from tillcast.jobs import labelling
from tillcast.language.backends import LiveBackend
from tillcast.language.stand_ins import label_by_profile, label_with_outages
from tillcast.models import segments
from tillcast.operators.profiles import item_profile
from tillcast.plans.labels import queries
from tillcast.session import materialize


@pytest.fixture(scope="module")
def profile(data):
    return materialize(item_profile(data.export, data.prices))


def get_prompted_items(spy: SpyBackend) -> list[str]:
    return sorted(
        item
        for prompt in spy.prompts()
        for item in re.findall(r"- item (.*?) \| mean", prompt)
    )


def test_prompts_describe_each_pending_item_once(spark, chain):
    pending = (
        chain.frame("rehearsed_labels")
        .merge(chain.frame("item_profile"))
        .sort_values("item_id")
    )
    batches = frame(queries.archetype_prompts(spark, chain.folder)).set_index(
        "batch_no"
    )
    assert sorted(batches.index) == sorted(set(pending.batch_no))
    for batch_no, items in pending.groupby("batch_no"):
        item_count, item_ids, prompt = batches.loc[batch_no]
        assert (item_count, item_ids, prompt.count("- item ")) == (
            len(items),
            ",".join(items.item_id),
            len(items),
        )
        assert all(archetype in prompt for archetype in (*ARCHETYPES, "JSON object"))
        for item in items.itertuples():
            pattern = r" \| mean (.*\.\d\d) \| deviation (.*\.\d\d) \| zero days (.*\.\d)% \| price (.*\.\d\d)\n"
            actual = np.array(
                re.search(
                    f"- item {re.escape(item.item_id)}{pattern}", prompt
                ).groups(),
                float,
            )
            expected = [
                item.avg_daily_sales,
                item.sales_volatility,
                item.zero_sales_pct * 100,
                item.avg_price,
            ]
            assert (
                abs(actual - expected) <= np.array([0.005, 0.005, 0.05, 0.005]) + 1e-6
            ).all()


def test_failed_call_affects_only_its_batch(spark, chain):
    answers = chain.frame("rehearsed_labels")
    calls = frame(queries.llm_label_batches(spark, chain.folder))
    assert calls.item_count.sum() == len(answers) and calls.failed.any()
    for call in calls.itertuples():
        expected = answers[answers.batch_no == call.batch_no].dropna()
        assert call.failed == (call.batch_no % 5 == 4) == (call.reply is None)
        assert call.answered == (0 if call.failed else len(expected))
        assert call.failed or json.loads(call.reply) == dict(
            zip(expected.item_id, expected.answer, strict=True)
        )


def test_large_catalogue_is_labelled_in_multiple_jobs(data, tiny, profile, warehouse):
    backend = LiveBackend.of(label_by_profile, tasks_per_job=2)
    labelling.seed_labels(warehouse.labels, data.labels)
    new_labels = labelling.label_items(profile, backend, warehouse.labels, save_every=2)
    assert_same_rows(
        new_labels.drop("batch_no"),
        tiny.table("label_archetypes", "is_new").drop_columns("is_new"),
    )


def test_runs_after_trial_prompt_only_for_unlabelled_items(
    profile, warehouse, tmp_path
):
    spy = SpyBackend(tmp_path, label_by_profile)
    trial_labels = labelling.label_items(
        profile, spy.backend, warehouse.labels, trial_items=23
    )
    assert collect_sorted_tuples(trial_labels.groupBy("batch_no").count()) == [
        (0, 10),
        (1, 10),
        (2, 3),
    ]
    assert (
        labelling.label_items(profile, spy.backend, warehouse.labels).count()
        == profile.count() - 23
    )
    assert labelling.label_items(profile, spy.backend, warehouse.labels).isEmpty()
    assert (
        get_prompted_items(spy)
        == sorted(frame(profile).item_id)
        == sorted(frame(warehouse.labels.read()).item_id)
    )
    assert len(spy.prompts()) == 3 + 5


def test_items_in_failed_batch_are_saved_as_unknown(profile, warehouse):
    labels = labelling.label_items(
        profile, LiveBackend.of(label_with_outages), warehouse.labels
    )
    assert collect_sorted_tuples(
        labels.filter("batch_no = 4").groupBy("llm_archetype").count()
    ) == [("Unknown", 10)]


def test_interrupted_run_keeps_completed_batches_and_resumes(
    data, tiny, profile, warehouse, tmp_path
):
    progress_dir = Path(warehouse.labels.folder, "calls", "progress")

    def crash_on_sixth_batch(prompt: str) -> str:
        if prompt.startswith("Batch 5"):
            deadline = time.monotonic() + 60
            while (
                not list(progress_dir.glob("*/part-*")) and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            os._exit(1)
        return label_by_profile(prompt)

    labelling.seed_labels(warehouse.labels, data.labels)
    with pytest.raises(Exception, match="exited unexpectedly"):
        labelling.label_items(
            profile, LiveBackend.of(crash_on_sixth_batch), warehouse.labels
        )

    spy = SpyBackend(tmp_path, label_by_profile)
    labelling.label_items(profile, spy.backend, warehouse.labels)
    assert get_prompted_items(spy) == sorted(
        tiny.frame("rehearsed_labels", "batch_no = 5").item_id
    )
    assert_same_rows(
        warehouse.labels.read().drop("reply_id"),
        tiny.table("label_archetypes").drop_columns("is_new"),
    )


def test_merging_replies_into_empty_table_is_idempotent(data, tiny, warehouse):
    first_result = labelling.merge_labels(data.table("label_replies"), warehouse.labels)
    assert sorted(frame(first_result).item_id) == sorted(
        set(tiny.frame("validate_labels").item_id)
    )
    assert_same_rows(
        labelling.merge_labels(data.table("label_replies"), warehouse.labels),
        first_result,
    )


def test_classifier_predicts_holdout_labels(spark, data_root):
    items = frame(
        queries.archetype_classifier(spark, f"{data_root}/sf0.1")
    ).sort_values("item_id")
    labelled = items.dropna()
    assert list(labelled.role) == [
        "holdout" if n % 5 == 4 else "train" for n in range(len(labelled))
    ]
    assert set(items.role[items.saved_label.isna()]) == {"unlabelled"}
    holdout = items[items.role == "holdout"]
    assert (
        len(holdout) >= 100
        and (holdout.predicted_label == holdout.saved_label).mean() >= 0.65
    )


def test_saved_classifier_labels_new_items(data, profile, tmp_path):
    items = segments.assign_splits(profile, data.labels)
    segments.fit_archetype_classifier(
        items.filter("saved_label = 'Highly Volatile'")
    ).save(f"{tmp_path}/model")
    predicted = PipelineModel.load(f"{tmp_path}/model").transform(profile)
    assert collect_sorted_tuples(predicted.groupBy("predicted_label").count()) == [
        ("Highly Volatile", profile.count())
    ]
    with pytest.raises(ValueError, match="no labelled items"):
        segments.fit_archetype_classifier(items.limit(0))


def test_clusters_are_compact_with_correct_centroid_distances(spark, sample):
    items = frame(queries.profile_clusters(spark, sample.folder)).merge(
        sample.frame("item_profile")
    )
    points = np.log1p(items[PROFILE_STATISTICS]).assign(
        zero_sales_pct=items.zero_sales_pct
    )
    points = (points - points.mean()) / points.std(ddof=0)
    distances = (
        (points - points.groupby(items.cluster_no).transform("mean")) ** 2
    ).sum(axis=1)
    np.testing.assert_allclose(items.squared_distance, distances, atol=1e-9)
    assert set(items.cluster_no) == {0, 1, 2, 3} and distances.mean() <= 1.6


def test_cluster_count_is_limited_by_distinct_profiles(spark):
    columns = [
        "id % 2 AS avg_daily_sales",
        "1 AS sales_volatility",
        "0.3D AS zero_sales_pct",
        "-1 AS avg_price",
    ]
    clusters = frame(
        segments.cluster_profiles(
            spark.range(6).selectExpr("string(id) AS item_id", *columns)
        )
    )
    assert (
        set(clusters.cluster_no) == {0, 1} and clusters.squared_distance.max() < 1e-20
    )
