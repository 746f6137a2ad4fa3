"""End-to-end tests for the corpus pipeline. The toxic examples are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillcast import session
from tillcast.llm.segmentation import decode
from tillcast.session import local_table, stage


def write_input_tables(spark, data_dir, rows, toxic_by_id):
    add_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        {"doc_id": doc_id, "toxic": int(is_toxic)}
        for doc_id, is_toxic in toxic_by_id.items()
    ]
    local_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture
def forgetful_executors(spark, monkeypatch):
    """Simulate executor loss by dropping all shuffle output and cached data after each table is staged."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write_and_read = session._write_and_read

    def write_and_drop_executor_data(rows, path):
        staged_df = original_write_and_read(rows, path)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return staged_df

    monkeypatch.setattr(session, "_write_and_read", write_and_drop_executor_data)


@pytest.mark.usefixtures("forgetful_executors")
def test_each_stage_processes_previous_stage_output(spark, tmp_path, vocabulary):
    labelled_rows = [
        (i, generate_text(5_000 + i, 40) + " you idiot" * (i % 4 == 0), "forum")
        for i in range(100, 220)
    ]
    passage = generate_text(20, 60)
    original = generate_text(21, 200)
    injected_rows = [
        (20, f"{generate_text(22, 40)} you idiot"),
        (21, f"first\n{passage}"),
        (22, f"second\n{passage}"),
        (23, f"first\n{passage}"),
        (24, original),
        (25, f"{original} and more"),
    ]
    rows = [*EDGE_CASE_DOCS, *injected_rows, *labelled_rows]
    sf_dir = write_input_tables(
        spark, tmp_path, rows, {doc_id: doc_id % 4 == 0 for doc_id, *_ in labelled_rows}
    )

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    results = []
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply_stage(spark, docs, sf_dir))
        assert docs.dtypes == documents(spark, []).dtypes
        results.append(docs.collect())
        docs = add_conflicting_columns(docs)
    non_toxic_ids, line_deduped_ids, near_deduped_ids, mixed_ids = (
        Counter(row.doc_id for row in result) for result in results
    )

    assert Counter(row[0] for row in rows) - non_toxic_ids == Counter(
        [20, *range(100, 220, 4)]
    )
    assert non_toxic_ids - line_deduped_ids == Counter([23])
    assert [(row.text, row.n_chars) for row in results[1] if row.doc_id == 22] == [
        ("second", 6)
    ]
    assert line_deduped_ids - near_deduped_ids == Counter([6, 7, 25])
    assert set(mixed_ids) <= set(near_deduped_ids) and mixed_ids[24] == 2

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir).filter("sample = 0")
    decoded_rows = encoded_df.select(
        "doc_id", decode("token_ids", vocabulary)
    ).collect()
    assert Counter(map(tuple, decoded_rows)) == Counter(
        (row.doc_id, row.text) for row in results[-1]
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], {})
    ).isEmpty()
