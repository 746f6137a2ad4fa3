"""Tests for stored tables, input folders and the shared directory."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import get_executed_plan, collect_sorted_tuples
from tillcast.session import materialize, new_scratch_path, get_shared_dir
from tillcast.sources.inputs import InputFolder
from tillcast.sources.schemas import check_schema, day_columns
from tillcast.sources.tables import MAX_LAYERS, StoredTable


@pytest.fixture(
    params=[(), (["k"],), (["k"], 3)], ids=["plain", "clustered", "partitioned"]
)
def table(spark, tmp_path, request):
    return StoredTable(spark, str(tmp_path / "new" / "table"), ["k"], *request.param)


def rows(spark, keys: range, value_expr: str):
    return spark.range(keys.start, keys.stop, numPartitions=2).selectExpr(
        "id AS k", f"{value_expr} AS v"
    )


def test_upsert_keeps_latest_value_per_key(spark, table):
    table.upsert(rows(spark, range(4), "'a'"))
    table.upsert(rows(spark, range(2, 5), "'c'"))
    table.upsert(rows(spark, range(0), "'none'"))
    table.upsert(rows(spark, range(3, 4), "'b'"))
    assert collect_sorted_tuples(table.read()) == [
        (0, "a"),
        (1, "a"),
        (2, "c"),
        (3, "b"),
        (4, "c"),
    ]


def test_upsert_rejects_schema_mismatch(spark, table):
    table.upsert(rows(spark, range(1), "'a'"))
    table.upsert(rows(spark, range(1), "'b'").select("v", "k"))
    with pytest.raises(ValueError, match="holds struct<k:bigint,v:string>"):
        table.upsert(rows(spark, range(1), "1"))
    assert collect_sorted_tuples(table.read()) == [(0, "b")]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(rows(spark, range(2), "'old'"))
    for write in (table.replace, table.upsert):
        with pytest.raises(SparkRuntimeException):
            write(rows(spark, range(4), "IF(id = 3, raise_error('stop'), 'new')"))
        assert collect_sorted_tuples(table.read()) == [(0, "old"), (1, "old")]
    table.replace(rows(spark, range(1), "'new'"))
    assert collect_sorted_tuples(table.read()) == [(0, "new")]


def test_changes_are_compacted_and_earlier_versions_stay_readable(
    spark, table, monkeypatch, expire
):
    monkeypatch.setattr("tillcast.sources.tables.MAX_LAYERS", 2)
    for batch in range(3):
        table.upsert(rows(spark, range(batch, batch + 2), str(batch)), f"batch{batch}")
    assert table.newest().kind == "merged"
    assert collect_sorted_tuples(table.changes_since(2)) == [(2, 2), (3, 2)]
    expire(table)
    assert collect_sorted_tuples(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 2)]
    assert collect_sorted_tuples(table.read(before="batch2")) == [
        (0, 0),
        (1, 1),
        (2, 1),
    ]

    table.upsert(rows(spark, range(9, 10), "3"), "batch3")
    assert len(expire(table)) >= 1
    assert collect_sorted_tuples(table.read()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 2),
        (9, 3),
    ]
    assert set(collect_sorted_tuples(table.changes_since(1))) >= {
        (1, 1),
        (2, 2),
        (3, 2),
        (9, 3),
    }


def test_empty_table_preserves_schema(spark, table):
    table.upsert(rows(spark, range(0), "'none'"))
    assert StoredTable(spark, table.folder).read().dtypes == [
        ("k", "bigint"),
        ("v", "string"),
    ]


def test_small_upserts_rewrite_few_rows_in_affected_partition_only(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["k"], ["k"], period_length=10_000)
    table.replace(rows(spark, range(30_000), "md5(string(id))"))
    for key in range(25_000, 25_020):
        table.upsert(rows(spark, range(key, key + 1), "'new'"))
    upsert_files = [
        path
        for path in tmp_path.glob("*/*/*.parquet")
        if "snapshot" not in path.parts[-3]
    ]
    assert {path.parent.name for path in upsert_files} == {"period=2"}
    assert spark.read.parquet(*map(str, upsert_files)).count() < 60
    assert len(table.read().inputFiles()) <= 4 + MAX_LAYERS
    assert collect_sorted_tuples(table.read().groupBy(F.col("v") == "new").count()) == [
        (False, 29_980),
        (True, 20),
    ]

    pruned_df = table.read_near(rows(spark, range(10_005, 10_008), "''"))
    assert (
        re.search(
            r"PartitionFilters: \[[^]]*period#\d+ = 1", get_executed_plan(pruned_df)
        )
        and pruned_df.count() == 3
    )


def test_missing_tables_raise_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()
    with pytest.raises(FileNotFoundError, match="item_archetypes"):
        InputFolder(spark, str(tmp_path)).table("item_archetypes")


def test_schema_check_rejects_missing_columns_and_wrong_types(data):
    with pytest.raises(ValueError, match="lacks the columns"):
        check_schema("sell_prices", data.prices.drop("sell_price"))
    with pytest.raises(ValueError, match="d_9 must be int"):
        check_schema(
            "sales_wide", data.export.withColumn("d_9", data.export.d_9.cast("string"))
        )


@pytest.mark.parametrize(
    "columns", [["id"], ["id", "d_1", "total"], ["d_1", "d_01"], ["d_123456"]]
)
def test_invalid_day_columns_are_rejected(columns):
    with pytest.raises(ValueError):
        day_columns(columns)


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    materialized_df = materialize(spark.range(3))
    assert (
        checkpoint_dir.is_relative_to(shared_dir)
        and set(checkpoint_dir.iterdir()) - existing_checkpoints
    )
    assert (
        new_scratch_path(spark, "x").startswith(get_shared_dir(spark))
        and materialized_df.count() == 3
    )


def test_cluster_requires_configured_shared_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
