import pytest
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, frame, settings, collect_sorted_tuples
from tillcast.llm import frames
from tillcast.llm.frames import salted_join


def test_salted_join_balances_skewed_key_without_aqe(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 100)
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id % 500) AS k")
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(skewed_df, skewed_df.groupBy("k").count(), ["k"])
        partition_sizes = frame(joined_df.groupBy(F.spark_partition_id()).count())[
            "count"
        ]
    assert (
        partition_sizes.sum() == 30_000
        and partition_sizes.max() < 1.5 * partition_sizes.mean()
    )


@pytest.mark.usefixtures("all_keys_hot")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_with_wrong_counts_and_excess_hot_keys(
    spark, monkeypatch, how
):
    monkeypatch.setattr(frames, "HOT_KEYS", 2)
    df = spark.range(300).selectExpr("nullif(id % 10, 9) AS k", "id")
    lookup_df = spark.range(8).selectExpr("id AS k", "nullif(id * 9, 18) AS count")
    assert collect_sorted_tuples(
        salted_join(df, lookup_df, ["k"], how)
    ) == collect_sorted_tuples(df.join(lookup_df, "k", how))
