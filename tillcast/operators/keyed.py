"""Join, partitioning and deduplication helpers that tolerate key skew."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024
BROADCAST_ROWS = 1_000_000
MAX_IN_LIST_VALUES = 200
# Target rows per task: this many narrow rows can be sorted or grouped in a few hundred megabytes.
TASK_ROWS = 1_000_000


def with_join_hint(lookup: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for a narrow table of up to ``BROADCAST_ROWS`` rows, and a sort-merge join otherwise.

    Spark's auto-broadcast threshold uses size on disk, which is misleading because sorted ids compress so well.
    """
    return F.broadcast(lookup) if row_count <= BROADCAST_ROWS else lookup.hint("merge")


def repartition_small_scan(scan: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition a file scan by ``key`` if it has too few partitions to use most cores.

    A few megabytes of sales or prices unpack to millions of values. Larger inputs are not shuffled.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if scan.select(*key).rdd.getNumPartitions() > cores // 2
        else scan.repartition(cores, *key)
    )


def repartition_by_row_count(
    rows: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``key``, targeting ``TASK_ROWS`` per partition for data equivalent to ``row_count`` narrow rows.

    Spark sizes partitions by compressed bytes, which underestimates sorted or packed rows. Here more input
    gives more partitions instead of larger ones, and a later sort or aggregation within ``key`` needs no shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, math.ceil(row_count / TASK_ROWS)), *key)


def get_latest_records(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by ``order``.

    Uses an aggregate instead of a window, so each task pre-aggregates a key to one row before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in (*key, *order)]
    latest = rows.groupBy(*key).agg(
        F.max(F.struct(*order, *value_cols)).alias("newest")
    )
    return latest.select(*key, "newest.*").select(rows.columns)


def filter_newer_rows(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that have a new key or are newer by ``order`` than the matching stored row.

    The row being replaced is added as the struct ``stored``. Nulls sort first, so a stored row
    without an arrival time is superseded by any incoming row.
    """
    previous = stored.select(*key, F.struct(*stored.drop(*key).columns).alias("stored"))
    is_newer = F.struct(*order) > F.struct(
        *(F.col(f"stored.{name}").alias(name) for name in order)
    )
    return incoming.join(previous.hint("merge"), list(key), "left").filter(
        F.col("stored").isNull() | is_newer
    )


def build_pushdown_filter(rows: DataFrame, column: str) -> Column:
    """Build a predicate that covers the values of ``column`` in ``rows`` and can be pushed down to Parquet scans.

    Uses an IN list for up to about ``MAX_IN_LIST_VALUES`` distinct values, and a min/max range otherwise.
    """
    low, high, distinct_count = rows.agg(
        F.min(column), F.max(column), F.approx_count_distinct(column)
    ).first()
    if low is None:
        return F.lit(False)
    if distinct_count > MAX_IN_LIST_VALUES:
        return F.col(column).between(low, high)
    return F.col(column).isin(
        [low]
        if low == high
        else [row[0] for row in rows.select(column).distinct().collect()]
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to materialized or cheap-to-compute ``keys``, shuffling only if ``keys`` is very large."""
    return rows.join(
        with_join_hint(keys, keys.count()), keys.columns, "left_semi"
    ).select(rows.columns)


def prepare_join_sides(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Prepare ``incoming`` and ``stored`` for a join on ``key`` with bounded partition sizes.

    If ``incoming`` is small, its keys are broadcast to prefilter ``stored``. Otherwise both sides are
    co-partitioned by row count. ``incoming`` should be cheap to recompute.
    """
    count = incoming.count()
    if count <= BROADCAST_ROWS:
        return incoming, stored.join(
            F.broadcast(incoming.select(*key)), list(key), "left_semi"
        ).select(stored.columns)
    count += stored.count()
    return repartition_by_row_count(incoming, key, count), repartition_by_row_count(
        stored, key, count
    )


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join ``lookup`` (one row per key), salting the join key to spread hot keys across tasks.

    A lookup row is replicated only for the salts that occur with its key, so rare keys cost nothing
    extra and a hot key needs at most ``NUM_SALT_BUCKETS`` copies. Neither side is ever broadcast.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALT_BUCKETS))
    )
    salted_lookup = (
        salted.select(*key, "_salt").distinct().join(lookup.hint("merge"), list(key))
    )
    return salted.join(salted_lookup.hint("merge"), [*key, "_salt"], "left").drop(
        "_salt"
    )


def explode_dimensions(rows: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    """Emit each row once per dimension, plus once under ('all', 'all') for the grand total.

    ``dimensions`` maps a dimension's name to the column that holds its members. Grouping the result
    by ``dimension`` and ``member`` gives all subtotals from one scan and one pre-aggregated shuffle.
    """
    members = {"all": F.lit("all")} | {
        name: F.col(column) for name, column in dimensions.items()
    }
    pairs = [
        F.struct(F.lit(name).alias("dimension"), value.alias("member"))
        for name, value in members.items()
    ]
    return rows.select(F.inline(F.array(*pairs)), "*")
