"""Global row numbering without a single-partition sort."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import local_table, materialize


def add_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``: a zero-based row number sorted by ``order``, restarting for each ``within`` group.

    Rows are range-partitioned and numbered per partition. Only the row count and first id per partition
    and group are collected to compute offsets, so ``within`` should have low cardinality.
    """
    keys = [*within, *order]
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = materialize(
        ordered.withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = ordered.groupBy("_range", *within).agg(
        F.min("_id").alias("_shift"), F.count("*").alias("_rows")
    )

    offsets, running_counts = [], Counter()
    for stats in sorted(partition_stats.collect(), key=lambda row: row["_shift"]):
        group = tuple(stats[column] for column in within)
        offsets.append(
            stats.asDict() | {"_shift": running_counts[group] - stats["_shift"]}
        )
        running_counts[group] += stats["_rows"]

    offset_lookup = F.broadcast(
        local_table(df.sparkSession, offsets, partition_stats.schema)
    )
    joined = ordered.join(offset_lookup, ["_range", *within])
    return joined.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )
