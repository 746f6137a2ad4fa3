"""Suffix array and longest common prefix (LCP) construction over many sequences, by distributed prefix doubling.

A rank (the ``name`` column) orders and identifies a prefix of a given length. Concatenating the ranks of adjacent
prefixes gives a sort key for a prefix twice as long (Manber and Myers 1993). Each sort here doubles twice by
combining four ranks, which halves the shuffles (Dementiev et al. 2008). Fully ranked sequences are excluded from
later sorts. To avoid skew, every sort splits equal keys or aggregates them first, and joins salt frequent ranks.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.frames import Materializer, salted_join

PREFIX_GROWTH_FACTOR = 4
END_SENTINEL = -1


def assign_ranks(
    distinct_df: DataFrame, sort_keys: Sequence[Column | str]
) -> DataFrame:
    """Add an increasing, non-consecutive rank ``name`` in the given total order. Materialize the result before use."""
    sorted_df = distinct_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_df.withColumn("name", F.monotonically_increasing_id())


def _rank_prefixes(
    symbols: DataFrame, key_columns: Sequence[str], materialize: Materializer
) -> tuple[DataFrame, list[DataFrame]]:
    """Rank each suffix's prefixes of 1, 4, 16, ... symbols in ``names``; also return each level's component ranks."""
    part_columns = [f"part_{i}" for i in range(PREFIX_GROWTH_FACTOR)]
    offset_window = Window.partitionBy(*key_columns).orderBy("offset")
    suffixes = symbols.withColumn("names", F.array("name"))
    columns = suffixes.columns
    max_length = symbols.agg(F.max("length")).first()[0] or 0
    finished, rank_tables = [], []
    for prefix_len in (PREFIX_GROWTH_FACTOR**level for level in count()):
        finished.append(suffixes.filter(F.col("length") <= prefix_len))
        if max_length <= prefix_len:
            return reduce(DataFrame.unionByName, finished).drop("name"), rank_tables
        lead_ranks = {
            part: F.when(
                F.col("left") > i * prefix_len,
                F.lead("name", i * prefix_len).over(offset_window),
            ).otherwise(END_SENTINEL)
            for i, part in enumerate(part_columns)
        }
        extended = materialize(
            suffixes.filter(F.col("length") > prefix_len)
            .withColumns(lead_ranks)
            .drop("name")
        )
        rank_tables.append(
            materialize(
                assign_ranks(extended.groupBy(part_columns).count(), part_columns)
            )
        )
        ranks = F.when(
            F.col("left") > prefix_len, F.array_append("names", F.col("name"))
        ).otherwise(F.col("names"))
        suffixes = (
            salted_join(extended, rank_tables[-1], part_columns)
            .withColumn("names", ranks)
            .select(columns)
        )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the common prefix length of two arrays, or null if one is a prefix of the other."""
    return (
        F.nullif(
            F.array_position(F.zip_with(left, right, lambda a, b: a == b), False),
            F.lit(0),
        ).cast("int")
        - 1
    )


def _compute_lcp(pairs: DataFrame, rank_tables: list[DataFrame]) -> DataFrame:
    """Compute the LCP length ``common`` for pairs that first differ in the ranks ``own`` and ``other`` at ``level``.

    The matching leading components of those ranks add to the length. The first mismatched components are
    ranks at the level below, where the comparison repeats.
    """
    pending = pairs.filter(F.lit(False))
    for level, rank_table in reversed(list(enumerate(rank_tables, 1))):
        parts = F.array(*rank_table.drop("name", "count").columns)
        level_pairs = pending.unionByName(pairs.filter(F.col("level") == level))
        for side in ("own", "other"):
            # End-of-sequence sentinels match no rank, so give each a unique join key to avoid skew.
            level_pairs = level_pairs.withColumn(
                side, F.expr(f"IF({side} >= 0, {side}, {END_SENTINEL} - place)")
            )
            lookup = rank_table.select(
                F.col("name").alias(side), parts.alias(f"{side}_parts"), "count"
            )
            level_pairs = salted_join(level_pairs, lookup, [side], "left").drop("count")
        n_matching = _common_prefix_length(F.col("own_parts"), F.col("other_parts"))
        updates = {
            side: F.get(f"{side}_parts", n_matching) for side in ("own", "other")
        }
        updates["common"] = F.col("common") + F.coalesce(
            n_matching, F.lit(0)
        ) * PREFIX_GROWTH_FACTOR ** (level - 1)
        pending = level_pairs.withColumns(updates).select(pairs.columns)
    return pending.unionByName(pairs.filter(F.col("level") == 0)).drop(
        "level", "own", "other"
    )


def suffix_array(
    symbols: DataFrame, key_columns: Sequence[str], materialize: Materializer
) -> DataFrame:
    """Sort the suffixes of all sequences, breaking ties by key and offset.

    ``symbols`` is a materialized table with one row per symbol: its ``key_columns``, its ``offset`` within that key,
    its non-negative rank ``name``, its sequence's ``length`` and the length ``left`` of the suffix starting there.
    A key may have several sequences, each with consecutive offsets.

    Adds ``place``, the zero-based position in the suffix array, and ``block``, the range partition containing it.
    ``previous`` is the key and offset of the preceding suffix, and ``common`` is the LCP length with that suffix.
    """
    suffixes, rank_tables = _rank_prefixes(symbols, key_columns, materialize)
    ranked = assign_ranks(
        materialize(suffixes), [F.col("names")[0], "names", *key_columns, "offset"]
    )
    ranked = materialize(ranked.withColumn("block", F.spark_partition_id()))

    block_stats = ranked.groupBy("block").agg(
        F.count("*").alias("rows"), F.min("name").alias("first")
    )
    shift = F.sum("rows").over(Window.orderBy("block")) - F.col("rows") - F.col("first")
    indexed = ranked.join(
        F.broadcast(block_stats.select("block", shift.alias("shift"))), "block"
    )
    indexed = indexed.withColumn("place", F.col("name") + F.col("shift")).drop(
        "name", "shift"
    )

    predecessors = indexed.select(
        (F.col("place") + 1).alias("place"),
        F.struct(*key_columns, "offset").alias("previous"),
        F.col("names").alias("previous_names"),
        F.col("left").alias("previous_left"),
    )
    mismatch_level = _common_prefix_length(F.col("names"), F.col("previous_names"))
    min_length = F.least("left", F.coalesce("previous_left", F.lit(0)))
    pairs = indexed.join(predecessors.hint("merge"), "place", "left").withColumns(
        {
            "common": F.when(mismatch_level.isNull(), min_length).otherwise(0),
            "level": F.coalesce(mismatch_level, F.lit(0)),
            "own": F.get("names", mismatch_level),
            "other": F.get("previous_names", mismatch_level),
        }
    )
    return materialize(
        _compute_lcp(
            materialize(pairs.drop("names", "previous_names", "previous_left")),
            rank_tables,
        )
    )


def lcp_intervals(suffixes: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Return one row per suffix and ``depth`` up to its length, with the start position of its LCP ``interval``.

    An interval is a range of the suffix array whose suffixes share their first ``depth`` symbols. It can be of any
    size, so each block is scanned independently, and a table with one row per block carries over open intervals.
    """
    interval_starts = {
        f"open_{depth}": F.when(F.col("common") < depth, F.col("place"))
        for depth in depths
    }
    last_starts = suffixes.groupBy("block").agg(
        *(F.max(start).alias(name) for name, start in interval_starts.items())
    )
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried_starts = last_starts.withColumns(
        {name: F.max(name).over(preceding_blocks) for name in interval_starts}
    )

    running_window = (
        Window.partitionBy("block")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = suffixes.join(F.broadcast(carried_starts), "block").withColumns(
        {
            name: F.coalesce(F.max(start).over(running_window), name)
            for name, start in interval_starts.items()
        }
    )
    intervals = [
        F.struct(F.lit(depth).alias("depth"), F.col(f"open_{depth}").alias("interval"))
        for depth in depths
    ]
    return forward_filled.select(
        *suffixes.columns, F.inline(F.array(*intervals))
    ).filter("left >= depth")
