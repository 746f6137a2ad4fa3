"""Deduplicate runs of lines across a corpus using a suffix array of line ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    Materializer,
    attach,
    document_key,
    let,
    salted_join,
    scratch_tables,
)
from tillcast.llm.suffix_array import lcp_intervals, assign_ranks, suffix_array
from tillcast.session import stage

MIN_LINES = 2
MIN_CHARS = 100


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _find_repeated_sequences(
    docs: DataFrame, min_chars: int, materialize: Materializer
) -> DataFrame:
    """Return the lines that occur more than once, as symbols for :func:`suffix_array`.

    A repeated run cannot contain a unique line, so unique lines act as sequence boundaries.
    """
    fingerprints = F.transform(
        F.filter(F.split("text", "\n"), _is_non_blank),
        lambda line: F.struct(
            F.xxhash64(line).alias("hash"),
            F.hash(line).alias("check"),
            (F.length(line) >= min_chars).alias("long"),
        ),
    )
    lines = docs.select(*document_key(), fingerprints.alias("lines"))
    lines = lines.select(
        *DOCUMENT_KEY_COLUMNS, F.posexplode_outer("lines").alias("offset", "line")
    )
    lines = materialize(
        lines.filter(F.col("offset").isNotNull()).select(
            *DOCUMENT_KEY_COLUMNS, "offset", "line.*"
        )
    )

    hash_columns = ["hash", "check"]
    line_ids = materialize(
        assign_ranks(
            lines.groupBy(hash_columns).count().filter("count > 1"), hash_columns
        )
    )
    repeated_lines = (
        salted_join(lines, line_ids, hash_columns)
        .drop(*hash_columns, "count")
        .distinct()
    )

    sequence_id = F.col("offset") - F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("offset")
    )
    sequence_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "stretch")
    length_columns = {
        "length": F.count("*").over(sequence_window),
        "left": F.max("offset").over(sequence_window) - F.col("offset") + 1,
    }
    return (
        repeated_lines.withColumn("stretch", sequence_id)
        .withColumns(length_columns)
        .drop("stretch")
    )


def _find_duplicate_runs(
    suffixes: DataFrame, min_lines: int, materialize: Materializer
) -> DataFrame:
    """Return the runs (``offset`` to ``end``) that also start earlier in the corpus.

    Every member of an LCP interval except the earliest is a duplicate. If a member's predecessor in the
    suffix array is an earlier occurrence, its run extends to the end of their common prefix.
    """
    position = F.struct(*DOCUMENT_KEY_COLUMNS, "offset")
    intervals = lcp_intervals(suffixes, sorted({1, min_lines})).filter(
        (F.col("depth") == min_lines) | F.col("long")
    )
    length = F.greatest(
        "depth",
        F.when(
            (F.col("previous") < position) & (F.col("common") >= min_lines),
            F.col("common"),
        ),
    )
    members = materialize(
        intervals.select(
            "depth",
            "interval",
            *DOCUMENT_KEY_COLUMNS,
            "offset",
            (F.col("offset") + length).alias("end")
        )
    )
    first_occurrences = members.groupBy("depth", "interval").agg(
        F.min(position).alias("original"), F.count("*").alias("count")
    )
    occurrences = salted_join(
        members,
        materialize(first_occurrences.filter("count > 1")),
        ["depth", "interval"],
    )
    return occurrences.filter(position > F.col("original")).select(
        *DOCUMENT_KEY_COLUMNS, "offset", "end"
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping runs into a sorted ``removed_runs`` array per document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("offset", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = F.count_if("after_gap").over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = runs.withColumn("after_gap", F.col("offset") > prev_max_end).withColumn(
        "run", run_id
    )
    merged = numbered.groupBy(*DOCUMENT_KEY_COLUMNS, "run").agg(
        F.min("offset").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed_runs")
    )


def _remove_runs(lines: Column, runs: Column) -> Column:
    def get_remaining_lines(indices: Column) -> Column:
        starts = F.array_prepend(
            F.transform(runs, lambda run: indices[run["end"] - 1] + 1), 0
        )
        ends = F.array_append(
            F.transform(runs, lambda run: indices[run["start"]]), F.size(lines)
        )
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    non_blank_indices = F.array_compact(
        F.transform(lines, lambda line, i: F.when(_is_non_blank(line), i))
    )
    return F.array_join(let(non_blank_indices, get_remaining_lines), "\n")


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove from ``text`` every run of lines that also starts earlier, ordered by ``doc_id`` and then by line.

    A run qualifies if it has at least ``min_lines`` lines or is a single line of at least ``min_chars``
    characters, so isolated short lines such as greetings are kept. The first occurrence is always kept.
    Lines are split on line feeds and compared by a 96-bit hash. Blank lines neither count toward a run nor
    break it, and are removed only when inside one.

    Adds or replaces ``removed_runs``: the ``start`` and exclusive ``end`` of each maximal removed run, as
    zero-based indices of non-blank lines. All rows and other columns are preserved, even if the resulting
    text is empty.

    Null and empty texts are unchanged, and long texts are not truncated. Null ids sort last. Different
    texts with the same id are ordered by hash. Rows with the same id and text are treated as one document
    and get the same result. Empty input produces empty output.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    # Only isolated lines can be filtered out early, because the suffix array needs complete sequences.
    min_sequence_length = min(min_lines, 2)
    with scratch_tables() as materialize:
        symbols = _find_repeated_sequences(docs, min_chars, materialize).filter(
            (F.col("length") >= min_sequence_length) | F.col("long")
        )
        suffixes = suffix_array(materialize(symbols), DOCUMENT_KEY_COLUMNS, materialize)
        removed_runs = stage(
            _merge_runs(_find_duplicate_runs(suffixes, min_lines, materialize))
        )

    runs = F.col("removed_runs")
    deduplicated_text = let(
        F.split("text", "\n"), lambda lines: _remove_runs(lines, runs)
    )
    return attach(docs, removed_runs, "removed_runs").withColumns(
        {
            "text": F.when(runs.isNull(), F.col("text")).otherwise(deduplicated_text),
            "removed_runs": F.coalesce(runs, F.array()),
        }
    )
