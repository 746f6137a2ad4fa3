import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    stored,
    add_conflicting_columns,
    words,
)
from tests.support import get_executed_plan, collect_sorted_tuples
from tillcast.llm import queries
from tillcast.llm.mixing import mix_sources


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = [source for source in sources if source not in capped]
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_query_meets_redistributed_targets(spark, corpus):
    sizes = Counter()
    sampled_sizes = Counter()
    sum_squares = Counter()
    for row in stored(corpus):
        sizes[row["source"]] += len(words(row["text"]))
    mixed_df = queries.source_mix(spark, corpus)
    targets = reference_targets(sizes)
    rows = mixed_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (row["doc_id"], len(words(row["text"]))) for row in stored(corpus)
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.copies <= 2 and abs(row.copies - row.target / row.source_size) < 1
        sampled_sizes[row.source] += row.taken
        sum_squares[row.source] += row["size"] ** 2
    assert all(
        abs(sampled_sizes[source] - targets[source])
        <= 2 * math.sqrt(sum_squares[source])
        for source in sizes
    )
    assert "Python" not in get_executed_plan(mixed_df)


def test_extra_copy_is_sampled_at_fractional_rate_regardless_of_partitioning(spark):
    source = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, "unwanted")
    docs = (
        spark.range(30_000)
        .withColumn("source", source)
        .selectExpr("id AS doc_id", "'two words' AS text", "source")
    )

    def run_mix(df, seed=0):
        mixed_df = mix_sources(
            df, {"hot": 9, None: 1}, volume=1.0, max_epochs=4, seed=seed
        )
        return mixed_df.select("source", "copy", "doc_id")

    counts = Counter(row[:2] for row in collect_sorted_tuples(run_mix(docs)))
    expected = {
        ("hot", 0): 10_000,
        ("hot", 1): 10_000,
        ("hot", 2): 7_000,
        (None, 0): 3_000,
    }
    assert counts == pytest.approx(expected, abs=200)
    assert (
        collect_sorted_tuples(run_mix(docs))
        == collect_sorted_tuples(run_mix(docs.repartition(5)))
        != collect_sorted_tuples(run_mix(docs, seed=1))
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (20, "a b", "Zeitung"),
        (21, "a b", "😀"),
        (22, "a b", "￿"),
        (23, None, "silent"),
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    mixed_rows = mix_sources(
        add_conflicting_columns(documents(spark, rows)), keep_unused=True
    ).collect()
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(
        reference_targets(sizes)
    )
    assert Counter(
        (row.doc_id, row.text, row.source) for row in mixed_rows if not row["copy"]
    ) == Counter(rows)
    assert {(row["row"], row.copies, row["a.b"]) for row in mixed_rows} == {
        ("mine", "mine", "mine")
    }

    copy_indices = defaultdict(list)
    for row in mixed_rows:
        copy_indices[row.doc_id].append(row["copy"])
    assert sorted(copy_indices[6]) == [0, 0, 1, 1] and copy_indices[23] == [None]


def test_sources_are_capped_at_max_epochs_when_volume_is_unreachable(spark):
    mixed_df = mix_sources(
        documents(spark, [(1, "a b", "x"), (2, "c", "y")]), volume=10
    )
    assert collect_sorted_tuples(mixed_df.select("doc_id", "copy")) == [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]


def test_handles_empty_input(spark):
    assert mix_sources(documents(spark, [])).isEmpty()
