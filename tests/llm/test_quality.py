import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    stored,
    add_conflicting_columns,
    words,
)
from tests.support import get_executed_plan
from tillcast.llm import queries
from tillcast.llm.monotone_trees import TreeSettings, fit_forest, sigmoid
from tillcast.llm.quality import OUTPUT_STATISTICS, fit_quality_model, score_quality
from tillcast.session import local_table

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 50 or 2 * n_repeated > len(tokens)
    return [
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    ]


def test_statistics_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "A ",
        "😀é\n",
        "\n",
        "\r\n",
        "\x0b",
        "\x1c",
        " ",
        "#<>",
        "long-word-of-many-bytes ",
    ]
    half_repeated = " ".join([*(f"w{i}" for i in range(30)), *["x y z"] * 10])
    rows = [
        *EDGE_CASE_DOCS,
        (20, half_repeated),
        *((30, "".join(rng.choices(fragments, k=size))) for size in range(200)),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    labels = [{"doc_id": doc_id, "quality": 1} for doc_id in (None, 1, 6, 6, 7)] + [
        {"doc_id": 5, "quality": None}
    ]
    scored_rows = score_quality(
        docs, fit_quality_model(docs, local_table(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert [
            row[name] for name in (*OUTPUT_STATISTICS, "base_failed")
        ] == reference_statistics(row.text)
        assert row.kept != row.base_failed and row["a.b"] == "mine"


def test_held_out_accuracy(spark, data_root):
    docs, labels = (
        read(spark, f"{data_root}/sf0.1")
        for read in (queries.read_documents, queries.read_labels)
    )
    model = fit_quality_model(docs, labels.filter("doc_id % 2 = 0"), max_rows=1_000)
    scored_df = score_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model
    ).select("quality", "quality_score")
    for label in (0, 1):
        assert (
            np.mean(
                [
                    (row.quality_score >= 0.5) == label
                    for row in scored_df.collect()
                    if row.quality == label
                ]
            )
            > 0.9
        )


def test_query_runs_in_one_pass_without_shuffle(spark, corpus):
    result_df = queries.quality_verdicts(spark, corpus)
    texts = {row["doc_id"]: row["text"] for row in stored(corpus)}
    assert {row[0]: list(row[1:7]) for row in result_df.collect()} == {
        doc_id: reference_statistics(texts[doc_id]) for doc_id in texts
    }
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("over_blocks(") == 1
    )


@pytest.fixture(scope="module")
def wavy():
    """Non-monotonic training data: the label trends up with the first feature and down with the second."""
    rng = np.random.default_rng(0)
    features = rng.uniform(-2, 2, (3_000, 3))
    oscillation = np.sin(5 * features[:, :2]).sum(axis=1)
    return features, rng.random(3_000) < sigmoid(
        features @ [1, -1, 0] + oscillation + features[:, 2] ** 2 - 1
    )


@pytest.mark.parametrize("directions", [(1, -1, 0), (0, 0, 0)])
def test_predictions_are_monotonic_only_when_constrained(wavy, directions):
    forest = fit_forest(*wavy, directions, TreeSettings(depth=4))
    assert ((forest.probability(wavy[0]) >= 0.5) == wavy[1]).mean() > 0.72
    for feature, direction in ((0, 1), (1, -1)):
        grid = np.repeat(wavy[0][:100], 80, axis=0)
        grid[:, feature] = np.tile(np.linspace(-2, 2, 80), 100)
        deltas = direction * np.diff(forest.probability(grid).reshape(100, 80))
        assert (deltas >= -1e-12).all() == any(directions)


def test_vectorized_scoring_matches_tree_traversal(wavy):
    forest = fit_forest(*wavy, (1, -1, 0))

    def get_leaf_value(node, row):
        while forest.left[node] != node:
            node = forest.left[node] + (
                row[forest.feature[node]] > forest.threshold[node]
            )
        return forest.value[node]

    expected_logits = [
        forest.base + sum(get_leaf_value(root, row) for root in forest.roots)
        for row in wavy[0][:50]
    ]
    assert forest.probability(wavy[0][:50]) == pytest.approx(
        sigmoid(np.array(expected_logits))
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert score_quality(
        empty_df, fit_quality_model(empty_df, local_table(spark, [], LABELS_SCHEMA))
    ).isEmpty()
