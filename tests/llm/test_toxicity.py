"""The insults and threats in these tests are synthetic."""

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    stored,
    add_conflicting_columns,
)
from tests.support import frame, get_executed_plan
from tillcast.llm import queries
from tillcast.llm.classifier_chain import TermMatrix, fit_chain, predict_chain
from tillcast.llm.toxicity import fit_toxicity_model, score_toxicity
from tillcast.session import local_table

LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def fit_and_predict(matrix, labels):
    term_matrix = TermMatrix(*np.nonzero(matrix), np.ones(matrix.sum()), len(matrix))
    classifiers, out_of_fold = fit_chain(
        term_matrix,
        labels,
        np.arange(len(matrix)) % 3,
        np.ones((4, matrix.shape[1]), bool),
    )
    return classifiers, out_of_fold, predict_chain(classifiers, term_matrix)


def test_chained_classifier_uses_earlier_predictions():
    matrix = np.random.default_rng(0).random((1_500, 60)) < 0.006
    label_a = matrix[:, :30].any(axis=1)
    label_b = matrix[:, 30:].any(axis=1)
    classifiers, out_of_fold, _ = fit_and_predict(
        matrix, np.column_stack([label_a, label_b, label_a | label_b])
    )
    assert (classifiers[-1].chain_weights > 3).all()
    assert ((out_of_fold[:, -1] > 0.5) == (label_a | label_b)).mean() > 0.99


def test_overfitted_classifier_gets_low_chain_weight():
    labels = np.random.default_rng(1).random(300) < 0.2
    classifiers, out_of_fold, in_sample = fit_and_predict(
        np.eye(300, dtype=bool), np.column_stack([labels, labels])
    )
    assert in_sample[labels, 0].mean() > in_sample[~labels, 0].mean() + 0.2
    assert abs(out_of_fold[labels, 0].mean() - out_of_fold[~labels, 0].mean()) < 0.02
    assert classifiers[1].chain_weights[0] < 0.1


def test_held_out_accuracy(spark, data_root):
    docs, labels = (
        read(spark, f"{data_root}/sf0.1")
        for read in (queries.read_documents, queries.read_labels)
    )
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    model = fit_toxicity_model(docs.filter(~is_held_out), labels)
    scores = frame(
        score_toxicity(docs.filter(is_held_out).join(labels, "doc_id"), model).select(
            "toxic", "kept"
        )
    )
    assert (
        scores.kept[scores.toxic == 1].mean() < 0.1
        and scores.kept[scores.toxic == 0].mean() > 0.99
    )


def test_distinguishes_high_term_frequency_from_incidental_mentions(spark):
    def make_text(seed, toxic):
        return f"{generate_text(seed, 40 if toxic else 1_500)} rats and rats"

    train_docs = [(i, make_text(i, i % 3 == 0)) for i in range(120)]
    labels = [{"doc_id": i, "toxic": int(i % 3 == 0)} for i in range(120)]
    model = fit_toxicity_model(
        documents(spark, train_docs),
        local_table(spark, labels, LABELS_SCHEMA),
        seeds={},
    )
    test_df = documents(
        spark,
        [make_text(500, True), make_text(501, False), f"{generate_text(502, 40)} rats"],
    )
    assert [
        row.kept for row in score_toxicity(test_df, model).orderBy("doc_id").collect()
    ] == [False, True, True]


def test_scores_labelled_categories_and_handles_edge_case_rows(spark):
    suffixes = ["", "", "", " You “NITWIT”!", " I will wallop you."]
    train_docs = [(100 + i, generate_text(i, 30) + suffixes[i % 5]) for i in range(300)]
    labels = [
        {
            "doc_id": doc_id,
            "insult": int("NITWIT" in text),
            "threat": int("wallop" in text),
            "toxic": int(doc_id % 5 > 2),
        }
        for doc_id, text in train_docs
    ]
    labels += [
        labels[3] | overrides
        for overrides in (
            {},
            {"doc_id": None},
            {"doc_id": 1},
            {"doc_id": 6, "toxic": None},
        )
    ]
    toxic_docs = [
        (20, f"{EDGE_CASE_DOCS[-1][1]} you nitwit"),
        (21, "i will WALLOP you"),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_DOCS, *toxic_docs, *train_docs])
    )
    model = fit_toxicity_model(
        docs,
        local_table(spark, labels, LABELS_SCHEMA),
        ("insult", "threat", "toxic"),
        seeds={},
    )
    assert min(model.held_out_accuracy.values()) > 0.99

    rows = score_toxicity(
        docs.filter(F.coalesce("doc_id", F.lit(0)) < 100), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCS) + 2 and {row["a.b"] for row in rows} == {
        "mine"
    }
    assert {
        row.doc_id: (row.p_insult > 0.5, row.p_threat > 0.5)
        for row in rows
        if not row.kept
    } == {
        20: (True, False),
        21: (False, True),
    }


def test_query_scores_every_document_in_one_pass(spark, corpus):
    scores = queries.toxicity_scores(spark, corpus)
    kept_by_doc_id = {row.doc_id: row.kept for row in scores.collect()}
    assert len(kept_by_doc_id) == len(stored(corpus))
    assert (
        np.mean(
            [
                kept_by_doc_id[row["doc_id"]] != row["toxic"]
                for row in stored(corpus, "labels")
            ]
        )
        > 0.95
    )
    assert (
        "Exchange" not in get_executed_plan(scores)
        and get_executed_plan(scores).count("over_blocks(") == 1
    )


def test_model_without_labels_keeps_all_documents(spark):
    model = fit_toxicity_model(
        documents(spark, []), local_table(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()
    assert all(
        row.kept
        for row in score_toxicity(documents(spark, EDGE_CASE_DOCS), model).collect()
    )
