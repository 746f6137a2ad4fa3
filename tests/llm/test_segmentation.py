import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    stored,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_tuples
from tillcast.llm import queries
from tillcast.llm.segmentation import decode, sample_segmentations
from tillcast.llm.token_counts import count_tokens
from tillcast.llm.vocabulary import default_model_path


@pytest.fixture(scope="module")
def pieces(vocabulary):
    return {
        vocabulary.pieces[token].as_py().decode(): token
        for token in vocabulary.ordinary.tolist()
    }


def steps(text, start, pieces, vocabulary):
    """Return the lattice edges from ``start`` as (end, token ids), using byte fallback if no piece matches."""
    ends = range(start + 1, min(start + 16, len(text)) + 1)
    edges = [
        (end, [pieces[text[start:end]]]) for end in ends if text[start:end] in pieces
    ]
    return edges or [
        (start + 1, vocabulary.byte_ids[list(text[start].encode())].tolist())
    ]


def all_segmentations(text, pieces, vocabulary, alpha):
    def segment_from(start):
        if start == len(text):
            return [()]
        return [
            (*tokens, *suffix)
            for end, tokens in steps(text, start, pieces, vocabulary)
            for suffix in segment_from(end)
        ]

    weights = {
        tokens: math.exp(alpha * vocabulary.scores[list(tokens)].sum())
        for tokens in segment_from(0)
    }
    return {
        tokens: weight / sum(weights.values()) for tokens, weight in weights.items()
    }


def test_short_text_yields_every_segmentation_once(spark, vocabulary, pieces):
    exact_probs = all_segmentations(" the  a😀", pieces, vocabulary, 0.5)
    rows = sample_segmentations(
        documents(spark, ["the  a😀"]), vocabulary, samples=len(exact_probs) + 5
    ).collect()
    assert len(rows) == len(exact_probs) > 20
    assert {
        tuple(row.token_ids): math.exp(row.log_probability) for row in rows
    } == pytest.approx(exact_probs)
    assert all(row.log_inclusion == 0 for row in rows)
    assert [row.perturbed_score for row in rows] == sorted(
        (row.perturbed_score for row in rows), reverse=True
    )


def test_samples_without_replacement_and_inclusion_weighting_is_unbiased(
    spark, vocabulary, pieces
):
    n_draws = 8_000
    exact_probs = all_segmentations(" and on", pieces, vocabulary, 0.1)
    rows = sample_segmentations(
        documents(spark, ["and on"] * n_draws), vocabulary, samples=2, alpha=0.1
    ).collect()
    first_counts, second_counts = (
        Counter(tuple(row.token_ids) for row in rows if row.sample == i) for i in (0, 1)
    )
    estimated_probs = defaultdict(float)
    for row in rows:
        estimated_probs[tuple(row.token_ids)] += (
            math.exp(row.log_probability - row.log_inclusion) / n_draws
        )
    for tokens, prob in exact_probs.items():
        second_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_tokens, first_prob in exact_probs.items()
            if first_tokens != tokens
        )
        assert first_counts[tokens] / n_draws == pytest.approx(
            prob, abs=4.5 * math.sqrt(prob / n_draws)
        )
        assert second_counts[tokens] / n_draws == pytest.approx(
            second_prob, abs=4.5 * math.sqrt(second_prob / n_draws)
        )
        assert estimated_probs[tokens] == pytest.approx(
            prob, abs=6 * math.sqrt(prob / n_draws)
        )


def test_edge_case_texts_round_trip(spark, vocabulary, pieces):
    encoded_df = sample_segmentations(
        add_conflicting_columns(documents(spark, EDGE_CASE_DOCS)), vocabulary
    )
    actual = encoded_df.select(
        "doc_id", decode("token_ids", vocabulary), "round_trip"
    ).collect()
    n_segmentations = {
        text: len(all_segmentations(f" {text or ''}", pieces, vocabulary, 0))
        for _, text, _ in EDGE_CASE_DOCS[:5]
    }
    expected = [
        (doc_id, text, True)
        for doc_id, text, _ in EDGE_CASE_DOCS
        for _ in range(min(n_segmentations.get(text, 3), 3))
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_token_ids_are_interoperable_with_sentencepiece(spark, vocabulary, corpus):
    model = SentencePieceProcessor(model_file=default_model_path())
    texts = {row["doc_id"]: row["text"] for row in stored(corpus)}
    rows = queries.sampled_segmentations(spark, corpus).toArrow().to_pylist()
    assert {row["doc_id"] for row in rows} == set(texts)
    assert len({(row["doc_id"], *row["token_ids"]) for row in rows}) == len(rows)
    assert all(model.decode(row["token_ids"]) == texts[row["doc_id"]] for row in rows)

    sequences = [
        [1, *model.encode("Grüße,  世界\n"), 2],
        [None, 10**6],
        [int(vocabulary.byte_ids[0xC3])],
        [],
        None,
    ]
    decoded_df = spark.createDataFrame(
        [(ids,) for ids in sequences], "ids array<int>"
    ).select(decode("ids", vocabulary))
    assert [row[0] for row in decoded_df.collect()] == [
        "Grüße,  世界\n",
        "��",
        "�",
        "",
        None,
    ]


def test_samples_depend_on_doc_id_and_seed_but_not_partitioning(spark, vocabulary):
    def collect_samples(docs, seed=0):
        return collect_sorted_tuples(
            sample_segmentations(docs, vocabulary, seed=seed).select(
                "doc_id", "sample", "token_ids"
            )
        )

    docs = documents(spark, [generate_text(i % 10, 40) for i in range(30)])
    baseline = collect_samples(docs.coalesce(1))
    assert (
        baseline
        == collect_samples(docs.repartition(7))
        != collect_samples(docs, seed=1)
    )
    assert len({tuple(tokens) for *_, tokens in baseline}) == 90


def viterbi(text, pieces, vocabulary):
    """Return the best segmentation's token count and score, and the log-sum-exp of all segmentation scores."""
    text = f" {text}" if text else ""
    best, log_forward = {0: (0.0, 0)}, {0: 0.0}
    for start in filter(log_forward.__contains__, range(len(text))):
        for end, tokens in steps(text, start, pieces, vocabulary):
            score = sum(vocabulary.scores[token] for token in tokens)
            (prefix_score, prefix_count), (best_score, best_count) = best[
                start
            ], best.get(end, (-math.inf, 0))
            if (
                prefix_score + score > best_score + 1e-7
                or prefix_score + score > best_score - 1e-7
                and prefix_count + len(tokens) < best_count
            ):
                best[end] = prefix_score + score, prefix_count + len(tokens)
            log_forward[end] = np.logaddexp(
                log_forward.get(end, -math.inf), log_forward[start] + score
            )
    return best[len(text)][1], best[len(text)][0], log_forward[len(text)]


def test_token_counts_match_full_text_viterbi(spark, vocabulary, pieces, corpus):
    rows = [
        *EDGE_CASE_DOCS,
        (20, "x" * 3_000 + " " * 40 + "});\r\n"),
        *((21, row["text"]) for row in stored(corpus)[:20]),
    ]
    actual = count_tokens(
        add_conflicting_columns(documents(spark, rows)), vocabulary
    ).collect()
    assert len(actual) == len(rows) and {row["a.b"] for row in actual} == {"mine"}
    for row in actual:
        n_tokens, best_score, log_likelihood = viterbi(row.text, pieces, vocabulary)
        assert (row.n_tokens, row.best_score, row.log_likelihood) == (
            n_tokens,
            pytest.approx(best_score),
            pytest.approx(log_likelihood),
        )


def test_token_counts_approximate_sentencepiece_counts(spark, corpus):
    counts_df = queries.token_counts(spark, corpus)
    reference_ids = SentencePieceProcessor(model_file=default_model_path()).encode(
        [row["text"] for row in stored(corpus)]
    )
    assert counts_df.agg(F.sum("n_tokens")).first()[0] == pytest.approx(
        sum(map(len, reference_ids)), rel=0.03
    )
    assert (
        "Exchange" not in get_executed_plan(counts_df)
        and get_executed_plan(counts_df).count("counts(text") == 1
    )


def test_handles_empty_input(spark, vocabulary):
    assert sample_segmentations(documents(spark, []), vocabulary).isEmpty()
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()
