import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_sorted_tuples
from tillcast.llm import hamming_join, queries
from tillcast.llm.components import connected_components
from tillcast.llm.frames import scratch_tables
from tillcast.llm.minhash import MultiIndex, shingle_sets
from tillcast.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tillcast.session import local_table


def shingles(text):
    tokens = [word.encode().lower() for word in words(text)]
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_groups(rows):
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text, *_ in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if doc_id is not None and shingle_set
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 7 * len(x & y) >= 3 * (len(x) + len(y))
    ]
    labels = reference_components(dict(doc_shingles), edges)
    return sorted(
        (
            (doc_id, len(shingle_set), labels[doc_id], doc_id == labels[doc_id])
            for doc_id, shingle_set in doc_shingles
        ),
        key=repr,
    )


def apply_random_edits(text, n_edits, seed):
    tokens, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"new{seed}x{i}"
    return " ".join(tokens)


@pytest.mark.usefixtures("all_keys_hot")
def test_near_duplicate_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hamming_join, "GROUP_DOCUMENTS", 16)
    chain_words = generate_text(1, 700).split()
    threshold_words = [f"w{i}" for i in range(45)]
    passage = generate_text(2, 90)
    texts = [
        *(" ".join(chain_words[start : start + 120]) for start in range(0, 580, 12)),
        *(
            apply_random_edits(generate_text(3, 150), seed % 7, seed)
            for seed in range(120)
        ),
        *(f"{passage} {generate_text(500 + seed, 5 + seed)}" for seed in range(70)),
        *(" ".join(threshold_words[:end]) for end in (44, 34)),
        *(" ".join(reversed(threshold_words[:end])) for end in (45, 34)),
        *("Few Words", "few\twords\n", "few words more", "ÉCOLE", "École", "école"),
    ]
    ids = random.Random(0).sample(range(100, 10_000), len(texts))
    rows = [
        *EDGE_CASE_DOCS,
        (8, generate_text(7, 70)),
        (9, generate_text(8, 60)),
        (10, generate_text(9, 90)),
        *zip(ids, texts),
    ]
    assert collect_sorted_tuples(
        near_duplicate_groups(add_conflicting_columns(documents(spark, rows)))
    ) == brute_force_groups(rows)


def test_query_matches_reference_sql(spark, corpus):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
    assert_same_rows(
        queries.near_duplicates(spark, corpus),
        pa.table(connection.sql(queries.NEAR_DUPLICATES_SQL)),
    )


def test_hamming_join_returns_each_unconnected_pair_within_radius_once(
    spark, monkeypatch
):
    monkeypatch.setattr(hamming_join, "GROUP_DOCUMENTS", 8)
    index = MultiIndex(chunks=3, chunk_size=4, chunk_errors=1, bits=2)
    signatures = (
        np.random.default_rng(0)
        .choice(4, (200, index.size), p=[0.55, 0.15, 0.15, 0.15])
        .astype("<u2")
    )
    records = [
        {"doc_id": i, "n_shingles": 9, "signature": signature.tobytes()}
        for i, signature in enumerate(signatures)
    ]
    with scratch_tables() as materialize:
        signatures_df = materialize(
            local_table(
                spark, records, "doc_id long, n_shingles long, signature binary"
            )
        )
        components_df = local_table(
            spark,
            [{"high": node, "low": 0} for node in range(1, 80)],
            "high long, low long",
        )
        join = hamming_join.HammingJoin(signatures_df, index, 0.75, materialize)
        rows = join.remaining_pairs(
            components_df, lambda ids_df: ids_df.selectExpr("doc_id", "9L AS shareable")
        ).collect()
    close_pairs = [
        (a, b)
        for a, b in combinations(range(200), 2)
        if (signatures[a] != signatures[b]).sum() <= index.radius
    ]
    actual_pairs = sorted(
        tuple(sorted((row.doc_id, other_id)))
        for row in rows
        for other_id in row.partners
    )
    assert actual_pairs == [(a, b) for a, b in close_pairs if b >= 80]


def test_documents_sharing_only_a_quoted_passage_are_not_compared(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("compared")

    monkeypatch.setattr(hamming_join, "GROUP_DOCUMENTS", 0.5)
    monkeypatch.setattr(hamming_join, "_close_pairs", fail_if_called)
    docs = documents(
        spark,
        [
            f"{generate_text(0, 100)} {generate_text(seed, 50)}"
            for seed in range(1, 300)
        ],
    )
    assert near_duplicate_groups(docs).filter("kept").count() == 299


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(8, 6, 2, 4), MultiIndex(10, 3, 0, 1)]
)
def test_signatures_within_radius_always_share_a_key(index):
    rng = np.random.default_rng(1)
    signatures = rng.integers(2**index.bits, size=(300, index.size), dtype=np.uint16)
    errors = np.tile(
        np.arange(index.chunk_size) <= index.chunk_errors, (300, index.chunks)
    )
    assert not (index.keys(signatures) == index.keys(signatures ^ errors)).any()
    errors[np.arange(300), rng.integers(index.chunks, size=300) * index.chunk_size] = (
        False
    )
    assert (errors.sum(axis=1) == index.radius).all()
    assert (index.keys(signatures) == index.keys(signatures ^ errors)).any(axis=1).all()


def test_signature_distances_at_threshold_are_binomial():
    index = MultiIndex()
    texts = [[f"{seed}w{i}" for i in range(84)] for seed in range(3_000)]
    left, right = (
        index.unpack(
            index.sign(
                *shingle_sets(pa.array([" ".join(text[:end]) for text in texts]), 5)
            )
        )
        for end in (84, 64)
    )
    distances = (left != right).sum(axis=1)
    assert (distances.mean(), distances.var()) == (
        pytest.approx(40, rel=0.02),
        pytest.approx(30, rel=0.15),
    )
    assert distances.max() <= index.radius
    assert index.miss_probability(0.75) < 2.5e-5 and index.miss_probability(0.8) < 6e-9


@pytest.mark.usefixtures("all_keys_hot")
def test_connected_components_match_reference_on_path_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(5_000), 400)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], node) for node in nodes[101:300]),
        (nodes[300], nodes[301]),
    ]
    with scratch_tables() as materialize:
        edges_df = local_table(
            spark,
            [{"high": max(edge), "low": min(edge)} for edge in edges * 2],
            "high long, low long",
        )
        actual = collect_sorted_tuples(connected_components(edges_df, materialize))
    expected = [
        (node, root)
        for node, root in reference_components(nodes, edges).items()
        if node != root
    ]
    assert actual == sorted(expected, key=repr)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = add_conflicting_columns(
        documents(
            spark,
            [
                *EDGE_CASE_DOCS[:-1],
                (0, generate_text(7, 70).upper()),
                (30, generate_text(6, 80) + " more"),
            ],
        )
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduped_df.collect()), key=repr) == [
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        None,
        None,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
