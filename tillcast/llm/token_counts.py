"""Unigram token counts, computed by dynamic programming over a trie shared between pre-tokens."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.lattice import Lattice, LatticeBuilder
from tillcast.llm.texts import (
    as_struct,
    iter_block_slices,
    group_sums,
    with_struct_fields,
)
from tillcast.llm.vocabulary import Vocabulary

COUNTS_SCHEMA = (
    "n_pre_tokens long, n_tokens long, best_score double, log_likelihood double"
)
TRIE_BYTES = 8 << 20

# Floating-point sums depend on summation order, so scores within this tolerance count as a tie.
_TIE_TOLERANCE = 1e-9


def forward_scores(
    lattice: Lattice, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Viterbi token count, Viterbi score and marginal log-likelihood of each trie node's prefix."""
    token_counts = np.zeros(lattice.n_nodes, np.int64)
    best_scores = np.zeros(lattice.n_nodes)
    log_likelihoods = np.zeros(lattice.n_nodes)
    edge_scores = scores[lattice.piece]
    for nodes, edges, group_starts in lattice.by_depth():
        start = lattice.start[edges]
        path_scores = best_scores[start] + edge_scores[edges]
        best_scores[nodes] = np.maximum.reduceat(path_scores, group_starts)
        is_best = path_scores >= best_scores[lattice.end[edges]] - _TIE_TOLERANCE
        token_counts[nodes] = 1 + np.minimum.reduceat(
            np.where(is_best, token_counts[start], lattice.n_nodes), group_starts
        )
        log_likelihoods[nodes] = np.logaddexp.reduceat(
            log_likelihoods[start] + edge_scores[edges], group_starts
        )
    return token_counts, best_scores, log_likelihoods


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the tokens in the most likely segmentation of each full text, without materializing the tokens.

    Each task builds a trie of the distinct pre-tokens in ``TRIE_BYTES`` of text at a time, and scores every
    shared prefix once. Document totals are the sums of the values at its pre-tokens' terminal nodes. No shuffle
    is required, so frequent words and large groups of duplicates only make it faster.

    Adds or overwrites ``n_pre_tokens``, ``n_tokens``, ``best_score`` (that segmentation's log-probability) and
    ``log_likelihood`` (marginalized over all segmentations). Ties go to the segmentation with the
    fewest tokens. Null and empty texts get zeros, and long texts are not truncated.
    Only ``text`` is read, duplicate rows each get their own counts, and empty input returns no rows.
    """

    @F.arrow_udf(COUNTS_SCHEMA)
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        builder = LatticeBuilder(vocabulary)
        for column in batches:
            for block in iter_block_slices(column, TRIE_BYTES):
                lattice = builder.build(vocabulary.prefixed(column[block]))
                token_counts, best_scores, log_likelihoods = (
                    group_sums(
                        node_values[lattice.pre_tokens],
                        lattice.offsets,
                        node_values.dtype,
                    )
                    for node_values in forward_scores(lattice, vocabulary.scores)
                )
                pre_token_counts = np.diff(lattice.offsets)
                yield as_struct(
                    dict(
                        n_pre_tokens=pre_token_counts,
                        n_tokens=token_counts,
                        best_score=best_scores,
                        log_likelihood=log_likelihoods,
                    )
                )

    return with_struct_fields(docs, count_tokens_udf("text"), COUNTS_SCHEMA)
