"""SentencePiece encoding that samples several distinct segmentations of a text, and decoding.

Adding Gumbel noise to the log-probability of every segmentation and taking the top k samples k of them
without replacement. An A* search finds those without enumerating the rest, because the maximum perturbed score
within any set of segmentations is itself Gumbel-distributed around the set's log-probability (Maddison,
Tarlow and Minka 2014; Kool, van Hoof and Welling 2019).
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.lattice import ROOT, Lattice, LatticeBuilder
from tillcast.llm.texts import (
    GOLDEN_GAMMA,
    iter_block_slices,
    mix64,
    sizes_to_offsets,
    positions_in_group,
    random_constants,
    release_memory,
)
from tillcast.llm.vocabulary import Vocabulary

# A lattice and its random walks use about 60 times as much memory as the input text.
LATTICE_BYTES = 512 << 10
SAMPLES_SCHEMA = (
    "doc_id long, sample int, token_ids array<int>, n_tokens long, "
    "log_probability double, perturbed_score double, log_inclusion double, round_trip boolean"
)

# The multiplier of Knuth's 64-bit linear congruential generator.
_LCG_MULTIPLIER = np.uint64(6364136223846793005)


class RandomPaths(NamedTuple):
    """One random path per pre-token. The path for pre-token ``i`` starts at ``offsets[i]``."""

    edges: np.ndarray
    offsets: np.ndarray


class Sample(NamedTuple):
    edges: np.ndarray
    log_probability: float
    perturbed_score: float


@dataclass(order=True)
class Hypothesis:
    """The set of paths with prefix ``edges`` whose next edge is not in ``barred``; ``-cost`` is their best score."""

    cost: float
    edges: np.ndarray = field(compare=False)
    barred: tuple[int, ...] = field(compare=False)


class Sampler:
    """Searches a lattice backwards from the end of a text, using the forward scores as an exact heuristic."""

    def __init__(self, lattice: Lattice, scores: np.ndarray):
        self._lattice = lattice
        forward = np.zeros(lattice.n_nodes)
        edge_scores = scores[lattice.piece]
        for nodes, edges, group_starts in lattice.by_depth():
            forward[nodes] = np.logaddexp.reduceat(
                forward[lattice.start[edges]] + edge_scores[edges], group_starts
            )

        # The probability of each edge given its end node, and the log-odds of taking any other edge into that node.
        self._log_share = np.minimum(
            forward[lattice.start] + edge_scores - forward[lattice.end], 0
        )
        self._share = np.exp(self._log_share)
        with np.errstate(divide="ignore"):
            self._log_odds_against = (
                np.log(-np.expm1(self._log_share)) - self._log_share
            )

        is_last = np.diff(lattice.end, append=-1) != 0
        cdf = self._share.copy()
        edges = lattice.first_edge[1:-1]
        while len(edges := edges[~is_last[edges]] + 1):
            cdf[edges] += cdf[edges - 1]
        self._highest_draw = (
            np.where(is_last, 1, np.minimum(cdf, 1)) * (2**32 - 1)
        ).astype(np.uint32)
        self._next_edge = np.where(
            lattice.start == ROOT, -1, lattice.first_edge[lattice.start]
        )

    def walk(self, seeds: np.ndarray) -> RandomPaths:
        """Sample paths for all pre-tokens at once, in reverse order. A text's paths depend only on its own seed."""
        lattice = self._lattice
        state = (
            np.repeat(seeds, np.diff(lattice.offsets))
            + positions_in_group(lattice.offsets).astype(np.uint64) * GOLDEN_GAMMA
        )
        state = mix64(state[::-1]) | 1
        edge = lattice.first_edge[lattice.pre_tokens[::-1]]
        active = np.arange(len(edge))
        lengths = np.empty(len(edge), np.intp)
        steps = []
        while len(active):
            state *= _LCG_MULTIPLIER
            draw = (state >> 32).astype(np.uint32)
            above_cdf = np.flatnonzero(draw > self._highest_draw[edge])
            while len(above_cdf):
                edge[above_cdf] += 1
                above_cdf = above_cdf[
                    draw[above_cdf] > self._highest_draw[edge[above_cdf]]
                ]
            steps.append((active, edge))
            lengths[active] = len(steps)
            edge = self._next_edge[edge]
            unfinished = np.flatnonzero(edge >= 0)
            active = active[unfinished]
            edge = edge[unfinished]
            state = state[unfinished]

        offsets = sizes_to_offsets(lengths)
        edges = np.empty(offsets[-1], np.intp)
        for step, (active, edge) in enumerate(steps):
            edges[offsets[active] + step] = edge
        return RandomPaths(edges, offsets)

    def search(
        self, text_index: int, walks: list[RandomPaths], rng: np.random.Generator
    ) -> tuple[list[Sample], float]:
        """Return a text's top paths by perturbed score, one per walk, and the next best score.

        One child of a hypothesis inherits its score, so the search would follow those children straight
        to a complete path. They form a random walk, which is why the walks can be sampled in advance.
        """
        last, first = (
            len(self._lattice.pre_tokens)
            - self._lattice.offsets[text_index : text_index + 2]
        )
        frontier = [Hypothesis(-rng.gumbel(), np.empty(0, np.intp), ())]
        samples = []
        while frontier and len(samples) < len(walks):
            best = heapq.heappop(frontier)
            walk = walks[len(samples)]
            prefix = (
                np.append(best.edges, self._detour(best.barred, rng))
                if best.barred
                else best.edges
            )
            next_pre_token = first + np.count_nonzero(self._next_edge[prefix] < 0)
            path = np.concatenate(
                [prefix, walk.edges[walk.offsets[next_pre_token] : walk.offsets[last]]]
            )
            prefix_log_probs = self._log_share[path].cumsum()
            samples.append(
                Sample(path, prefix_log_probs[-1] if len(path) else 0.0, -best.cost)
            )
            for branch in self._branches(
                best, path, prefix_log_probs, len(walks) + 1 - len(samples), rng
            ):
                heapq.heappush(frontier, branch)
        return samples, -frontier[0].cost if frontier else -math.inf

    def _branches(
        self,
        parent: Hypothesis,
        path: np.ndarray,
        prefix_log_probs: np.ndarray,
        top_k: int,
        rng: np.random.Generator,
    ) -> Iterator[Hypothesis]:
        """Yield the ``top_k`` best hypotheses that diverge from ``path``; the rest can no longer be selected."""
        prefix_len = len(parent.edges)
        log_mass = (
            prefix_log_probs[prefix_len:] + self._log_odds_against[path[prefix_len:]]
        )
        if parent.barred:
            remaining_mass = sum(
                self._open_edges(
                    self._lattice.end[path[prefix_len]],
                    (*parent.barred, path[prefix_len]),
                ).values()
            )
            log_mass[0] = (
                prefix_log_probs[prefix_len]
                - self._log_share[path[prefix_len]]
                + math.log(remaining_mass)
                if remaining_mass
                else -math.inf
            )
        perturbed = log_mass - np.log(rng.standard_exponential(len(log_mass)))
        for _ in range(min(top_k, len(perturbed))):
            step = perturbed.argmax()
            if perturbed[step] == -math.inf:
                return
            child_cost = np.logaddexp(parent.cost, -perturbed[step])
            excluded = (*(() if step else parent.barred), path[prefix_len + step])
            yield Hypothesis(child_cost, path[: prefix_len + step], excluded)
            perturbed[step] = -math.inf

    def _open_edges(self, node: int, excluded: tuple[int, ...]) -> dict[int, float]:
        low, high = self._lattice.first_edge[node : node + 2].tolist()
        return {
            edge: prob
            for edge, prob in enumerate(self._share[low:high].tolist(), low)
            if edge not in excluded
        }

    def _detour(self, excluded: tuple[int, ...], rng: np.random.Generator) -> list[int]:
        """Sample a path that avoids the ``excluded`` edges, from their end node to the start of its pre-token."""
        node, path = self._lattice.end[excluded[0]], []
        while node != ROOT:
            edge_probs = self._open_edges(node, excluded)
            path.append(
                max(
                    edge_probs,
                    key=lambda edge: edge_probs[edge] / rng.standard_exponential(),
                )
            )
            node = self._lattice.start[path[-1]]
        return path


def _log_inclusion_probability(log_probability: float, threshold: float) -> float:
    """Return the log-probability that a segmentation's perturbed score exceeds ``threshold``."""
    margin = log_probability - threshold
    return margin if margin < -40 else math.log(-math.expm1(-math.exp(min(margin, 40))))


def _sample_block(
    batch: pa.RecordBatch,
    builder: LatticeBuilder,
    vocabulary: Vocabulary,
    samples: int,
    alpha: float,
) -> pa.RecordBatch:
    texts = vocabulary.prefixed(batch["text"])
    seeds = batch["seed"].to_numpy().view(np.uint64)
    lattice = builder.build(texts)
    sampler = Sampler(lattice, alpha * vocabulary.scores)
    walks = [sampler.walk(mix64(seeds ^ salt)) for salt in random_constants(samples)]

    records = []
    for row, seed in enumerate(seeds.tolist()):
        top_samples, threshold = sampler.search(row, walks, np.random.default_rng(seed))
        for rank, (edges, log_probability, score) in enumerate(top_samples):
            log_inclusion = _log_inclusion_probability(log_probability, threshold)
            records.append(
                (
                    row,
                    rank,
                    lattice.piece[edges[::-1]],
                    log_probability,
                    score,
                    log_inclusion,
                )
            )
    source_rows, ranks, sequences, log_probabilities, scores, log_inclusions = map(
        list, zip(*records)
    )

    ids = np.concatenate(sequences)
    offsets = sizes_to_offsets([len(sequence) for sequence in sequences])
    null_mask = batch["text"].is_null().take(source_rows)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(source_rows),
            "sample": pa.array(ranks, pa.int32()),
            "token_ids": pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), ids, mask=null_mask
            ),
            "n_tokens": np.diff(offsets),
            "log_probability": log_probabilities,
            "perturbed_score": scores,
            "log_inclusion": log_inclusions,
            "round_trip": pc.equal(
                vocabulary.spell(ids, offsets).to_arrow(),
                texts.to_arrow().take(source_rows),
            ),
        }
    )


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each full text, or all of them if there are fewer.

    A segmentation's probability is proportional to the product of its pieces' probabilities, raised to
    the power ``alpha``. The noise is seeded only by ``doc_id`` and ``seed``, so the output is deterministic
    across retries and repartitioning. No shuffle is required.

    Returns one row per document and ``sample``, numbered from 0 by descending ``perturbed_score``, with
    ``token_ids``, ``n_tokens``, ``log_probability`` and ``round_trip`` (whether the ids decode to the text).
    ``log_inclusion`` is the log inclusion probability; weighting by
    ``exp(log_probability - log_inclusion)`` makes sums over the samples unbiased.

    An empty text produces one row with no tokens, and a null text one row with null ``token_ids``. Long
    texts are not truncated. The noise breaks ties. Duplicate rows produce duplicate results, a null id is
    hashed into a seed like any other, extra columns are ignored, and empty input returns no rows.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be positive, and alpha must not be negative")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = LatticeBuilder(vocabulary)
        for batch in batches:
            release_memory()
            for block in iter_block_slices(batch["text"], LATTICE_BYTES):
                yield _sample_block(batch[block], builder, vocabulary, samples, alpha)

    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        doc_id, "text", F.xxhash64(doc_id, F.lit(seed)).alias("seed")
    ).mapInArrow(encode_batches, SAMPLES_SCHEMA)


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text. A null array decodes to null.

    Control tokens are skipped. Null or unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_udf(sequences: pa.Array) -> pa.Array:
        ids = sequences.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(vocabulary.pieces)), ids, vocabulary.unknown_id
        )
        text_bytes = vocabulary.spell(
            ids, sizes_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        ).to_arrow()
        texts = [
            text.removeprefix(vocabulary.prefix).decode(errors="replace")
            for text in text_bytes.to_pylist()
        ]
        return pc.if_else(sequences.is_valid(), pa.array(texts, pa.string()), None)

    return decode_udf(token_ids)
