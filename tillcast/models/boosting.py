"""Gradient-boosted trees with Tweedie loss, trained on the full dataset with Spark.

MLlib's boosted trees do not support Tweedie loss. Here the rows are binned and cached once, and each
tree level is one Spark job that aggregates histograms over them. Multiple models can share these
passes, so tuning and ablation cost little more than a single fit.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import accumulate, batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillcast.models.binning import MAX_BINS, Bins
from tillcast.models.blocks import (
    Block,
    Blocks,
    SparseSums,
    coded_rows,
    downcast_integers,
)
from tillcast.models.bundles import BinnedRows, Group, bundle_features
from tillcast.models.growth import ROWS, TreeGrower
from tillcast.models.settings import BoostingSettings
from tillcast.models.sieve import SIEVE_LEAVES, SIEVE_TREES, LeafSieve
from tillcast.models.trees import Tree, TreeEnsemble, predict_leaf_indices, predict_tree

log = logging.getLogger(__name__)

# Tasks re-evaluate the newest trees on every pass; after this many, they are added to the cached scores.
TREES_PER_UPDATE = 8
# Scores can be derived from the bins and trees, so they are never checkpointed. Instead, they are recomputed
# from scratch after this many updates, which bounds the lineage replayed to recover a lost block.
CHAINED_UPDATES = 8
LOG_EVERY = 100


class Fit(NamedTuple):
    """The model truncated to its best round, and the validation error after each completed round."""

    model: TreeEnsemble
    curve: tuple[float, ...]


def compute_mean_sales(blocks: Blocks) -> float:
    """Return the mean training sales, used to initialise a Tweedie fit. Raise on negative or all-zero sales."""

    def aggregate_block(block: Block) -> np.ndarray:
        sales = (
            block["sales"][: block["train_rows"][0]]
            if "train_rows" in block
            else block["sales"]
        )
        return np.array([(sales < 0).sum(), sales.sum(), len(sales)], float)

    num_negative, total_units, num_rows = np.zeros(3) + blocks.sum(aggregate_block)
    if num_negative:
        raise ValueError("Training sales must not be negative")
    if not total_units:
        raise ValueError("Training sales must not be all zero")
    return float(total_units / num_rows)


def _quantize(values: np.ndarray, out: np.ndarray) -> None:
    """Round to multiples of 2^-20, so sums up to 2^33 are exact in any task order. Overwrites ``values``."""
    values *= 2.0**20
    np.multiply(np.rint(values, out=values), 2.0**-20, out=out)


class _PassRequest(NamedTuple):
    """The statistics to compute for one model in a pass: validation error and histograms of selected leaves.

    ``slot`` is the model's row in a block's cached scores, which do not yet include ``new_trees``.
    Small trees are passed as ``sieves`` instead. Row counts are computed only if ``counts`` is set.
    ``leaves`` belong to the ``growing`` tree, and ``widths`` maps each requested feature to its number of bins.
    """

    slot: int
    power: float
    base_score: float
    new_trees: Sequence[Tree]
    growing: Tree
    leaves: Sequence[int]
    widths: dict[str, int]
    sieves: Sequence[LeafSieve] = ()
    counts: bool = True

    @property
    def shape(self) -> tuple[int, ...]:
        return len(self.leaves), 3, sum(self.widths.values())

    def scores(self, binned: BinnedRows) -> np.ndarray:
        """Return each row's current log-scale prediction. Blocks have no cached scores before the first update."""
        cached_scores = binned.block["scores"]
        if not len(cached_scores):
            scores = np.full(len(binned.stored("sales")), self.base_score)
        elif len(binned.block["score_codes"]):
            scores = (self.base_score + cached_scores).take(
                binned.stored("score_codes", self.slot), mode="wrap"
            )
        else:
            scores = self.base_score + binned.stored("scores", self.slot)
        for sieve in self.sieves:
            sieve.add_values(scores, binned)
        for tree in self.new_trees:
            scores += predict_tree(tree, binned)
        return scores

    def measure(
        self, train: BinnedRows, validation: BinnedRows, start: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (indices, values) pairs from offset ``start``: validation error and row count, then histograms.

        The error only changes when a tree is completed, so it is computed in the next tree's root pass.
        """
        is_root = len(self.growing) == 1
        if is_root:
            abs_errors = np.abs(
                validation.stored("sales") - np.exp(self.scores(validation))
            )
            yield start + np.arange(2), np.array([abs_errors.sum(), len(abs_errors)])
        if not self.leaves:
            return
        selected_rows, spans = train, [(0, None)]
        if not is_root:
            leaf_indices = predict_leaf_indices(self.growing, train)
            rows_by_leaf = [
                np.flatnonzero(leaf_indices == leaf) for leaf in self.leaves
            ]
            selected_rows = BinnedRows(
                train.block, train.features, np.concatenate(rows_by_leaf)
            )
            spans = pairwise(accumulate(map(len, rows_by_leaf), initial=0))
        weights = self._weights(selected_rows)
        for i, span in enumerate(spans):
            yield from self._histograms(
                selected_rows, weights, span, start + 2 + i * math.prod(self.shape[1:])
            )

    def _weights(self, binned: BinnedRows) -> np.ndarray:
        """Pack each row's ``observed`` and ``expected`` terms into a complex number, so one sum aggregates both."""
        scores = self.scores(binned)
        weights = np.empty(len(scores), complex)
        buffer = (1 - self.power) * scores
        _quantize(
            np.multiply(np.exp(buffer, out=buffer), binned.stored("sales"), out=buffer),
            weights.real,
        )
        _quantize(
            np.exp(np.multiply(2 - self.power, scores, out=buffer), out=buffer),
            weights.imag,
        )
        return weights

    def _histograms(
        self,
        binned: BinnedRows,
        weights: np.ndarray,
        span: tuple[int, int | None],
        start: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        offsets = start + self.shape[-1] * np.arange(3 if self.counts else 2)[:, None]
        sums = {}
        for feature, num_bins in self.widths.items():
            bundle = binned.bundle_of[feature]
            bin_lookup = binned.block[feature]
            if bundle not in sums:
                weight_sums = np.zeros(len(bin_lookup), complex)
                np.add.at(
                    weight_sums,
                    binned.codes(bundle)[slice(*span)],
                    weights[slice(*span)],
                )
                counts = binned.counts(feature, span) if self.counts else []
                sums[bundle] = np.concatenate(
                    [weight_sums.real, weight_sums.imag, counts]
                )
            yield (offsets + bin_lookup.astype(np.intp)).ravel(), sums[bundle]
            offsets = offsets + num_bins


class _BoosterState:
    """The training state of one model between passes."""

    def __init__(
        self,
        slot: int,
        settings: BoostingSettings,
        bins: Bins,
        base_score: float,
        fixed_rounds: int,
    ):
        self.slot = slot
        self.settings = settings
        self.bins = bins
        self.base_score = base_score
        self.trees: list[Tree] = []
        self.stored_trees = 0
        self.curve: list[float] = []
        self.fixed_rounds = fixed_rounds
        self.is_done = False
        self._has_stopped = False
        self._root_counts: dict[str, np.ndarray] = {}
        self._random = np.random.default_rng(settings.seed)
        self._grower = self._plant()

    def _plant(self) -> TreeGrower:
        features = self.settings.split_features
        sample_size = max(1, round(self.settings.feature_share * len(features)))
        sampled_indices = sorted(
            self._random.choice(len(features), sample_size, replace=False)
        )
        return TreeGrower(
            [features[i] for i in sampled_indices], self.bins, self.settings
        )

    @property
    def best_round(self) -> int:
        return int(np.argmin(self.curve)) + 1 if self.curve else len(self.trees)

    def probe(self) -> _PassRequest:
        new_trees = self.trees[self.stored_trees :]
        has_small_trees = self.settings.leaves <= SIEVE_LEAVES
        return _PassRequest(
            slot=self.slot,
            power=self.settings.power,
            base_score=self.base_score,
            new_trees=[] if has_small_trees else new_trees,
            growing=self._grower.nodes,
            leaves=self._grower.wanted if len(self.trees) < self.settings.trees else [],
            widths={name: self.bins.width(name) for name in self._grower.features},
            sieves=(
                [LeafSieve(trees) for trees in batched(new_trees, SIEVE_TREES)]
                if has_small_trees
                else []
            ),
            counts=len(self._grower.nodes) > 1
            or any(name not in self._root_counts for name in self._grower.features),
        )

    def _share_root_counts(
        self, request: _PassRequest, root_histogram: np.ndarray
    ) -> None:
        """Cache each feature's root bin counts and reuse them across trees, since every root contains all rows."""
        for feature, span in zip(
            request.widths,
            pairwise(accumulate(request.widths.values(), initial=0)),
            strict=True,
        ):
            counts = root_histogram[ROWS, slice(*span)]
            counts[:] = self._root_counts.setdefault(feature, counts.copy())

    def learn(self, request: _PassRequest, sums: np.ndarray) -> None:
        """Apply a pass's results: record the last completed tree's error, then stop or grow by one level."""
        total_abs_error, validation_rows = sums[:2]
        if (
            validation_rows
            and len(self.curve) < len(self.trees)
            and not self._has_stopped
        ):
            self.curve.append(float(total_abs_error / validation_rows))
            if len(self.curve) % LOG_EVERY == 0:
                log.info(
                    "Model %d, round %d: validation MAE %.4f",
                    self.slot,
                    len(self.curve),
                    self.curve[-1],
                )
        self._has_stopped = len(self.trees) - self.best_round >= self.settings.patience
        if not request.leaves or (
            self._has_stopped and len(self.trees) >= self.fixed_rounds
        ):
            self.is_done = True
            return
        histograms = sums[2:].reshape(request.shape)
        if len(request.growing) == 1:
            self._share_root_counts(request, histograms[0])
        self._grower.advance(histograms)
        if not self._grower.wanted:
            self.trees.append(self._grower.nodes)
            self._grower = self._plant()

    def result(self, num_rounds: int) -> Fit:
        trees = [self.bins.decode(tree) for tree in self.trees[:num_rounds]]
        return Fit(
            TreeEnsemble(list(self.settings.features), self.base_score, trees),
            tuple(self.curve),
        )


def _dictionary_encode_scores(scores: np.ndarray) -> Block:
    """Dictionary-encode the scores if that saves space. Rows that reach the same leaves share a score."""
    encoded = pa.array(scores).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    codes = downcast_integers(encoded.indices.to_numpy())
    if distinct.nbytes + codes.nbytes < scores.nbytes:
        return {"scores": distinct, "score_codes": codes}
    return {"scores": scores, "score_codes": codes[:0]}


def _build_binned_block(
    batch: pa.RecordBatch, bins: Bins, features: Sequence[str], groups: list[Group]
) -> Block:
    """Build a block of binned rows, with the validation rows last."""
    held_out = np.asarray(batch["held_out"], bool)
    order = np.argsort(held_out, kind="stable")
    block = bundle_features(
        {name: bins.encode(name, batch[name]) for name in features}, groups
    )
    block["codes"] = block["codes"].reshape(-1, len(order)).take(order, axis=1).ravel()
    sales = downcast_integers(np.asarray(batch["sales"]).astype(np.int32))[order]
    return (
        block
        | {"sales": sales, "train_rows": np.array([np.count_nonzero(~held_out)])}
        | _dictionary_encode_scores(np.empty(0))
    )


@contextmanager
def _bin_features(
    rows: DataFrame, features: Sequence[str], max_bins: int
) -> Iterator[tuple[Bins, Blocks]]:
    """Yield the fitted feature bins and the blocks of binned rows, evaluating ``rows`` only once."""
    with coded_rows(rows, features) as compressed:
        bins = Bins.fit(compressed, features, max_bins)
        layout = {name: np.min_scalar_type(bins.width(name) - 1) for name in features}
        layout |= {
            "codes": np.uint16,
            "bundle": np.uint16,
            "sales": None,
            "train_rows": np.int32,
        }
        layout |= {"scores": float, "score_codes": None}
        # Each task gets its own copy of the groups list and populates it from its own partition.
        with Blocks(
            compressed,
            layout,
            partial(_build_binned_block, bins=bins, features=features, groups=[]),
        ) as blocks:
            yield bins, blocks


def _run_pass(
    blocks: Blocks, boosters: Sequence[_BoosterState], features: Sequence[str]
) -> None:
    requests = [booster.probe() for booster in boosters]
    ends = np.cumsum([2 + math.prod(request.shape) for request in requests])

    def aggregate_block(block: Block) -> SparseSums:
        (num_train,) = block["train_rows"]
        train, validation = (
            BinnedRows(block, features, rows)
            for rows in (slice(num_train), slice(num_train, None))
        )
        parts_by_model = (
            request.measure(train, validation, start)
            for request, start in zip(requests, [0, *ends])
        )
        return SparseSums(
            ends[-1], [part for parts in parts_by_model for part in parts]
        )

    for booster, request, sums in zip(
        boosters,
        requests,
        np.split(blocks.sum(aggregate_block), ends[:-1]),
        strict=True,
    ):
        booster.learn(request, sums)


def _store_scores(
    blocks: Blocks, boosters: Sequence[_BoosterState], features: Sequence[str]
) -> None:
    if blocks.updates >= CHAINED_UPDATES:
        blocks.reset()
        for booster in boosters:
            booster.stored_trees = 0
    requests = [booster.probe() for booster in boosters]

    def update_scores(block: Block) -> Block:
        binned = BinnedRows(block, features)
        return block | _dictionary_encode_scores(
            np.concatenate(
                [request.scores(binned) - request.base_score for request in requests]
            )
        )

    blocks.update(update_scores)
    for booster in boosters:
        booster.stored_trees = len(booster.trees)


def fit_boosted_trees(
    rows: DataFrame,
    is_validation: Column,
    candidates: Sequence[BoostingSettings],
    max_bins: int = MAX_BINS,
    fixed_rounds: int = 0,
) -> list[Fit]:
    """Fit one model per candidate on the encoded ``rows``, with ``sales`` as the target.

    Rows matching ``is_validation`` are used only for early stopping. If there are none, all trees are grown and kept.
    If ``fixed_rounds`` is set, append a second model per candidate with that many trees, regardless of early stopping.
    """
    features = sorted(
        {name for settings in candidates for name in settings.split_features}
    )
    input_df = rows.select(*features, "sales", is_validation.alias("held_out"))
    with _bin_features(input_df, features, max_bins) as (bins, blocks):
        base_score = math.log(compute_mean_sales(blocks))
        boosters = [
            _BoosterState(slot, settings, bins, base_score, fixed_rounds)
            for slot, settings in enumerate(candidates)
        ]
        while active := [booster for booster in boosters if not booster.is_done]:
            if any(
                len(booster.trees) - booster.stored_trees >= TREES_PER_UPDATE
                for booster in active
            ):
                _store_scores(blocks, boosters, features)
            _run_pass(blocks, active, features)
    best_fits = [booster.result(booster.best_round) for booster in boosters]
    return best_fits + [
        booster.result(fixed_rounds) for booster in boosters if fixed_rounds
    ]
