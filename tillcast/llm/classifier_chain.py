"""A classifier chain of sparse logistic models, each using the previous models' probabilities as extra features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillcast.llm.monotone_trees import sigmoid

L1_PENALTY = 0.5
L2_PENALTY = 0.01
MAX_SWEEPS = 25
TOLERANCE = 0.02


@dataclass(frozen=True)
class TermMatrix:
    """A sparse document-term matrix in COO format, with ``n_rows`` documents and distinct (row, term) pairs."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    n_rows: int


@dataclass(frozen=True)
class CategoryModel:
    """A logistic model for one category, with a weight per term and per previous category in the chain."""

    intercept: float
    term_weights: np.ndarray
    chain_weights: np.ndarray

    def probability(self, matrix: TermMatrix, chain_features: np.ndarray) -> np.ndarray:
        term_scores = np.bincount(
            matrix.rows, matrix.values * self.term_weights[matrix.terms], matrix.n_rows
        )
        return sigmoid(
            self.intercept
            + term_scores
            + (chain_features * self.chain_weights).sum(axis=1)
        )


def predict_chain(models: Sequence[CategoryModel], matrix: TermMatrix) -> np.ndarray:
    """Evaluate the models in chain order and return one column of probabilities per model."""
    probabilities = np.empty((matrix.n_rows, len(models)))
    for i, model in enumerate(models):
        probabilities[:, i] = model.probability(matrix, probabilities[:, :i])
    return probabilities


def _coordinate_descent(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    n_columns: int,
    labels: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Fit an elastic-net logistic regression with non-negative weights on a sparse COO matrix.

    Weights are non-negative so that benign words cannot offset toxic ones. Each sweep updates the steepest
    coordinates first, so predictive terms gain weight before the words that merely co-occur with them.
    """
    order = np.argsort(columns, kind="stable")
    rows = rows[order]
    columns = columns[order]
    values = values[order]
    offsets = np.searchsorted(columns, np.arange(n_columns + 1))
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)))
    weights = np.zeros(n_columns)
    margin = np.full(len(labels), intercept)
    if not 0 < labels.sum() < len(labels):
        return intercept, weights

    for _ in range(MAX_SWEEPS):
        previous_params = np.append(weights, intercept)
        gradients = (
            np.bincount(columns, values * (sigmoid(margin) - labels)[rows], n_columns)
            + L1_PENALTY
        )
        active_columns = np.flatnonzero((gradients < 0) | (weights > 0))
        for column in active_columns[
            np.argsort(gradients[active_columns], kind="stable")
        ].tolist():
            row_ids = rows[offsets[column] : offsets[column + 1]]
            x = values[offsets[column] : offsets[column + 1]]
            step = 1.0
            while step > 0.5:
                probability = sigmoid(margin[row_ids])
                gradient = (
                    x @ (probability - labels[row_ids])
                    + L1_PENALTY
                    + L2_PENALTY * weights[column]
                )
                hessian = x**2 @ (probability * (1 - probability)) + L2_PENALTY
                step = max(min(-gradient / hessian, 2.0), -1.0, -weights[column])
                weights[column] += step
                margin[row_ids] += step * x
        probability = sigmoid(margin)
        step = np.clip(
            (labels - probability).sum()
            / (probability @ (1 - probability) + L2_PENALTY),
            -1,
            1,
        )
        intercept = intercept + step
        margin = margin + step
        if np.abs(np.append(weights, intercept) - previous_params).max() < TOLERANCE:
            break
    return intercept, weights


def _fit_category_model(
    matrix: TermMatrix,
    term_mask: np.ndarray,
    chain_features: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
) -> CategoryModel:
    entry_mask = train_mask[matrix.rows] & term_mask[matrix.terms]
    dense_rows, dense_columns = np.indices(chain_features[train_mask].shape).reshape(
        2, -1
    )
    intercept, weights = _coordinate_descent(
        rows=np.append(
            (np.cumsum(train_mask) - 1)[matrix.rows[entry_mask]], dense_rows
        ),
        columns=np.append(matrix.terms[entry_mask], len(term_mask) + dense_columns),
        values=np.append(matrix.values[entry_mask], chain_features[train_mask]),
        n_columns=len(term_mask) + chain_features.shape[1],
        labels=labels[train_mask],
    )
    return CategoryModel(
        intercept, weights[: len(term_mask)], weights[len(term_mask) :]
    )


def fit_chain(
    matrix: TermMatrix, labels: np.ndarray, fold_ids: np.ndarray, term_masks: np.ndarray
) -> tuple[list[CategoryModel], np.ndarray]:
    """Fit one model per column of ``labels`` and return the models with each row's out-of-fold probabilities.

    Each model is trained on the out-of-fold predictions of the previous ones, since in-sample predictions would
    leak labels and be overweighted. ``term_masks[f]`` marks the terms selected with fold ``f`` held out,
    and the last row marks those selected using all folds.
    """
    models, oof_probs = [], np.zeros(labels.shape)
    for i, target in enumerate(labels.T.astype(float)):
        chain_features = oof_probs[:, :i]
        for fold, term_mask in enumerate(term_masks[:-1]):
            fold_model = _fit_category_model(
                matrix, term_mask, chain_features, target, fold_ids != fold
            )
            oof_probs[fold_ids == fold, i] = fold_model.probability(
                matrix, chain_features
            )[fold_ids == fold]
        models.append(
            _fit_category_model(
                matrix,
                term_masks[-1],
                chain_features,
                target,
                np.ones(len(target), bool),
            )
        )
    return models, oof_probs
