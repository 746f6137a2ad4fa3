"""Log-linear Tweedie regression using Newton's method.

Unlike MLlib's solver, this one uses step halving until the loss decreases, so an extreme outlier
or a constant feature cannot make the fit diverge. The per-store models use the same solver.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import CYCLICAL_FEATURES, HISTORY_FEATURES
from tillcast.models.blocks import Block, Blocks
from tillcast.models.boosting import compute_mean_sales
from tillcast.models.settings import TWEEDIE_POWER

# Unit-count features are transformed with ln(1 + x); the others are used unchanged.
LOG_SCALED_FEATURES = ("item_target_enc", *HISTORY_FEATURES)
LINEAR_FEATURES = (*LOG_SCALED_FEATURES, "price_rel_mean", *CYCLICAL_FEATURES)

MAX_ITERATIONS = 100
TOLERANCE = 1e-11


def loss_sums(
    design: np.ndarray,
    units: np.ndarray,
    rows: np.ndarray | int,
    weights: np.ndarray,
    power: float,
) -> np.ndarray:
    """Return the loss, gradient and Hessian as one vector. Each ``design`` row represents ``rows`` observations."""
    scores = np.clip(design @ weights, -300, 300)
    observed = units * np.exp((1 - power) * scores)
    expected = rows * np.exp((2 - power) * scores)
    loss = (observed / (power - 1) + expected / (2 - power)).sum()
    hessian = (design.T * ((power - 1) * observed + (2 - power) * expected)) @ design
    return np.concatenate([[loss], design.T @ (expected - observed), hessian.ravel()])


def minimize_loss(
    objective: Callable[[np.ndarray], np.ndarray],
    mean: float,
    terms: int,
    ridge: float = 0.0,
) -> np.ndarray:
    """Return the intercept and the ``terms`` coefficients that minimise :func:`loss_sums`."""
    num_params = terms + 1
    penalty = np.array([0.0] + [ridge] * terms)
    weights = np.array([math.log(mean)] + [0.0] * terms)
    step = np.zeros(num_params)
    best_loss = math.inf
    for _ in range(MAX_ITERATIONS):
        candidate = weights - step
        sums = objective(candidate)
        loss = sums[0] + penalty @ candidate**2 / 2
        if not loss <= best_loss * (1 + TOLERANCE):
            step /= 2
            continue
        gradient = sums[1 : num_params + 1] + penalty * candidate
        hessian = sums[num_params + 1 :].reshape(num_params, num_params) + np.diag(
            penalty
        )
        weights = candidate
        best_loss = loss
        step = np.linalg.lstsq(hessian, gradient, rcond=1e-13)[0]
        if gradient @ step <= TOLERANCE * loss:
            return weights - step
    raise ArithmeticError(f"The Tweedie fit did not converge in {MAX_ITERATIONS} steps")


def _transform_feature(feature: str) -> Column:
    return (
        F.log1p(feature)
        if feature in LOG_SCALED_FEATURES
        else F.col(feature).cast("double")
    )


@dataclass(frozen=True)
class LinearModel:
    """Predicts exp(``base_score`` + the weighted sum of the transformed features), entirely in the JVM."""

    features: Sequence[str]
    base_score: float
    coefficients: Sequence[float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str] = LINEAR_FEATURES,
        power: float = TWEEDIE_POWER,
    ) -> "LinearModel":
        """Minimise the unpenalised deviance over all encoded ``train_df`` rows, with one Spark job per iteration.

        Few iterations are needed, so rows are streamed from executor disks instead of cached in memory.
        Features are dictionary-encoded within each block.
        """
        terms_df = train_df.select(
            *(_transform_feature(f).alias(f) for f in features), "sales"
        )
        layout = dict.fromkeys(features, float) | {
            "codes": np.uint16,
            "sales": np.int32,
        }

        def build_block(batch: pa.RecordBatch) -> Block:
            encoded = {
                name: batch[name].dictionary_encode(null_encoding="encode")
                for name in features
            }
            codes = np.stack([column.indices for column in encoded.values()])
            return {name: encoded[name].dictionary for name in features} | {
                "codes": codes,
                "sales": batch["sales"],
            }

        def build_design_matrix(block: Block) -> np.ndarray:
            columns = np.ones((1 + len(features), len(block["sales"])))
            for column, name, codes in zip(
                columns[1:], features, block["codes"].reshape(len(features), -1)
            ):
                block[name].take(codes, out=column, mode="clip")
            return columns.T

        def make_aggregator(weights: np.ndarray) -> Callable[[Block], np.ndarray]:
            return lambda block: loss_sums(
                build_design_matrix(block), block["sales"], 1, weights, power
            )

        with Blocks(terms_df, layout, build_block, StorageLevel.DISK_ONLY) as blocks:
            weights = minimize_loss(
                lambda w: blocks.sum(make_aggregator(w)),
                compute_mean_sales(blocks),
                len(features),
            )
        return cls(list(features), float(weights[0]), weights[1:].tolist())

    def prediction(self, where: Column | None = None) -> Column:
        terms = (
            weight * _transform_feature(name)
            for name, weight in zip(self.features, self.coefficients, strict=True)
        )
        predicted = F.exp(sum(terms, F.lit(self.base_score)))
        return predicted if where is None else F.when(where, predicted)

    def to_record(self) -> dict:
        return {
            "features": self.features,
            "base_score": self.base_score,
            "coefficients": self.coefficients,
        }
