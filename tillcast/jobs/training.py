"""Jobs that train forecasters on a date-based split and register them."""

import hashlib
import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import CYCLICAL_FEATURES
from tillcast.models.boosting import fit_boosted_trees
from tillcast.models.forecaster import Forecaster
from tillcast.models.linear import LinearModel
from tillcast.models.per_store import fit_store_models
from tillcast.models.registry import SERVING_KIND, ModelRegistry
from tillcast.models.settings import FULL_FIT, TWEEDIE_POWER, BoostingSettings
from tillcast.operators.accuracy import forecast_errors
from tillcast.operators.calendar import add_cyclical_features
from tillcast.operators.encoding import FeatureEncoder
from tillcast.operators.features import (
    HORIZON_SAFE_FEATURES,
    PackedFeatures,
    build_horizon_safe_features,
)
from tillcast.operators.splits import (
    TEST_DAYS,
    VALIDATION_DAYS,
    Cutoffs,
    compute_split_cutoffs,
)
from tillcast.sources.tables import StoredTable

log = logging.getLogger(__name__)

DIRECT_FEATURES = (
    *HORIZON_SAFE_FEATURES,
    "sell_price",
    "store_id",
    "item_target_enc",
    "llm_archetype",
    "year",
    *CYCLICAL_FEATURES,
)
LAUNCH_FEATURES = (
    "llm_archetype",
    "store_id",
    "dept_id",
    "sell_price",
    "wday",
    "month",
)
IDENTITY_FEATURES = ("item_id", "store_id", "price_rel_mean", *CYCLICAL_FEATURES)

Features = DataFrame | PackedFeatures


def get_latest_rows(features: Features, num_rows: int) -> DataFrame:
    """Return at least the last ``num_rows`` feature rows per series, which covers the latest ``num_rows`` dates."""
    return features.rows(num_rows) if isinstance(features, PackedFeatures) else features


def training_digest(
    features: DataFrame, labels: DataFrame, settings: BoostingSettings
) -> str:
    """Return a content hash of the training inputs and settings, independent of row order."""
    tables = features, labels.select("item_id", "llm_archetype")
    checksums = [
        tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64(*df.columns))).first())
        for df in tables
    ]
    return hashlib.sha256(repr((checksums, settings)).encode()).hexdigest()


class TrainingSet(NamedTuple):
    """Feature rows, their split cutoffs, the encoder fitted on the training split, and the encoded rows."""

    rows: DataFrame
    cutoffs: Cutoffs
    encoder: FeatureEncoder
    encoded: DataFrame

    @classmethod
    def prepare(
        cls, features: Features, labels: DataFrame, cutoffs: Cutoffs
    ) -> "TrainingSet":
        """Fit the encoder on the training split and encode all rows.

        Packed series are encoded before unpacking, so daily rows are not shuffled regardless of catalogue size.
        """
        if labels is None:
            raise ValueError("Training needs the table of item archetypes")
        if isinstance(features, PackedFeatures):
            encoder = FeatureEncoder.fit(
                features.rows().filter(cutoffs.is_train), labels
            )
            encoded = PackedFeatures(encoder.attach(features.series), features.calendar)
            return cls(
                features.rows(), cutoffs, encoder, add_cyclical_features(encoded.rows())
            )
        encoder = FeatureEncoder.fit(features.filter(cutoffs.is_train), labels)
        return cls(features, cutoffs, encoder, encoder.transform(features))

    @property
    def validation(self) -> DataFrame:
        return self.rows.filter(self.cutoffs.is_validation)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(self.cutoffs.is_test)


class TrainingRun(NamedTuple):
    """A trained forecaster, its training set and the path to its saved bundle."""

    forecaster: Forecaster
    data: TrainingSet
    bundle: str


def _restrict_to_available_features(
    data: TrainingSet, settings: BoostingSettings
) -> BoostingSettings:
    return replace(
        settings,
        features=tuple(
            name for name in settings.features if name in data.encoded.columns
        ),
    )


def fit_forecasters(
    data: TrainingSet, candidates: Sequence[BoostingSettings]
) -> list[Forecaster]:
    """Fit a boosted-tree model for each candidate, truncated at its best validation round.

    Test rows are not read. Configured features that are missing from the data are skipped.
    """
    encoded = data.encoded.filter(~data.cutoffs.is_test)
    resolved_settings = [
        _restrict_to_available_features(data, settings) for settings in candidates
    ]
    return [
        Forecaster(
            fit.model,
            data.encoder,
            min(fit.curve, default=None),
            fit.curve,
            settings.power,
        )
        for settings, fit in zip(
            resolved_settings,
            fit_boosted_trees(encoded, data.cutoffs.is_validation, resolved_settings),
            strict=True,
        )
    ]


def fit_rounds(
    data: TrainingSet, settings: BoostingSettings, num_rounds: int
) -> tuple[Forecaster, int]:
    """Return a forecaster with exactly ``num_rounds`` trees and the best validation round from the same run."""
    encoded = data.encoded.filter(~data.cutoffs.is_test)
    best_fit, fixed_fit = fit_boosted_trees(
        encoded,
        data.cutoffs.is_validation,
        [_restrict_to_available_features(data, settings)],
        fixed_rounds=num_rounds,
    )
    return Forecaster(fixed_fit.model, data.encoder, power=settings.power), len(
        best_fit.model.trees
    )


def register(
    forecaster: Forecaster, data: TrainingSet, model_folder: str, **metadata: str | None
) -> TrainingRun:
    bundle = ModelRegistry(data.rows.sparkSession, model_folder).save(
        forecaster, **metadata
    )
    log.info("Saved %s with validation MAE %s", bundle, forecaster.mae)
    return TrainingRun(forecaster, data, bundle)


def _train_trees(
    data: TrainingSet,
    model_folder: str,
    settings: BoostingSettings,
    **metadata: str | None
) -> TrainingRun:
    (forecaster,) = fit_forecasters(data, [settings])
    split_counts = Counter(dict.fromkeys(forecaster.model.features, 0))
    split_counts.update(
        node.feature for tree in forecaster.model.trees for node in tree if node.feature
    )
    log.info("Splits per feature: %s", dict(split_counts.most_common()))
    return register(forecaster, data, model_folder, **metadata)


def train_forecaster(
    features: Features,
    labels: DataFrame,
    model_folder: str,
    validation_days: int = VALIDATION_DAYS,
    test_days: int = TEST_DAYS,
    settings: BoostingSettings = FULL_FIT,
    trained_on: str | None = None,
) -> TrainingRun:
    """Split the feature table by date, encode it, train the global boosted-tree model and register it."""
    cutoffs = compute_split_cutoffs(
        get_latest_rows(features, validation_days + test_days + 1),
        validation_days,
        test_days,
    )
    data = TrainingSet.prepare(features, labels, cutoffs)
    return _train_trees(
        data, model_folder, settings, kind=SERVING_KIND, trained_on=trained_on
    )


def train_direct_forecaster(
    data: TrainingSet,
    packed: PackedFeatures,
    model_folder: str,
    settings: BoostingSettings = FULL_FIT,
) -> TrainingRun:
    """Train a direct (non-recursive) forecaster on lags that are known four weeks ahead.

    Items are encoded on the ``packed`` series, so daily rows are not shuffled regardless of catalogue size.
    """
    encoded = add_cyclical_features(
        build_horizon_safe_features(data.encoder.attach(packed.series), packed.calendar)
    )
    data = data._replace(
        rows=build_horizon_safe_features(packed.series, packed.calendar),
        encoded=encoded,
    )
    return _train_trees(
        data, model_folder, replace(settings, features=DIRECT_FEATURES), kind="direct"
    )


def train_launch_forecaster(
    data: TrainingSet, model_folder: str, settings: BoostingSettings = FULL_FIT
) -> TrainingRun:
    """Train a cold-start forecaster using only features available before an item's first sale."""
    return _train_trees(
        data, model_folder, replace(settings, features=LAUNCH_FEATURES), kind="launch"
    )


def train_identity_forecaster(
    data: TrainingSet, model_folder: str, settings: BoostingSettings = FULL_FIT
) -> TrainingRun:
    """Train with item and store IDs as categorical features, without lags or target encoding."""
    settings = replace(settings, features=IDENTITY_FEATURES, split_on_item=True)
    return _train_trees(data, model_folder, settings, kind="identity")


def train_linear_forecaster(
    data: TrainingSet, model_folder: str, power: float = TWEEDIE_POWER
) -> TrainingRun:
    """Train and register the log-linear model, which has a small set of interpretable coefficients."""
    model = LinearModel.fit(data.encoded.filter(data.cutoffs.is_train), power=power)
    forecaster = Forecaster(model, data.encoder, power=power)
    mae = forecast_errors(forecaster.predict(data.validation)).first()["mae"]
    return register(replace(forecaster, mae=mae), data, model_folder, kind="linear")


def train_store_models(
    train_df: DataFrame, model_folder: str, power: float = TWEEDIE_POWER
) -> DataFrame:
    """Fit one model per store on ``train_df`` and write the models to a table keyed by ``store_id``."""
    return StoredTable(train_df.sparkSession, model_folder, ["store_id"]).replace(
        fit_store_models(train_df, power)
    )
