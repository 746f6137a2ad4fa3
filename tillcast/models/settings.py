"""Hyperparameters for gradient-boosted trees."""

from dataclasses import dataclass

from tillcast.columns import MODEL_FEATURES

TWEEDIE_POWER = 1.1


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters, with defaults for production training on a cluster.

    ``feature_share`` is the fraction of features sampled per tree. Training stops early after ``patience``
    rounds without a lower validation error. ``item_id`` is target-encoded as ``item_target_enc``;
    ``split_on_item`` makes it a categorical feature, so histogram and model sizes grow with the item count.
    """

    features: tuple[str, ...] = MODEL_FEATURES
    power: float = TWEEDIE_POWER
    trees: int = 1500
    learning_rate: float = 0.05
    leaves: int = 63
    min_leaf_rows: int = 50
    feature_share: float = 0.8
    patience: int = 50
    seed: int = 42
    split_on_item: bool = False

    def __post_init__(self):
        if not 1 < self.power < 2:
            raise ValueError("The Tweedie power must lie strictly between 1 and 2")
        if min(self.trees, self.leaves - 1, self.min_leaf_rows, self.patience) < 1:
            raise ValueError(
                "Trees, rows per leaf and patience must be at least 1, and leaves at least 2"
            )
        if not (0 < self.learning_rate <= 1 and 0 < self.feature_share <= 1):
            raise ValueError(
                "The learning rate and the feature share must be above 0 and at most 1"
            )
        if not self.split_features:
            raise ValueError("There is no feature to split on")

    @property
    def split_features(self) -> list[str]:
        return [
            name for name in self.features if name != "item_id" or self.split_on_item
        ]


FULL_FIT = BoostingSettings()
# Small trees, a high learning rate and early stopping give most of the accuracy in seconds.
QUICK_FIT = BoostingSettings(learning_rate=0.7, leaves=8, patience=3)
