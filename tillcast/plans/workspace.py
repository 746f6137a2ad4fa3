"""Intermediate results shared by multiple queries."""

from functools import cached_property

from pyspark.sql import DataFrame

from tillcast.jobs.training import TrainingSet
from tillcast.language.backends import RecordedBackend
from tillcast.models.forecaster import Forecaster
from tillcast.models.registry import ModelRegistry, get_latest_run
from tillcast.models.trees import TreeEnsemble
from tillcast.operators.calendar import add_cyclical_features
from tillcast.operators.encoding import FeatureEncoder
from tillcast.operators.features import (
    PackedFeatures,
    build_feature_rows,
    pack_feature_days,
    build_priced_series,
)
from tillcast.operators.feeds import current_reports
from tillcast.operators.splits import (
    TEST_DAYS,
    VALIDATION_DAYS,
    Cutoffs,
    compute_split_cutoffs,
)
from tillcast.session import materialize, new_scratch_path, run_concurrently
from tillcast.sources.inputs import InputFolder
from tillcast.sources.warehouse import Warehouse


class Workspace(InputFolder):
    """An input directory and its derived results, computed lazily and cached per instance."""

    def output(self, prefix: str) -> str:
        return new_scratch_path(self.spark, prefix)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.output("warehouse"))

    @cached_property
    def priced_series(self) -> DataFrame:
        return build_priced_series(self.export, self.calendar, self.prices)

    @cached_property
    def series(self) -> DataFrame:
        """The checkpointed packed series. Unpacking on each use is cheaper than storing and rereading daily rows."""
        return materialize(pack_feature_days(self.priced_series))

    @cached_property
    def packed(self) -> PackedFeatures:
        return PackedFeatures(self.series, self.calendar)

    @cached_property
    def features(self) -> DataFrame:
        return self.packed.rows()

    def features_in_one_pass(self) -> DataFrame:
        """Build feature rows without checkpointing, for queries that read them only once."""
        return build_feature_rows(pack_feature_days(self.priced_series), self.calendar)

    def recent(self, num_rows: int = VALIDATION_DAYS + TEST_DAYS) -> DataFrame:
        """Return the last ``num_rows`` feature rows per series. The default covers the validation and test sets."""
        return self.packed.rows(num_rows)

    @cached_property
    def cutoffs(self) -> Cutoffs:
        return compute_split_cutoffs(self.recent(VALIDATION_DAYS + TEST_DAYS + 1))

    @cached_property
    def train(self) -> DataFrame:
        return self.features.filter(self.cutoffs.is_train)

    @cached_property
    def validation(self) -> DataFrame:
        return self.recent().filter(self.cutoffs.is_validation)

    @cached_property
    def test(self) -> DataFrame:
        return self.recent(TEST_DAYS).filter(self.cutoffs.is_test)

    @cached_property
    def encoder(self) -> FeatureEncoder:
        return FeatureEncoder.fit(self.train, self.labels)

    @cached_property
    def encoded(self) -> DataFrame:
        """Feature rows with all model inputs and a split label. Item encodings are joined before days are unpacked."""
        features_df = build_feature_rows(
            self.encoder.attach(self.series), self.calendar
        )
        return self.cutoffs.label(add_cyclical_features(features_df))

    @cached_property
    def training_set(self) -> TrainingSet:
        return TrainingSet(self.features, self.cutoffs, self.encoder, self.encoded)

    @cached_property
    def forecaster(self) -> Forecaster:
        """The latest saved model. Saved runs have no encoder, so it uses the one fitted on this workspace."""
        tasks = [
            lambda: get_latest_run(self.table("model_runs")).first(),
            lambda: self.encoder,
        ]
        run, encoder = run_concurrently(self.spark, tasks)
        return Forecaster(TreeEnsemble.from_row(run), encoder, run["mae"])

    @cached_property
    def bundle(self) -> str:
        """The bundle path of :attr:`forecaster`, saved as the warehouse's serving model on first access."""
        return ModelRegistry(self.spark, self.warehouse.model_folder).save(
            self.forecaster
        )

    @cached_property
    def recorded_replies(self) -> RecordedBackend:
        return RecordedBackend(self.table("forecast_replies"))

    @cached_property
    def current_reports(self) -> DataFrame:
        return current_reports(self.table("sales_feed"), self.calendar)
