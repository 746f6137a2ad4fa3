"""Model registry: save forecasters as self-contained bundles and load the latest one.

All artifacts are Parquet, so a bundle contains no pickled code and can be queried with plain SQL::

    models/run-20240323-012400-123456/encoder/   the item table and the global mean
    models/run-20240323-012400-123456/run/       the model, its features, error and training time
    models/registry/                             one row per completed bundle
"""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillcast.models.forecaster import Forecaster
from tillcast.models.linear import LinearModel
from tillcast.models.trees import TreeEnsemble
from tillcast.operators.encoding import FeatureEncoder
from tillcast.session import local_table
from tillcast.sources import files
from tillcast.sources.schemas import get_table_schema

RUN_SCHEMA = f"{get_table_schema('model_runs')}, coefficients array<double>, power double, curve array<double>"
ENTRY_SCHEMA = (
    "run_id bigint, name string, trained_at timestamp_ntz, mae double, features array<string>, "
    "kind string, trained_on string, may_serve boolean, rival string, rival_test_mae double, test_mae double"
)

# The kind of model that scores feature rows for reports, requests and the recursive forecast.
SERVING_KIND = "global"


class ChallengerResult(NamedTuple):
    """Test-set MAE of a challenger and of the champion (``rival``), the run serving at the time."""

    rival: str
    rival_test_mae: float
    test_mae: float


def get_latest_run(runs: DataFrame) -> DataFrame:
    """Return the most recently trained run, breaking ties by highest ID. Raise LookupError if there is none."""
    latest_run = (
        runs.orderBy(F.desc("trained_at"), F.desc("run_id")).select("run_id").first()
    )
    if latest_run is None:
        raise LookupError("No model has been saved")
    return runs.filter(F.col("run_id") == latest_run["run_id"])


def load_forecaster(spark: SparkSession, bundle: str) -> Forecaster:
    """Load a forecaster from its bundle directory without reading the registry."""
    (run,) = spark.read.schema(RUN_SCHEMA).parquet(f"{bundle}/run").collect()
    if run["coefficients"] is None:
        model = TreeEnsemble.from_row(run)
    else:
        model = LinearModel(run["features"], run["base_score"], run["coefficients"])
    encoder = FeatureEncoder.load(spark, f"{bundle}/encoder")
    return Forecaster(model, encoder, run["mae"], tuple(run["curve"]), run["power"])


class ModelRegistry:
    """Append-only registry of the model bundles under one directory."""

    def __init__(self, spark: SparkSession, root_dir: str):
        self.spark = spark
        self.folder = root_dir.rstrip("/")

    def bundle(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save(
        self,
        forecaster: Forecaster,
        kind: str = SERVING_KIND,
        trained_on: str | None = None,
        trial: ChallengerResult | None = None,
    ) -> str:
        """Save a bundle and return its path. It is registered last, so partial writes are never visible.

        The run supersedes only runs of the same ``kind`` and, if ``trial`` is given, only if it beat the champion.
        ``trained_on`` identifies the training inputs so that a rerun can find the existing run.
        """
        now = datetime.now(UTC)
        record = forecaster.model.to_record() | {
            "run_id": round(now.timestamp() * 1e6),
            "name": f"run-{now:%Y%m%d-%H%M%S-%f}",
            "trained_at": now.replace(tzinfo=None),
            "mae": forecaster.mae,
            "power": forecaster.power,
            "curve": forecaster.curve,
            "kind": kind,
            "trained_on": trained_on,
            "may_serve": trial is None or trial.test_mae < trial.rival_test_mae,
            **(trial._asdict() if trial else {}),
        }
        bundle_path = self.bundle(record["name"])
        forecaster.encoder.save(f"{bundle_path}/encoder")
        local_table(self.spark, [record], RUN_SCHEMA).write.parquet(
            f"{bundle_path}/run"
        )
        local_table(self.spark, [record], ENTRY_SCHEMA).write.parquet(
            f"{self.folder}/registry", "append"
        )
        return bundle_path

    def entries(self) -> DataFrame:
        """Return one row per completed bundle. Raise LookupError if none has been saved."""
        if not files.exists(self.spark, f"{self.folder}/registry"):
            raise LookupError(f"No model has been saved in {self.folder}")
        return self.spark.read.schema(ENTRY_SCHEMA).parquet(f"{self.folder}/registry")

    def tree_runs(self) -> DataFrame:
        """Return the registered boosted-tree runs in the format expected by the model reports."""
        paths = [
            f"{self.bundle(entry['name'])}/run"
            for entry in self.entries().select("name").collect()
        ]
        return (
            self.spark.read.schema(RUN_SCHEMA)
            .parquet(*paths)
            .filter(F.col("nodes").isNotNull())
        )

    def trained_on(self, inputs: str) -> Row | None:
        """Return the entry of the earliest run trained on ``inputs``, or None."""
        if not files.exists(self.spark, f"{self.folder}/registry"):
            return None
        return (
            self.entries()
            .filter(F.col("trained_on") == inputs)
            .orderBy("run_id")
            .first()
        )

    def newest_entry(self, kind: str = SERVING_KIND) -> Row:
        """Return the entry of the latest run of ``kind``, excluding rejected challengers."""
        return get_latest_run(
            self.entries().filter((F.col("kind") == kind) & F.col("may_serve"))
        ).first()

    def load_newest(self, kind: str = SERVING_KIND) -> Forecaster:
        return load_forecaster(self.spark, self.bundle(self.newest_entry(kind)["name"]))
