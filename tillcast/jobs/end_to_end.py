"""End-to-end pipeline from raw CSV exports to forecasts for the test period."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import SERIES_DATE_KEY
from tillcast.jobs.features import build_feature_table
from tillcast.jobs.ingest import ingest_csv
from tillcast.jobs.labelling import label_items, seed_labels
from tillcast.jobs.training import train_forecaster, training_digest
from tillcast.language.backends import LiveBackend
from tillcast.models.registry import ModelRegistry, load_forecaster
from tillcast.models.settings import FULL_FIT, BoostingSettings
from tillcast.operators.profiles import item_profile
from tillcast.operators.splits import compute_split_cutoffs
from tillcast.sources.warehouse import Warehouse


def run_forecast_pipeline(
    spark: SparkSession,
    raw_folder: str,
    work_folder: str,
    backend: LiveBackend,
    saved_labels: DataFrame | None = None,
    settings: BoostingSettings = FULL_FIT,
    multi_line: bool = False,
) -> DataFrame:
    """Ingest, build features, label, train and forecast. Each stage reads the persisted upstream output.

    A failed stage aborts the pipeline. A restart reuses the output of completed stages: the converted
    tables, the feature table, the saved labels and the model trained on them with the same settings.
    """
    warehouse = Warehouse(spark, work_folder)
    inputs = ingest_csv(spark, raw_folder, f"{work_folder}/raw", multi_line)
    if not warehouse.features.exists():
        build_feature_table(spark, inputs.folder, warehouse.features.folder)

    if saved_labels is not None:
        seed_labels(warehouse.labels, saved_labels)
    label_items(item_profile(inputs.export, inputs.prices), backend, warehouse.labels)

    features = warehouse.features.read()
    labels = warehouse.labels.read()
    registry = ModelRegistry(spark, warehouse.model_folder)
    digest = training_digest(features, labels, settings)
    if existing_entry := registry.trained_on(digest):
        bundle = registry.bundle(existing_entry["name"])
        test_df = features.filter(compute_split_cutoffs(features).is_test)
    else:
        run = train_forecaster(
            features, labels, registry.folder, settings=settings, trained_on=digest
        )
        bundle, test_df = run.bundle, run.data.test
    scored = load_forecaster(spark, bundle).predict(test_df)
    return warehouse.test_forecasts.replace(
        scored.select(*SERIES_DATE_KEY, "sales", "llm_archetype", "predicted_sales")
    )
