"""Queries that assign and analyze archetypes, using rule-based stubs instead of live LLM calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.prompts import BY_LISTING
from tillcast.jobs import labelling
from tillcast.jobs.calls import CallLog
from tillcast.language import stand_ins
from tillcast.language.backends import LiveBackend
from tillcast.models import segments
from tillcast.operators import labels
from tillcast.operators.encoding import attach_archetype
from tillcast.operators.profiles import item_profile, listing_profile
from tillcast.plans.workspace import Workspace
from tillcast.sources.tables import StoredTable


def _build_item_profile(data: Workspace) -> DataFrame:
    return item_profile(data.export, data.prices)


def _build_prompts(data: Workspace) -> DataFrame:
    return labels.build_archetype_prompts(
        labels.assign_batches(
            labels.get_unlabelled_items(_build_item_profile(data), data.labels)
        )
    )


def _label_table(data: Workspace) -> StoredTable:
    labelling.seed_labels(data.warehouse.labels, data.labels)
    return data.warehouse.labels


def archetype_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one prompt per batch of ten unlabelled items."""
    return _build_prompts(Workspace(spark, data_dir)).selectExpr(
        "batch_no",
        "size(item_ids) AS item_count",
        "array_join(item_ids, ',') AS item_ids",
        "prompt",
    )


def llm_label_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged reply to each labelling prompt, simulating a failure on every fifth call."""
    data = Workspace(spark, data_dir)
    backend = LiveBackend.of(stand_ins.label_with_outages)
    calls = CallLog(spark, data.output("calls"), ["batch_no"]).ask(
        _build_prompts(data), backend, F.col("batch_no")
    )
    return labels.parse_label_replies(calls).selectExpr(
        "batch_no",
        "size(item_ids) AS item_count",
        "reply IS NULL AS failed",
        "reply",
        "coalesce(array_size(answers), 0) AS answered",
    )


def label_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every profiled item that has no saved label, and return the complete label table."""
    data = Workspace(spark, data_dir)
    table = _label_table(data)
    labelling.label_items(
        _build_item_profile(data), LiveBackend.of(stand_ins.label_by_profile), table
    )
    all_labels = table.read().join(
        data.labels.selectExpr("item_id", "true AS was_saved"), "item_id", "left"
    )
    return all_labels.selectExpr(
        "item_id", "llm_archetype", "was_saved IS NULL AS is_new"
    )


def label_trial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the first 60 pending items as a trial run."""
    data = Workspace(spark, data_dir)
    backend = LiveBackend.of(stand_ins.label_by_profile)
    return labelling.label_items(
        _build_item_profile(data),
        backend,
        _label_table(data),
        trial_items=labels.TRIAL_ITEMS,
    )


def label_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each unlabelled new item, and return the label with the department, category and price used as input."""
    data = Workspace(spark, data_dir)
    items = listing_profile(data.table("new_listings"))
    backend = LiveBackend.of(stand_ins.label_by_listing)
    return items.join(
        labelling.label_items(items, backend, _label_table(data), BY_LISTING), "item_id"
    )


def validate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validated label per requested item in each recorded labelling call."""
    return labels.extract_logged_labels(
        Workspace(spark, data_dir).table("label_replies")
    ).drop("replied_at")


def merge_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the saved labels from the recorded replies of an interrupted run."""
    data = Workspace(spark, data_dir)
    return labelling.merge_labels(data.table("label_replies"), _label_table(data))


def label_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each item's label agreement across calls, and compare the consensus with its saved label."""
    data = Workspace(spark, data_dir)
    return labels.label_consensus(
        labels.extract_logged_labels(data.table("label_replies")), data.labels
    )


def archetype_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item count and typical demand and price for each archetype."""
    data = Workspace(spark, data_dir)
    return labels.archetype_distribution(data.labels, _build_item_profile(data))


def archetype_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the saved labels, save it and predict every item's archetype."""
    data = Workspace(spark, data_dir)
    items = segments.assign_splits(_build_item_profile(data), data.labels)
    classifier = segments.fit_archetype_classifier(
        items.filter(F.col("role") == "train")
    )
    classifier.save(data.output("classifier"))
    return classifier.transform(items).select(
        "item_id", "saved_label", "role", "predicted_label"
    )


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's unsupervised demand cluster alongside its archetype."""
    data = Workspace(spark, data_dir)
    return attach_archetype(
        segments.cluster_profiles(_build_item_profile(data)), data.labels
    )
