"""Resumable jobs that label items with demand archetypes using an LLM."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.prompts import BY_PROFILE, ItemDescription
from tillcast.jobs.calls import CallLog, filter_unanswered
from tillcast.language.backends import LiveBackend
from tillcast.operators import labels
from tillcast.sources.tables import StoredTable

log = logging.getLogger(__name__)

SAVE_EVERY = 5


def _with_null_reply_id(df: DataFrame) -> DataFrame:
    return df.selectExpr("item_id", "llm_archetype", "NULL::bigint AS reply_id")


def seed_labels(table: StoredTable, saved_labels: DataFrame) -> None:
    """Initialize the label table from ``saved_labels`` if it does not exist."""
    if not table.exists():
        table.replace(_with_null_reply_id(saved_labels))


def _recover_call_log(table: StoredTable) -> CallLog:
    """Recover any labels logged by an interrupted run and return the table's call log."""
    call_log = CallLog(table.spark, f"{table.folder}/calls", ["batch_no"])
    if call_log.recover():
        logged_labels = _with_null_reply_id(
            labels.validate_labels(call_log.table.read())
        )
        table.upsert(
            filter_unanswered(logged_labels, table).dropDuplicates(["item_id"])
        )
    return call_log


def label_items(
    items: DataFrame,
    backend: LiveBackend,
    table: StoredTable,
    description: ItemDescription = BY_PROFILE,
    trial_items: int | None = None,
    batch_size: int = labels.BATCH_SIZE,
    save_every: int = SAVE_EVERY,
) -> DataFrame:
    """Label the ``items`` missing from ``table``, upsert them, and return them with their ``batch_no``.

    Replies are checkpointed every ``save_every`` calls, so an interrupted run can be resumed.
    If set, ``trial_items`` limits how many pending items are labelled.
    """
    call_log = _recover_call_log(table)
    pending = filter_unanswered(items, table)
    if trial_items is not None:
        pending = labels.select_trial_items(pending, trial_items)

    prompts = labels.build_archetype_prompts(
        labels.assign_batches(pending, batch_size), description
    )
    replies = call_log.ask(
        prompts, replace(backend, calls_per_task=save_every), F.col("batch_no")
    )
    new_labels = labels.validate_labels(replies).select(
        "item_id", "batch_no", "llm_archetype"
    )
    table.upsert(_with_null_reply_id(new_labels))
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Items per archetype: %s",
            dict(table.read().groupBy("llm_archetype").count().collect()),
        )
    return new_labels


def merge_labels(replies: DataFrame, table: StoredTable) -> DataFrame:
    """Backfill items missing from ``table`` with their earliest label in the logged replies."""
    _recover_call_log(table)
    table.upsert(
        filter_unanswered(
            labels.get_earliest_labels(labels.extract_logged_labels(replies)), table
        )
    )
    return table.read()
