"""Item batching for LLM labelling, and validation of the returned archetypes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import ARCHETYPES, PROFILE_STATISTICS, UNKNOWN
from tillcast.functions.prompts import (
    BY_PROFILE,
    ItemDescription,
    build_archetype_prompt,
)
from tillcast.functions.replies import parse_json_entries, get_last_entry
from tillcast.operators.ordering import add_row_numbers

BATCH_SIZE = 10
TRIAL_ITEMS = 60


def get_unlabelled_items(items: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the items without a saved label. A saved 'Unknown' counts as a label and is not retried."""
    return items.join(labels, "item_id", "left_anti")


def select_trial_items(pending: DataFrame, limit: int = TRIAL_ITEMS) -> DataFrame:
    return pending.orderBy("item_id").limit(limit)


def assign_batches(items: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Add ``batch_no``, splitting the items in id order into batches of ``size``; the last may be smaller."""
    if size < 1:
        raise ValueError("A batch must hold at least one item")
    return add_row_numbers(items, ["item_id"], "place").selectExpr(
        *items.columns, f"place DIV {size} AS batch_no"
    )


def build_archetype_prompts(
    batched_items: DataFrame, description: ItemDescription = BY_PROFILE
) -> DataFrame:
    """Return one row per batch with its ``item_ids`` and labelling ``prompt``."""
    entry = F.struct("item_id", description.line().alias("line"))
    batches = batched_items.groupBy("batch_no").agg(
        F.sort_array(F.collect_list(entry)).alias("items")
    )
    prompt = build_archetype_prompt(
        F.col("batch_no"), F.col("items.line"), description.legend
    )
    return batches.select(
        "batch_no", F.col("items.item_id").alias("item_ids"), prompt.alias("prompt")
    )


def parse_label_replies(calls: DataFrame) -> DataFrame:
    """Add ``answers``: each reply's (item id, label) pairs, or null if the reply is not a single JSON object."""
    return calls.withColumn("answers", parse_json_entries(F.col("reply")))


def validate_labels(calls: DataFrame) -> DataFrame:
    """Return one row per call and requested item, with its ``outcome`` and validated ``llm_archetype``.

    The outcome is 'bad_reply', 'missing', 'invalid_label' or 'valid'. Only an exact archetype match is
    valid; everything else is labelled 'Unknown'. Extra columns on ``calls`` are passed through.
    """
    passthrough_cols = calls.drop("item_ids", "prompt", "reply").columns
    item_id = F.explode(F.array_distinct(F.array_compact("item_ids"))).alias("item_id")
    items = parse_label_replies(calls).select(*passthrough_cols, "answers", item_id)
    items = items.withColumn(
        "answer", get_last_entry(F.col("answers"), F.col("item_id"))
    )
    is_valid = F.col("answer.value").isin(*ARCHETYPES)
    outcome = (
        F.when(F.col("answers").isNull(), "bad_reply")
        .when(F.col("answer").isNull(), "missing")
        .when(is_valid, "valid")
        .otherwise("invalid_label")
    )
    label = F.when(is_valid, F.col("answer.value")).otherwise(UNKNOWN)
    return items.select(
        *passthrough_cols,
        "item_id",
        outcome.alias("outcome"),
        label.alias("llm_archetype"),
    )


def extract_logged_labels(replies: DataFrame) -> DataFrame:
    """Deduplicate logged labelling calls by ``reply_id`` and return their validated labels."""
    return validate_labels(replies.dropDuplicates(["reply_id"]))


def get_earliest_labels(validated_labels: DataFrame) -> DataFrame:
    """Return the earliest label for each item, even if it is 'Unknown'."""
    earliest = F.min(F.struct("replied_at", "reply_id", "llm_archetype")).alias("first")
    return (
        validated_labels.groupBy("item_id")
        .agg(earliest)
        .select("item_id", "first.llm_archetype", "first.reply_id")
    )


def label_consensus(validated_labels: DataFrame, saved_labels: DataFrame) -> DataFrame:
    """Return each item's majority label, its share of valid votes and whether it matches the saved label."""
    candidates = sorted(ARCHETYPES)
    vote_counts = validated_labels.groupBy("item_id").agg(
        F.count("*").alias("asked"),
        F.count_if(F.col("outcome") == "valid").alias("valid_votes"),
        F.array(
            *(F.count_if(F.col("llm_archetype") == label) for label in candidates)
        ).alias("votes"),
    )
    max_votes = F.array_max("votes")
    top_label = F.element_at(
        F.lit(candidates), F.array_position("votes", max_votes).cast("int")
    )
    majority_label = F.when(F.col("valid_votes") > 0, top_label).otherwise(UNKNOWN)
    return vote_counts.join(saved_labels, "item_id", "left").select(
        "item_id",
        "asked",
        "valid_votes",
        majority_label.alias("majority_label"),
        F.try_divide(max_votes, "valid_votes").alias("agreement"),
        (majority_label == F.col("llm_archetype")).alias("matches_saved"),
    )


def archetype_distribution(labels: DataFrame, profile: DataFrame) -> DataFrame:
    """Return each archetype's item count, share of all items and mean statistics over its profiled items."""
    total_items = labels.agg(F.count("*")).scalar()
    groups = labels.join(profile, "item_id", "left").groupBy("llm_archetype")
    totals = groups.agg(
        F.count("*").alias("item_count"),
        F.count("avg_price").alias("profiled_items"),
        *(F.avg(name).alias(name) for name in PROFILE_STATISTICS),
    )
    share = (F.col("item_count") / total_items).alias("item_share")
    return totals.select(
        "llm_archetype", "item_count", share, "profiled_items", *PROFILE_STATISTICS
    )
