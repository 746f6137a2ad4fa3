"""Mix corpus sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.texts import WORD_PATTERN
from tillcast.operators.keyed import with_join_hint
from tillcast.session import stage

Weights = Mapping[str | None, float] | Sequence[float]

WEIGHTS = (5, 2, 1)
VOLUME = 1.5
MAX_EPOCHS = 2.0


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        named_weights = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)).cast("array<string>"),
            F.lit(list(named_weights.values())),
        )
        matched_weight = F.when(F.col("source").isNull(), weights.get(None)).otherwise(
            F.try_element_at(weight_map, "source")
        )
        return F.coalesce(matched_weight, F.lit(0.0))
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(weights)
    return F.get(F.lit([float(weight) for weight in weights]), weight_index)


def compute_source_rates(
    sizes: DataFrame, weights: Weights, volume: float, max_epochs: float
) -> DataFrame:
    """Aggregate ``size`` by ``source`` and compute each source's ``source_size``, ``target`` and sampling ``rate``.

    Targets are allocated by water-filling: each is the source's weight times a common level, capped at its
    ceiling. Sources saturate in order of ceiling divided by weight. Each source gives a candidate level by
    assuming that all preceding sources are saturated. No candidate exceeds the true level and one equals it,
    so the maximum is used. The unpartitioned windows process only one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.withColumns(
        {
            "weight": _source_weight(weights),
            "ceiling": F.col("source_size") * float(max_epochs),
        }
    )
    saturation_window = Window.orderBy(
        F.try_divide("ceiling", "weight").asc_nulls_last(), "source"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(name: str) -> Column:
        return F.coalesce(
            F.sum(name).over(
                saturation_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0.0),
        )

    remaining_budget = volume * F.sum("source_size").over(full_window) - sum_preceding(
        "ceiling"
    )
    levels = totals.withColumn(
        "level",
        F.try_divide(
            remaining_budget,
            F.sum("weight").over(full_window) - sum_preceding("weight"),
        ),
    )
    target = F.least(
        "ceiling",
        F.coalesce(F.max("level").over(full_window) * F.col("weight"), F.lit(0.0)),
    )
    targets = levels.select("source", "source_size", target.alias("target"))
    return targets.withColumn(
        "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights = WEIGHTS,
    volume: float = VOLUME,
    max_epochs: float = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """Resample the corpus to ``volume`` times its size, returning one row per sampled copy of a document.

    ``weights`` maps each ``source`` to its weight (0 if absent), or is a list assigned round-robin to the
    sources in code-point order, nulls last. Each source is capped at ``max_epochs`` epochs, and any shortfall
    is redistributed to the others by weight. ``size`` measures a document and defaults to its word count.

    A document appears floor(rate) times, plus once more with probability equal to the rate's fractional part.
    Sampling uses a hash of its id, size and ``seed``, so it is deterministic across reruns and retries. Adds
    or replaces ``size``, ``source_size``, ``target``, ``rate`` and ``copy`` (zero-based). With ``keep_unused``,
    an unsampled document is kept as one row with a null ``copy``.

    Only one partial sum per source and task is shuffled, so a large source does not cause skew. The rates are
    broadcast unless there are over a million sources. A null source is treated as a separate source, and a
    null id is hashed like any other. Null and empty texts have size 0, and a source with only such texts has
    rate 0. Long texts are never split. Duplicate rows are each counted and get the same number of copies.
    Empty input produces empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, volume, max_epochs) < 0:
        raise ValueError(
            "Give at least one weight, and no negative weight, volume or max_epochs"
        )
    size = word_count() if size is None else F.coalesce(size, F.lit(0)).cast("long")
    docs_with_sizes = docs.select(
        "doc_id", "source", size.alias("size"), F.struct("*").alias("row")
    )
    rates = stage(
        compute_source_rates(
            docs_with_sizes, weights, volume, max_epochs
        ).withColumnRenamed("source", "rated")
    )
    docs_with_rates = docs_with_sizes.join(
        with_join_hint(rates, rates.count()), F.col("source").eqNullSafe(F.col("rated"))
    )

    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 11) / 2.0**53
    )
    n_copies = F.floor("rate") + (uniform_draw < F.col("rate") - F.floor("rate")).cast(
        "long"
    )
    copy_indices = F.transform(
        F.array_repeat(F.lit(0), F.col("copies").cast("int")), lambda _, i: i
    )
    exploded = docs_with_rates.withColumn("copies", n_copies).withColumn(
        "copy", F.explode_outer(copy_indices)
    )

    row = F.col("row")
    for name in ("size", "source_size", "target", "rate", "copy"):
        row = row.withField(name, F.col(name))
    sampled = exploded if keep_unused else exploded.filter(F.col("copy").isNotNull())
    return sampled.select(row.alias("row")).select("row.*")
