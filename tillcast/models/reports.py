"""Evaluation and feature importance reports for saved boosted-tree runs."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numbers import absolute_error, tweedie_deviance
from tillcast.models.blocks import row_limited_batches
from tillcast.models.registry import get_latest_run
from tillcast.models.settings import FULL_FIT, TWEEDIE_POWER
from tillcast.models.trees import TreeEnsemble
from tillcast.session import materialize

MODELS_PER_PASS = 16


def describe_runs(runs: DataFrame) -> DataFrame:
    return runs.selectExpr(
        "run_id",
        "trained_at",
        "mae",
        "size(features) AS feature_count",
        "size(array_distinct(nodes.tree)) AS tree_count",
    )


def split_importance(runs: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank each run's features by split count, breaking ties by the run's feature order."""
    counts_expr = "transform(features, name -> bigint(size(filter(nodes.feature, tested -> tested = name))))"
    split_counts = runs.selectExpr(
        "run_id", "features", f"posexplode({counts_expr}) AS (place, splits)"
    )
    split_counts = split_counts.selectExpr(
        "run_id", "features[place] AS feature", "splits", "place"
    )
    rank_no = F.row_number().over(
        Window.partitionBy("run_id").orderBy(F.desc("splits"), "place")
    )
    ranked = split_counts.select(
        "run_id", "feature", "splits", rank_no.alias("rank_no")
    )
    return ranked.withColumn("is_top", F.col("rank_no") <= top_n)


def _evaluate_runs(
    runs: DataFrame, evaluate: Callable[[dict[int, TreeEnsemble]], DataFrame]
) -> DataFrame:
    """Evaluate one batch of models per scan to avoid loading a large registry into memory."""
    with row_limited_batches(runs.sparkSession):
        batch_results = [
            materialize(
                evaluate(
                    {run["run_id"]: TreeEnsemble.from_row(run) for run in run_batch}
                )
            )
            for run_batch in batched(runs.toLocalIterator(), MODELS_PER_PASS)
        ]
    if not batch_results:
        raise LookupError("No model has been saved")
    return reduce(DataFrame.unionByName, batch_results)


def compare_runs(runs: DataFrame, encoded: DataFrame) -> DataFrame:
    """Compute each run's MAE and Tweedie deviance on ``encoded``, rank by MAE and flag the latest run."""

    def evaluate(models: dict[int, TreeEnsemble]) -> DataFrame:
        forecasts = [
            F.struct(
                F.lit(run_id).cast("bigint").alias("run_id"),
                model.prediction().alias("forecast"),
            )
            for run_id, model in models.items()
        ]
        scored = encoded.select("sales", F.array(*forecasts).alias("all"))
        deviance = tweedie_deviance(F.col("sales"), F.col("forecast"), TWEEDIE_POWER)
        by_run = scored.select("sales", F.inline_outer("all")).groupBy("run_id")
        return by_run.agg(
            F.count("*").alias("row_count"),
            F.avg(absolute_error("forecast")).alias("test_mae"),
            F.avg(deviance).alias("tweedie_deviance"),
        )

    rank_no = F.row_number().over(Window.orderBy("test_mae", "run_id"))
    is_latest = F.col("run_id") == get_latest_run(runs).select("run_id").scalar()
    return _evaluate_runs(runs, evaluate).withColumns(
        {"rank_no": rank_no, "is_latest": is_latest}
    )


def error_curves(runs: DataFrame, encoded: DataFrame) -> DataFrame:
    """Compute each run's ``validation_mae`` after every boosting round (``round_no``)."""

    def evaluate(models: dict[int, TreeEnsemble]) -> DataFrame:
        def sum_partition_errors(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            error_sums = {
                run_id: np.zeros(len(model.trees)) for run_id, model in models.items()
            }
            num_rows = 0
            for batch in batches:
                sales, num_rows = np.asarray(batch["sales"]), num_rows + batch.num_rows
                for run_id, model in models.items():
                    stages = model.staged_predictions(
                        model.encode(batch), batch.num_rows
                    )
                    error_sums[run_id] += [
                        np.abs(sales - predictions).sum() for predictions in stages
                    ]
            if num_rows:
                columns = [
                    list(error_sums),
                    list(error_sums.values()),
                    [num_rows] * len(error_sums),
                ]
                yield pa.record_batch(columns, ["run_id", "missed", "rows"])

        inputs = encoded.select(
            "sales", *{name for model in models.values() for name in model.inputs}
        )
        partial_sums = inputs.mapInArrow(
            sum_partition_errors, "run_id bigint, missed array<double>, rows bigint"
        )
        round_errors = partial_sums.selectExpr(
            "run_id", "rows", "posexplode(missed) AS (place, missed)"
        )
        round_errors = round_errors.groupBy(
            "run_id", (F.col("place") + 1).alias("round_no")
        )
        # Decimal sums do not depend on order, so rounds with equal errors stay exactly equal.
        mae = F.sum(F.col("missed").cast("decimal(38,12)")).cast("double") / F.sum(
            "rows"
        )
        return round_errors.agg(mae.alias("validation_mae"))

    return _evaluate_runs(runs, evaluate)


def apply_early_stopping(
    curves: DataFrame, patience: int = FULL_FIT.patience
) -> DataFrame:
    """Truncate each curve after ``patience`` rounds without improvement and flag the best remaining round."""
    run_window = Window.partitionBy("run_id")
    best_round = F.min(F.struct("validation_mae", "round_no")).over(
        run_window.orderBy("round_no")
    )["round_no"]
    should_stop = F.col("round_no") - F.col("best_so_far") >= patience
    last_round = F.coalesce(
        F.min(F.when(should_stop, F.col("round_no"))).over(run_window), "round_no"
    )
    is_best = F.col("round_no") == F.max("best_so_far").over(run_window)
    return (
        curves.withColumn("best_so_far", best_round)
        .withColumn("last_round", last_round)
        .filter("round_no <= last_round")
        .select(*curves.columns, is_best.alias("is_best"))
    )
