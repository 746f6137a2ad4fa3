"""Classify and cluster items into demand segments with MLlib, using only their profiles as features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import PROFILE_STATISTICS, UNKNOWN
from tillcast.operators.ordering import add_row_numbers
from tillcast.session import materialize

SEED = 42
HOLDOUT_EVERY = 5


def assign_splits(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``saved_label`` and ``role``: 'holdout' for every fifth labelled item, else 'train' or 'unlabelled'."""
    item_labels = labels.select(
        "item_id", F.nullif("llm_archetype", F.lit(UNKNOWN)).alias("saved_label")
    )
    items = profiles.join(item_labels, "item_id", "left").withColumn(
        "unlabelled", F.col("saved_label").isNull()
    )
    is_holdout = (F.col("place") + 1) % HOLDOUT_EVERY == 0
    role = (
        F.when(F.col("unlabelled"), "unlabelled")
        .when(is_holdout, "holdout")
        .otherwise("train")
    )
    numbered = add_row_numbers(items, ["unlabelled", "item_id"], "place")
    return numbered.withColumn("role", role).drop("unlabelled", "place")


def fit_archetype_classifier(train: DataFrame) -> PipelineModel:
    """Fit a decision tree pipeline on ``saved_label`` that adds ``predicted_label`` to item profiles."""
    labels = sorted(
        row.saved_label for row in train.select("saved_label").distinct().collect()
    )
    if not labels:
        raise ValueError("There are no labelled items to learn from")
    indexed = StringIndexerModel.from_labels(labels, "saved_label", "label").transform(
        train
    )
    stages = [
        VectorAssembler(inputCols=PROFILE_STATISTICS, outputCol="features"),
        DecisionTreeClassifier(
            maxDepth=4, maxBins=64, minInstancesPerNode=3, seed=SEED
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_label", labels=labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexed)


def _standardize_profiles(profiles: DataFrame) -> DataFrame:
    """Log-transform the skewed statistics, then scale every statistic to zero mean and unit variance."""
    log_scaled = profiles.select(
        "item_id",
        F.log1p("avg_daily_sales").alias("avg_daily_sales"),
        F.log1p("sales_volatility").alias("sales_volatility"),
        "zero_sales_pct",
        F.log1p(F.greatest("avg_price", F.lit(0.0))).alias("avg_price"),
    )
    log_scaled = materialize(log_scaled)
    moments = log_scaled.agg(
        *(F.array(F.avg(c), F.stddev_pop(c)).alias(c) for c in PROFILE_STATISTICS)
    ).first()

    def standardize(name: str) -> Column:
        mean, stddev = moments[name]
        return (
            (F.col(name) - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        )

    return log_scaled.withColumns(
        {name: standardize(name) for name in PROFILE_STATISTICS}
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each item's k-means ``cluster_no`` and its ``squared_distance`` to the cluster centroid."""
    assembler = VectorAssembler(inputCols=PROFILE_STATISTICS, outputCol="features")
    features = assembler.transform(_standardize_profiles(profiles))
    model = KMeans(k=num_clusters, predictionCol="cluster_no", tol=0.01, seed=SEED).fit(
        features
    )
    assignments = model.transform(features)
    centroid = F.struct(*(F.avg(name).alias(name) for name in PROFILE_STATISTICS))
    centroids = assignments.groupBy("cluster_no").agg(centroid.alias("centre"))
    squared_distance = sum(
        (F.col(name) - F.col(f"centre.{name}")) ** 2 for name in PROFILE_STATISTICS
    )
    with_centroids = assignments.join(F.broadcast(centroids), "cluster_no")
    return with_centroids.select(
        "item_id", "cluster_no", squared_distance.alias("squared_distance")
    )
