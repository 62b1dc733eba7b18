"""Deterministic k-means: the same rows produce the same clusters regardless of input partitioning."""

from collections.abc import Callable

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.scratch import checkpoint
from ordermart.session import run_concurrently

ROWS_PER_PARTITION = 50_000
MAX_PARTITIONS = 20_000
SEEDS = (1, 2, 3)


def fit_deterministic_kmeans(
    points: DataFrame,
    row_count: int,
    vectorize: Callable[[DataFrame], DataFrame],
    num_clusters: int,
) -> KMeansModel:
    """Fit k-means once per seed and return the model with the lowest training cost.

    `row_count` is the number of rows in `points`, and `vectorize` must add a `features` column.
    Centroid initialization samples rows by position, so duplicates are collapsed into weighted rows,
    which are then partitioned and sorted by value alone.
    """
    num_partitions = min(row_count // ROWS_PER_PARTITION + 2, MAX_PARTITIONS)
    weighted = points.groupBy(points.columns).agg(F.count("*").alias("weight"))
    partitioned = weighted.repartition(
        num_partitions, *points.columns
    ).sortWithinPartitions(points.columns)
    vectors = checkpoint(vectorize(partitioned).select("features", "weight"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, tol=0.005, weightCol="weight").fit(
            vectors
        )

    models = run_concurrently(points.sparkSession, fit, SEEDS).values()
    # Round the cost to ignore floating-point differences caused by task completion order.
    return min(
        models, key=lambda model: round(model.summary.trainingCost / row_count, 6)
    )
