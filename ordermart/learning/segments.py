"""Customer segmentation by clustering on recency, frequency and monetary value (RFM) instead of fixed thresholds."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.learning.clustering import fit_deterministic_kmeans

MEASURES = ("monetary", "frequency", "recency_days")


def cluster_customers(customers: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a `segment` column by running k-means on the log-transformed, standardized RFM measures.

    Segments are numbered from 0 in ascending order of revenue and are deterministic for a given input.
    """
    log_cols = [
        F.log1p(F.greatest(F.col(measure).cast("double"), F.lit(0.0)))
        for measure in MEASURES
    ]
    stat_exprs = [
        F.round(agg_func(log_col), 9)
        for log_col in log_cols
        for agg_func in (F.avg, F.stddev_pop)
    ]
    count, *stats = customers.agg(F.count("*"), *stat_exprs).first()
    if count == 0:
        return customers.withColumn("segment", F.lit(0))
    scaled_cols = [
        (log_col - mean) / stddev if stddev else F.lit(0.0)
        for log_col, mean, stddev in zip(log_cols, stats[::2], stats[1::2])
    ]

    def vectorize(df: DataFrame) -> DataFrame:
        return df.withColumn("features", array_to_vector(F.array(*scaled_cols)))

    model = fit_deterministic_kmeans(
        customers.select(*MEASURES), count, vectorize, num_segments
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    ranks = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(vectorize(customers)).select(
        *customers.columns, ranks[F.col("prediction")].alias("segment")
    )
