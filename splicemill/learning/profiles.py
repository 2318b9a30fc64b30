"""Cluster junctions by their read distribution across tissues."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splicemill.errors import NotConvergedError
from splicemill.operators.expression import build_tissue_peak_matrix
from splicemill.plans.sizing import materialize_lookup
from splicemill.schemas import JUNCTION_COLUMNS
from splicemill.storage.parquet import materialize_with_count

NUM_CLUSTERS = 12
MIN_TOTAL_READS = 20
# Iteration stops once no centroid moves further than this; profiles are normalized to sum to 1.
CONVERGENCE_TOLERANCE = 0.002
PROFILES_PER_TASK = 200_000
MIN_TASKS = 8


def cluster_tissue_profiles(
    tissue_peaks_df: DataFrame, seed: int = 1, max_iterations: int = 300
) -> DataFrame:
    """Run k-means on the normalized tissue peak profiles of junctions with enough reads.

    ``squared_distance`` is measured to the mean of the junctions finally assigned to the cluster.
    Raises ``NotConvergedError`` if the centroids do not converge within ``max_iterations``.
    """
    matrix_df, _ = build_tissue_peak_matrix(tissue_peaks_df)
    profiles_df, n_profiles = materialize_with_count(
        matrix_df.selectExpr(
            "*", "aggregate(peaks, 0L, (sum, reads) -> sum + reads) AS total_reads"
        )
        .filter(f"total_reads >= {MIN_TOTAL_READS}")
        .selectExpr(
            *JUNCTION_COLUMNS,
            "total_reads",
            "transform(peaks, reads -> reads / total_reads) AS profile",
        )
    )
    if n_profiles == 0:
        return profiles_df.drop("profile").selectExpr(
            "*", "0 AS cluster_no", "0D AS squared_distance"
        )

    # Initial centroids are sampled by position, so partitioning and order must be deterministic.
    n_partitions = max(MIN_TASKS, math.ceil(n_profiles / PROFILES_PER_TASK))
    features_df = (
        profiles_df.repartition(n_partitions, *JUNCTION_COLUMNS)
        .sortWithinPartitions(*JUNCTION_COLUMNS)
        .withColumn("features", array_to_vector(F.col("profile")))
    )
    kmeans = KMeans(
        k=NUM_CLUSTERS,
        seed=seed,
        maxIter=max_iterations,
        tol=CONVERGENCE_TOLERANCE,
        predictionCol="cluster_no",
    )
    model = kmeans.fit(features_df)
    if model.summary.numIter >= max_iterations:
        raise NotConvergedError(
            f"The clusters did not settle in {max_iterations} iterations"
        )
    clustered_df = model.transform(features_df)
    centroids_df = clustered_df.groupBy("cluster_no").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    )
    squared_diffs_expr = "zip_with(profile, centre, (own, mean) -> pow(own - mean, 2))"
    return clustered_df.join(materialize_lookup(centroids_df), "cluster_no").selectExpr(
        *JUNCTION_COLUMNS,
        "total_reads",
        "cluster_no",
        f"aggregate({squared_diffs_expr}, 0D, (total, gap) -> total + gap) AS squared_distance",
    )
