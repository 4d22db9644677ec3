"""Cluster stores by the mix of categories they purchase."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    lit,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from caskwork.plans.sales.strengths import join_strength
from caskwork.storage.scratch import materialize

STORES_PER_TASK = 2000
MAX_TASKS = 4096
KMEANS_RUNS = 3


def compute_category_mixes(
    sales: DataFrame, lookup: DataFrame, min_lines: int
) -> DataFrame:
    """Return each store's ``line_count`` and ``mix``, the share of its lines in each lookup category.

    Only lines that match the lookup are counted. Stores with fewer than ``min_lines`` are excluded.
    """
    matched_sales = join_strength(
        sales.filter("store_number IS NOT NULL"), lookup, "left_semi"
    )
    stores = (
        matched_sales.groupBy("store_number", "category_name")
        .count()
        .groupBy("store_number")
        .agg(
            F.sum("count").alias("line_count"),
            map_from_entries(collect_list(struct("category_name", "count"))).alias(
                "lines"
            ),
        )
        .filter(col("line_count") >= min_lines)
        .withColumn(
            "names", lookup.agg(sort_array(collect_set("category_name"))).scalar()
        )
    )
    mix = transform(
        "names",
        lambda name: zeroifnull(try_element_at("lines", name)) / col("line_count"),
    )
    return stores.select("store_number", "line_count", mix.alias("mix"))


def segment_stores(
    sales: DataFrame, lookup: DataFrame, k: int = 5, min_lines: int = 20, seed: int = 0
) -> DataFrame:
    """Run k-means on category mixes and return each store's ``cluster`` and ``distance`` to its centroid."""
    mixes = materialize(compute_category_mixes(sales, lookup, min_lines), "store-mixes")
    store_count, distinct_mix_count = mixes.agg(
        count("*"), count_distinct("mix")
    ).first()
    if distinct_mix_count < 2:
        return mixes.drop("mix").withColumns({"cluster": lit(0), "distance": lit(0.0)})

    # Initial centroids are sampled per partition, so partitioning and row order must depend only on the data.
    num_partitions = min(MAX_TASKS, 1 + store_count // STORES_PER_TASK)
    partitioned = mixes.repartition(
        num_partitions, "store_number"
    ).sortWithinPartitions("store_number")
    features = partitioned.select(array_to_vector("mix").alias("features")).persist()
    try:
        model = _fit_kmeans(features, min(k, distinct_mix_count), seed)
    finally:
        features.unpersist()

    predictions = model.transform(mixes.withColumn("features", array_to_vector("mix")))
    centroids = predictions.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    squared_diffs = zip_with(
        "mix", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there are at most k centroids.
    with_centroids = predictions.join(broadcast(centroids), "cluster")
    return with_centroids.select(
        "store_number", "line_count", "cluster", distance.alias("distance")
    )


def _fit_kmeans(features: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit several models and return the one with the fewest empty clusters, breaking ties by training cost."""
    estimators = [
        KMeans(
            k=k,
            seed=seed * KMEANS_RUNS + run,
            initSteps=2 + run,
            maxIter=100,
            tol=1e-5,
            predictionCol="cluster",
        )
        for run in range(KMEANS_RUNS)
    ]

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return k - sum(map(bool, model.summary.clusterSizes)), round(
            model.summary.trainingCost, 9
        )

    with ThreadPoolExecutor(KMEANS_RUNS) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(features.sparkSession)(est.fit), features
            )
            for est in estimators
        ]
        return min((future.result() for future in futures), key=selection_key)
