"""K-means clustering of stores by category sales mix.

Categories are free text with unbounded cardinality, so shares are kept in long format, one row per
store and category. Initial clusters are fitted on fixed-width hashed features, then refined with
Lloyd's algorithm on the exact shares until each store is assigned to its nearest centroid.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    pmod,
    sequence,
    signum,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from stockweave.functions.numeric import clamp_non_negative, zero_if_null
from stockweave.functions.text import trimmed_or_null
from stockweave.models.dimensions import with_product
from stockweave.operators.joins import lookup
from stockweave.sources.scratch import reliable_checkpoint

# k-means can converge to a poor local optimum, so try several seeds and keep the best model.
SEEDS = (1, 2, 3)
SKETCH_WIDTH = 512
MAX_ITERATIONS = 50


def store_clusters(
    lines: DataFrame, dim_sku: DataFrame, n_clusters: int = 4
) -> DataFrame:
    """Return each store's cluster and the distance from its category mix to the cluster centroid."""
    shares = reliable_checkpoint(compute_category_shares(lines, dim_sku))
    if shares.isEmpty():
        return shares.select(
            "store_id",
            "total_units",
            lit(0).alias("cluster_id"),
            lit(0.0).alias("distance"),
        )

    assignments = _cluster_hashed_features(shares, n_clusters)
    for _ in range(MAX_ITERATIONS):
        store_distances = reliable_checkpoint(
            _compute_centroid_distances(shares, assignments)
        )
        if store_distances.filter("nearest != cluster_id").isEmpty():
            break
        assignments = store_distances.select(
            "store_id", col("nearest").alias("cluster_id")
        )
    return store_distances.drop("nearest")


def compute_category_shares(lines: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """Compute each category's ``share`` of a store's ``total_units``, excluding uncategorised products."""
    sales = lines.filter(col("quantity") > 0).dropna(subset="store_id")
    sku_units = sales.groupBy("store_id", "sku_id").agg(
        F.sum("quantity").alias("units")
    )
    cleaned_skus = dim_sku.withColumn("category", trimmed_or_null("category"))
    categorised_sales = with_product(sku_units, cleaned_skus, "category").dropna(
        subset="category"
    )
    category_units = categorised_sales.groupBy("store_id", "category").agg(
        F.sum("units").alias("units")
    )
    store_totals = category_units.groupBy("store_id").agg(
        F.sum("units").alias("total_units")
    )
    return (
        lookup(category_units, store_totals, ["store_id"])
        .withColumn("share", col("units") / col("total_units"))
        .drop("units")
    )


def _cluster_hashed_features(shares: DataFrame, n_clusters: int) -> DataFrame:
    """Run k-means on category shares after signed feature hashing, which approximately preserves distances."""
    category_hash = xxhash64("category")
    by_bucket = shares.groupBy(
        "store_id", pmod(category_hash, lit(SKETCH_WIDTH)).alias("slot")
    )
    by_store = by_bucket.agg(
        F.sum(col("share") * signum(category_hash)).alias("value")
    ).groupBy("store_id")
    sparse = by_store.agg(
        map_from_entries(collect_list(struct("slot", "value"))).alias("values")
    )
    dense = transform(
        sequence(lit(0), lit(SKETCH_WIDTH - 1)),
        lambda bucket: zero_if_null(col("values")[bucket]),
    )
    hashed_features = reliable_checkpoint(
        sparse.select("store_id", array_to_vector(dense).alias("features"))
    )
    k = hashed_features.select("features").distinct().limit(n_clusters).count()
    if k < 2:
        return hashed_features.select("store_id", lit(0).alias("cluster_id"))
    models = [
        KMeans(k=k, seed=seed, maxIter=50, predictionCol="cluster_id").fit(
            hashed_features
        )
        for seed in SEEDS
    ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(hashed_features)
        .drop("features")
    )


def _compute_centroid_distances(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each store's Euclidean ``distance`` to its assigned centroid and the ID of its ``nearest`` cluster."""
    share = col("share")
    cluster_id = col("cluster_id")
    cluster_sizes = dict(assignments.groupBy("cluster_id").count().collect())
    shares = lookup(shares, assignments, ["store_id"])
    mean_shares = [
        (F.sum(when(cluster_id == i, share)) / size).alias(f"mean_{i}")
        for i, size in cluster_sizes.items()
    ]
    centroids = reliable_checkpoint(shares.groupBy("category").agg(*mean_shares))
    centroid_stats = centroids.agg(
        *[
            struct(count(f"mean_{i}"), F.sum(col(f"mean_{i}") ** 2))
            for i in cluster_sizes
        ]
    ).first()

    def build_candidate(
        candidate_id: int, n_categories: int, squared_norm: float
    ) -> Column:
        mean = col(f"mean_{candidate_id}")
        unsold_squared_distance = clamp_non_negative(
            when(
                count(mean) < n_categories, squared_norm - zero_if_null(F.sum(mean**2))
            )
        )
        distance = sqrt(
            F.sum((share - zero_if_null(mean)) ** 2) + unsold_squared_distance
        ).alias("distance")
        return struct(
            distance,
            (cluster_id != candidate_id).alias("moves"),
            lit(candidate_id).alias("cluster_id"),
        )

    candidates = array(
        *[build_candidate(i, *stats) for i, stats in zip(cluster_sizes, centroid_stats)]
    )
    return (
        lookup(shares, centroids, ["category"])
        .groupBy("store_id", "total_units", "cluster_id")
        .agg(
            F.filter(candidates, lambda candidate: ~candidate["moves"])[0][
                "distance"
            ].alias("distance"),
            array_min(candidates)["cluster_id"].alias("nearest"),
        )
    )
