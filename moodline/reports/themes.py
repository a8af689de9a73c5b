"""Spherical k-means over term sets. Centroids are stored in a table to allow any vocabulary size."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.aggregates import total
from moodline.operators.corpus import explode_terms, columns_except
from moodline.operators.features import count_terms
from moodline.operators.lookup import Lookup, Size
from moodline.operators.ordering import top_k_per_group
from moodline.storage.scratch import (
    IterationScratch,
    cached,
    materialize,
    materialize_with_totals,
)

# Reassignment requires a cosine similarity gain above this, to prevent oscillation on ties.
_MIN_GAIN = 1e-7


@dataclass(frozen=True)
class TextClusters:
    """The result of clustering texts.

    Attributes:
        members: Each text's `cluster_id` and its `similarity` to that cluster's centroid.
        centres: One row per `term`, with an array `sums` of its total weight in each cluster.
        sizes: The number of texts in each cluster.
    """

    members: DataFrame
    centres: DataFrame
    sizes: list[int]

    def leading_terms(self, k: int = 10) -> DataFrame:
        """Return each cluster's size and its top `k` terms by centroid weight."""
        n_messages = F.lit(self.sizes)[F.col("cluster_id")].cast("bigint")
        weights = (
            self.centres.select("term", F.posexplode("sums").alias("cluster_id", "sum"))
            .filter("sum > 0")
            .withColumns(
                {"n_messages": n_messages, "weight": F.col("sum") / n_messages}
            )
            .select("cluster_id", "n_messages", "term", "weight")
        )
        return top_k_per_group(weights, ["cluster_id"], [F.desc("weight"), "term"], k)


@dataclass(frozen=True)
class _Centroids:
    """Each cluster's sum of unit vectors by term, the L2 norm of that sum, and its member count."""

    sums: Lookup
    lengths: list[float]
    sizes: list[int]


def cluster_texts(
    texts: DataFrame, k: int = 8, tolerance: float = 0.04
) -> TextClusters:
    """Cluster texts with non-empty `terms` by cosine similarity. Each text must have a unique key.

    Iterates until the fraction of texts closer to another centroid than to their own is at most
    `tolerance`. Every iteration increases the total similarity, so convergence is guaranteed.
    Vectors are partitioned once, and each iteration materializes only centroids and assignments.
    """
    term_sets = texts.withColumn("terms", F.sort_array(F.array_distinct("terms")))
    keys = columns_except(texts, "terms")
    scratch = IterationScratch()
    with cached(materialize(term_sets.filter(F.size("terms") > 0)), *keys) as vectors:
        members = _initialize_clusters(vectors, k)
        while True:
            with scratch.next():
                centroids = _compute_centroids(members, k)
                while 0 in centroids.sizes and (
                    reseeded := _reseed_empty_cluster(members, centroids.sizes.index(0))
                ):
                    members, centroids = reseeded, _compute_centroids(reseeded, k)
                assignments, totals = materialize_with_totals(
                    _find_nearest_centroids(members, centroids),
                    n_unsettled=F.count_if(F.col("best_id") != F.col("cluster_id")),
                )
            if totals["n_unsettled"] <= tolerance * sum(centroids.sizes):
                return TextClusters(
                    assignments.drop("best_id"), centroids.sums.table, centroids.sizes
                )
            new_assignments = assignments.select(
                *keys, F.col("best_id").alias("cluster_id")
            )
            members = vectors.join(new_assignments, keys)


def _initialize_clusters(texts: DataFrame, k: int) -> DataFrame:
    """Seed a cluster from each of the `k` most frequent terms and assign other texts by hash."""
    top_terms = count_terms(texts).orderBy(F.desc("n_occurrences"), "term").take(k)
    seed_ids = [
        F.when(F.array_contains("terms", row.term), i)
        for i, row in enumerate(top_terms)
    ]
    hash_bucket = F.pmod(F.hash("terms"), F.lit(k))
    return texts.withColumn("cluster_id", F.coalesce(*reversed(seed_ids), hash_bucket))


def _reseed_empty_cluster(members: DataFrame, empty_id: int) -> DataFrame | None:
    """Reassign one vector to an empty cluster from a cluster with at least two distinct vectors.

    Returns None if there is no such cluster.
    """
    vector_hash = F.xxhash64("terms")
    source_cluster = (
        members.groupBy("cluster_id")
        .agg(F.min(vector_hash).alias("low"), F.max(vector_hash).alias("high"))
        .filter("low != high")
        .orderBy("cluster_id")
        .first()
    )
    if source_cluster is None:
        return None
    new_cluster_id = F.when(vector_hash == source_cluster["high"], empty_id).otherwise(
        F.col("cluster_id")
    )
    return members.withColumn("cluster_id", new_cluster_id)


def _compute_centroids(members: DataFrame, k: int) -> _Centroids:
    def sum_by_cluster(value: Column) -> Column:
        return F.array(*(total(value, F.col("cluster_id") == i) for i in range(k)))

    # The squared entries of a unit vector sum to 1, so summing them counts the members.
    squared_weight = 1 / F.col("n_terms")
    table, totals = materialize_with_totals(
        explode_terms(members.withColumn("n_terms", F.size("terms")))
        .groupBy("term")
        .agg(
            sum_by_cluster(F.sqrt(squared_weight)).alias("sums"),
            sum_by_cluster(squared_weight).alias("members"),
        ),
        size=Size.aggregate("term"),
        squares=F.array(*(total(F.col("sums")[i] ** 2) for i in range(k))),
        members=F.array(*(total(F.col("members")[i]) for i in range(k))),
    )
    sums = Lookup(table.drop("members"), "term", Size(**totals["size"]), n_values=k + 2)
    return _Centroids(
        sums, [*map(math.sqrt, totals["squares"])], [*map(round, totals["members"])]
    )


def _find_nearest_centroids(members: DataFrame, centroids: _Centroids) -> DataFrame:
    """Add each text's `similarity` to its current centroid and its next assignment, `best_id`."""
    cosines = (
        F.try_divide(F.sum(F.col("sums")[i]), norm * F.sqrt(F.count("*")))
        for i, norm in enumerate(centroids.lengths)
    )
    current_cosine = F.col("cosines")[F.col("cluster_id")]
    max_cosine = F.array_max("cosines")
    is_closest = F.transform(
        "cosines", lambda cosine: cosine >= max_cosine - _MIN_GAIN / 2
    )
    closest_id = F.array_position(is_closest, True).cast("int") - 1
    best_id = F.when(max_cosine > current_cosine + _MIN_GAIN, closest_id).otherwise(
        F.col("cluster_id")
    )
    return (
        centroids.sums.join(explode_terms(members))
        .groupBy(*columns_except(members, "terms"))
        .agg(F.array(*cosines).alias("cosines"))
        .withColumns(
            {"similarity": F.least(current_cosine, F.lit(1.0)), "best_id": best_id}
        )
        .drop("cosines")
    )
