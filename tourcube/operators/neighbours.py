"""Approximate nearest neighbour search by cosine similarity over sparse, non-negative vectors.

Vectors are only compared within candidate pools of bounded size, so the work scales with the number
of vectors rather than the number of pairs.

1. Sorted neighbourhood blocking: similar vectors share their highest-weighted features, so each
   vector gets a few blocking keys from combinations of those. The entries are sorted by key and
   weight, then split into overlapping pools of equal size.
2. Fallback: a vector with too few neighbours is compared with some of the vectors that share each
   of its features.
3. NN-Descent (Dong, Charikar and Li, 2011): a neighbour's neighbour is likely to be a neighbour
   too. Each vector's forward and reverse neighbours form a pool. This step repeats for vectors
   whose neighbours have changed.

The number of vectors is unbounded. Features must come from a bounded code list, such as country
codes, because each vector is shuffled as a single row.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourcube.operators.ranking import with_position
from tourcube.scratch import checkpoint_rows
from tourcube.shipping import register_for_pickling

log = logging.getLogger(__name__)

# Feature combinations used as blocking keys, given as indices in descending weight order.
COMBINATIONS = ([0], [0, 1], [0, 2], [1, 2], [0, 1, 2])
TILE_SIZE = 128
# Number of candidates tracked per requested neighbour.
BREADTH = 3
FEATURE_BATCH_SIZE = 1024

_PAIR_SCHEMA = "item string, neighbour string, similarity double"


def find_nearest_neighbours(
    weights: DataFrame, count: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find `count` neighbours that share a feature with each `item`, or all if there are fewer.

    `weights` has one row per `item` and `feature`, with a positive `weight`. The result holds each
    `neighbour`, its exact `similarity` and its rank as `place`. The search is approximate, but
    nearly all results are true nearest neighbours.
    """
    if count < 1:
        raise ValueError(f"At least one neighbour must be searched, not {count}")
    register_for_pickling(_find_top_k_pairs)
    spark = weights.sparkSession
    num_candidates = BREADTH * max(count, 5)
    vectors = checkpoint_rows(_build_unit_vectors(weights))
    comparisons = spark.sparkContext.accumulator(0)

    def score_pool(pool: pa.Table) -> pa.Table:
        comparisons.add(len(pool) ** 2)
        return _find_top_k_pairs(pool, num_candidates)

    def refine_neighbours(top_k: DataFrame, pools: DataFrame) -> DataFrame:
        thresholds = top_k.filter(F.col("place") == num_candidates).selectExpr(
            "item", "similarity AS bar"
        )
        members = pools.join(vectors.join(thresholds, "item", "left"), "item")
        candidates = members.groupBy("pool").applyInArrow(score_pool, _PAIR_SCHEMA)
        return checkpoint_rows(_merged(top_k, candidates, num_candidates))

    top_k = spark.createDataFrame([], f"{_PAIR_SCHEMA}, place int").limit(0)
    top_k = refine_neighbours(top_k, _sorted_neighbourhood_pools(vectors, tile_size))
    underfilled = vectors.join(
        top_k.filter(F.col("place") == count), "item", "left_anti"
    )
    top_k = refine_neighbours(
        top_k, _shared_feature_pools(underfilled, vectors, count)
    ).withColumn("is_new", F.lit(True))
    while not top_k.filter("is_new").isEmpty():
        top_k = refine_neighbours(top_k, _neighbour_pools(top_k, tile_size))
    log.info("Compared %d pairs of vectors", comparisons.value)
    return top_k.filter(F.col("place") <= count).drop("is_new")


def _build_unit_vectors(weights: DataFrame) -> DataFrame:
    """Return each item's hashed `features` and L2-normalized `weights`, by descending weight."""
    entry = "struct(double(weight) AS weight, xxhash64(feature) AS feature)"
    entries = F.expr(f"sort_array(collect_list({entry}), false)").alias("entries")
    norm = F.expr("sqrt(aggregate(entries.weight, 0D, (total, w) -> total + w * w))")
    return (
        weights.groupBy("item")
        .agg(entries)
        .withColumn("length", norm)
        .selectExpr(
            "item",
            "entries.feature AS features",
            "transform(entries.weight, w -> w / length) AS weights",
        )
    )


def _sorted_neighbourhood_pools(vectors: DataFrame, tile_size: int) -> DataFrame:
    """Sort entries by blocking key and pool each pair of adjacent tiles, regardless of key skew."""
    combinations = F.explode(F.array(*map(F.lit, COMBINATIONS)))
    # Sort by feature so that the blocking key does not depend on the order of the weights.
    key_features = "sort_array(transform(places, p -> struct(features[p] AS feature, weights[p] AS w)))"
    entries = (
        vectors.withColumn("places", combinations)
        .filter("array_max(places) < size(features)")
        .withColumn("chosen", F.expr(key_features))
        .selectExpr("item", "xxhash64(chosen.feature) AS heading", "chosen.w AS w")
    )
    ranked = with_position(entries, ["heading", "w", "item"])
    tile = f"position DIV {tile_size}"
    return ranked.selectExpr("item", f"explode(array({tile}, {tile} + 1)) AS pool")


def _shared_feature_pools(
    underfilled: DataFrame, vectors: DataFrame, count: int
) -> DataFrame:
    """Pool each vector that has too few neighbours with the top-weighted items of its features.

    Enough items are taken per feature to provide `count` candidates besides the vector itself.
    """
    weight_window = Window.partitionBy("feature").orderBy(F.desc("weight"), "item")
    top_items = (
        vectors.selectExpr(
            "item", "inline(arrays_zip(features, weights)) AS (feature, weight)"
        )
        .withColumn("place", F.row_number().over(weight_window))
        .filter(F.col("place") <= count + 1)
    )
    candidates = underfilled.selectExpr(
        "item AS pool", "explode(features) AS feature"
    ).join(top_items, "feature")
    return candidates.selectExpr(
        "pool", "explode(array(pool, item)) AS item"
    ).distinct()


def _neighbour_pools(top_k: DataFrame, tile_size: int) -> DataFrame:
    """Pool the forward and reverse neighbours of each vector that gained one of either kind.

    Large sets of reverse neighbours are split across pools, each with all forward neighbours.
    """
    endpoints = top_k.selectExpr(
        "is_new", "posexplode(array(item, neighbour)) AS (admired, centre)"
    )
    num_pools = F.expr(f"sum(admired) DIV {tile_size} + 1").alias("parts")
    centres = endpoints.groupBy("centre").agg(
        num_pools, F.bool_or("is_new").alias("has_changed")
    )
    centres = checkpoint_rows(centres.filter("has_changed"))
    reverse_neighbours = centres.join(
        top_k, F.col("centre") == F.col("neighbour")
    ).selectExpr("centre", "pmod(xxhash64(item), parts) AS part", "item")
    neighbours = centres.join(top_k, F.col("centre") == F.col("item")).selectExpr(
        "centre", "explode(sequence(0, parts - 1)) AS part", "neighbour AS item"
    )
    members = reverse_neighbours.union(neighbours).selectExpr(
        "xxhash64(centre, part) AS pool", "explode(array(centre, item)) AS item"
    )
    return members.distinct()


def _merged(top_k: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """Merge in `candidates`, keeping each item's top `count` distinct neighbours.

    `place` is the neighbour's rank, and `is_new` marks pairs that were not already in `top_k`.
    """
    pairs = (
        top_k.unionByName(candidates, allowMissingColumns=True)
        .groupBy("item", "neighbour")
        .agg(
            F.max("similarity").alias("similarity"),
            F.isnull(F.max("place")).alias("is_new"),
        )
    )
    similarity_window = Window.partitionBy("item").orderBy(
        F.desc("similarity"), "neighbour"
    )
    ranked = pairs.withColumn("place", F.row_number().over(similarity_window))
    return ranked.filter(F.col("place") <= count)


def _find_top_k_pairs(pool: pa.Table, count: int) -> pa.Table:
    """Return each pool member's top `count` neighbours above its similarity threshold, `bar`.

    Ties are broken by ascending item.
    """
    _, unique_indices = np.unique(pool["item"].to_numpy(), return_index=True)
    pool = pool.take(unique_indices)
    cosines = _cosine_similarities(pool)
    np.fill_diagonal(cosines, 0)
    # Round so that equal similarities compare equal. Skip tiny values, which could round to zero.
    cosines = np.where(cosines > 1e-3, cosines.round(12), cosines)
    nearest = np.argsort(-cosines, axis=1, kind="stable")[:, :count]
    similarity = np.take_along_axis(cosines, nearest, axis=1)
    above_threshold = similarity > pool["bar"].fill_null(0).to_numpy()[:, None]
    items, neighbours = (
        pool["item"].take(indices)
        for indices in (above_threshold.nonzero()[0], nearest[above_threshold])
    )
    return pa.table(
        {
            "item": items,
            "neighbour": neighbours,
            "similarity": similarity[above_threshold],
        }
    )


def _cosine_similarities(pool: pa.Table) -> np.ndarray:
    """Compute all pairwise dot products, densifying one batch of features at a time."""
    features = pool["features"].combine_chunks()
    weights = pool["weights"].combine_chunks()
    rows = features.value_parent_indices().to_numpy()
    values = weights.flatten().to_numpy()
    unique_features, columns = np.unique(features.flatten(), return_inverse=True)
    products = np.zeros((len(pool), len(pool)))
    for start in range(0, len(unique_features), FEATURE_BATCH_SIZE):
        width = min(FEATURE_BATCH_SIZE, len(unique_features) - start)
        in_batch = (columns >= start) & (columns < start + width)
        dense = np.zeros((len(pool), width))
        dense[rows[in_batch], columns[in_batch] - start] = values[in_batch]
        products += dense @ dense.T
    return products
