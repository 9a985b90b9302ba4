"""Territory similarity and market clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.datasets import OTHER
from tourcube.jobs import job
from tourcube.operators.kmeans import with_segment
from tourcube.operators.neighbours import find_nearest_neighbours
from tourcube.operators.series import SERIES_KEYS
from tourcube.operators.totals import sum_tourists
from tourcube.plans.marts import BY_ACCOMMODATION
from tourcube.reports.markets import category_sum

# Maps each share column to its accommodation category.
SHARE_COLUMNS = {
    "hotel_share": "Hotel",
    "apartment_share": "Apartment / villa",
    "private_rental_share": "Private rental",
    "free_share": "Free accommodation",
    "other_share": "Other",
}


def find_similar_territories(mart_df: DataFrame, count: int) -> DataFrame:
    """Find each territory's top `count` neighbours by cosine similarity of tourists per named country."""
    filtered_df = mart_df.filter(
        F.isnotnull("territory_code") & (F.col("country_code") != OTHER)
    )
    weights_df = (
        sum_tourists(filtered_df, *SERIES_KEYS)
        .filter("tourists > 0")
        .toDF("item", "feature", "weight")
    )
    return find_nearest_neighbours(weights_df, count).selectExpr(
        "item AS territory_code", "place", "neighbour AS neighbour_code", "similarity"
    )


def compute_accommodation_shares(mart_df: DataFrame) -> DataFrame:
    """Compute each known category's share per market. Negative category totals are clipped to 0."""
    category_totals = (
        F.greatest(category_sum(category), F.lit(0)).alias(name)
        for name, category in SHARE_COLUMNS.items()
    )
    total_expr = " + ".join(SHARE_COLUMNS)
    markets_df = (
        mart_df.filter("territory_code IS NOT NULL")
        .groupBy(*SERIES_KEYS)
        .agg(*category_totals)
    )
    share_exprs = (f"{name} / ({total_expr}) AS {name}" for name in SHARE_COLUMNS)
    return markets_df.filter(f"{total_expr} > 0").selectExpr(*SERIES_KEYS, *share_exprs)


@job
def similar_territories(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find each territory's competitors: those with the most similar mix of source countries."""
    return find_similar_territories(BY_ACCOMMODATION.read(spark, data_dir), count)


@job
def cluster_accommodation_mix(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster territory-country pairs into segments by accommodation mix."""
    shares_df = compute_accommodation_shares(BY_ACCOMMODATION.read(spark, data_dir))
    return with_segment(shares_df, SERIES_KEYS, list(SHARE_COLUMNS), segments)
