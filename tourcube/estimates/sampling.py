"""Deterministic stratified sampling of cells that keeps small markets represented."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourcube.jobs import job
from tourcube.operators.ranking import compute_bucket_offsets
from tourcube.operators.totals import sum_tourists
from tourcube.plans.marts import BY_ACCOMMODATION
from tourcube.scratch import checkpoint_rows, materialize_with_size_stats

SAMPLING_KEYS = ("territory_code", "accommodation_type_code", "period_date")


def sample_by_country(
    mart_df: DataFrame, one_in: int, at_least: int, seed: int
) -> DataFrame:
    """Sample exactly one in `one_in` cells per country, with a minimum of `at_least` if available.

    Each cell's keys are hashed, and the cells with the lowest hashes are selected. The leading hash
    bits distribute each country evenly across buckets. Once bucket sizes are known, only the first
    few buckets need sorting, each in its own task. A row's `weight` is the number of cells it
    represents.
    """
    min_buckets = one_in * mart_df.sparkSession.sparkContext.defaultParallelism
    cells_df = (
        checkpoint_rows(sum_tourists(mart_df, "country_code", *SAMPLING_KEYS))
        .withColumn("lot", F.xxhash64(F.lit(seed), "country_code", *SAMPLING_KEYS))
        .withColumn("band", F.shiftright("lot", 64 - min_buckets.bit_length()))
    )
    sample_size = (
        f"least(group_rows, greatest({at_least:d}, ceil(group_rows / {one_in:d})))"
    )
    selected_buckets_df = materialize_with_size_stats(
        compute_bucket_offsets(cells_df, ["country_code"])
        .withColumn("draws", F.expr(sample_size))
        .filter("rows_before < draws")
    )
    bucket_window = Window.partitionBy("country_code", "band").orderBy(
        "lot", *SAMPLING_KEYS
    )
    return (
        cells_df.join(selected_buckets_df, ["country_code", "band"])
        .withColumn(
            "draw_no", F.col("rows_before") + F.row_number().over(bucket_window)
        )
        .filter("draw_no <= draws")
        .selectExpr(
            "country_code",
            "draw_no",
            *SAMPLING_KEYS,
            "tourists",
            "group_rows / draws AS weight",
        )
    )


@job
def stratified_cell_sample(
    spark: SparkSession,
    data_dir: str,
    one_in: int = 20,
    at_least: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Return a weighted sample of accommodation cells, stratified by country, for exploration."""
    return sample_by_country(
        BY_ACCOMMODATION.read(spark, data_dir), one_in, at_least, seed
    )
