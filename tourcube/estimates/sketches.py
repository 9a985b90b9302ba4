"""Approximate aggregations using sketches that are built per task and then merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.jobs import job
from tourcube.operators.cells import CELL_CODES, cell_rows
from tourcube.operators.cleaning import IS_QUARTERLY, HAS_VALID_VALUE
from tourcube.plans.marts import BY_ACCOMMODATION
from tourcube.scratch import resolve_output_root
from tourcube.sinks.folders import write_parquet
from tourcube.sources.tables import union_datasets

# A sketch keeps the 2^14 smallest hashes: 128 KB, with a standard error of 0.8%.
SKETCH_SIZE_BITS = 14
# A quantile's rank error is at most the group's row count divided by this value.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def series_sketches(cells_df: DataFrame) -> DataFrame:
    """Count valid quarterly rows and build a theta sketch of their series, per dataset and year.

    Unlike HyperLogLog, this sketch gives an estimate that is independent of row order.
    """
    # xxhash64 skips nulls, so coalesce them to keep (null, 'M') and ('M', null) from colliding.
    series_hash = F.xxhash64(*(F.coalesce(code, F.lit("")) for code in CELL_CODES))
    return (
        cells_df.filter(f"{HAS_VALID_VALUE} AND {IS_QUARTERLY}")
        .groupBy("dataset", F.col("year").cast("bigint").alias("year"))
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg(series_hash, SKETCH_SIZE_BITS).alias("sketch"),
        )
    )


def estimate_series_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct series per dataset and year, with an all-years rollup under a null year."""
    merged_sketch = F.theta_union_agg("sketch", SKETCH_SIZE_BITS)
    return sketches_df.groupingSets(
        [["dataset", "year"], ["dataset"]], "dataset", "year"
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.theta_sketch_estimate(merged_sketch).alias("series_estimate"),
    )


def estimate_value_quantiles(facts_df: DataFrame) -> DataFrame:
    """Compute approximate `QUANTILES` of the unaggregated facts for each country."""
    percentiles = F.percentile_approx(
        "total_tourists", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return facts_df.groupBy("country_code").agg(
        F.count("*").alias("row_count"),
        *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


@job
def approx_distinct_series(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a sketch per dataset and year, and use them to estimate distinct series counts."""
    sketches_df = series_sketches(union_datasets(spark, data_dir, cell_rows))
    return estimate_series_counts(
        write_parquet(
            sketches_df, f"{resolve_output_root(spark, root)}/series_sketches"
        )
    )


@job
def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper-tail cell values per country, as thresholds for new releases."""
    return estimate_value_quantiles(BY_ACCOMMODATION.read_facts(spark, data_dir))
