"""Previews of individual transformations on a full dataset, to trace column and value changes.

Each preview is read-only and applies the same function or expression as the refresh pipeline.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.datasets import (
    ACCOMMODATION_TYPE,
    ACCOMMODATIONS,
    AGE_GROUP,
    AGE_SEX,
    Dataset,
    Dimension,
)
from tourcube.functions.codes import label_or_fallback
from tourcube.functions.headers import untagged
from tourcube.functions.numbers import parse_observed_value
from tourcube.functions.periods import quarter_start_month
from tourcube.jobs import job
from tourcube.operators import cleaning
from tourcube.operators.totals import exclude_totals, union_by_name, tag
from tourcube.plans import staging
from tourcube.plans.marts import BY_ACCOMMODATION, BY_DEMOGRAPHICS
from tourcube.sources.tables import read_cleaned, read_source, read_normalized


def _read_normalized_accommodations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_normalized(spark, data_dir, ACCOMMODATIONS.name)


def _read_staged(
    spark: SparkSession, data_dir: str, model: staging.StagingModel
) -> DataFrame:
    return model.stage(read_cleaned(spark, data_dir, model.dataset))


@job
def drop_language_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the Spanish label columns from the accommodation source."""
    return cleaning.drop_spanish_labels(
        read_source(spark, data_dir, ACCOMMODATIONS.name)
    )


@job
def drop_metadata_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the status, confidentiality and note columns from the accommodation source."""
    return cleaning.drop_metadata(read_source(spark, data_dir, ACCOMMODATIONS.name))


@job
def rename_language_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the accommodation source's Spanish labels and strip language tags from column names."""
    return cleaning.rename_columns(drop_language_columns(spark, data_dir), untagged)


@job
def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all column normalization rules to the accommodation source without changing values."""
    return _read_normalized_accommodations(spark, data_dir)


@job
def filter_empty_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop accommodation rows with an empty value, leaving the remaining values as strings."""
    return cleaning.drop_empty_values(_read_normalized_accommodations(spark, data_dir))


@job
def cast_obs_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw accommodation value alongside its parsed value."""
    value_expr = parse_observed_value("obs_value")
    return _read_normalized_accommodations(spark, data_dir).selectExpr(
        "obs_value AS text", f"{value_expr} AS obs_value"
    )


@job
def period_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accommodation row's period code with its parsed year, quarter and date."""
    parsed_df = cleaning.parse_value_and_period(
        cleaning.empty_strings_to_null(_read_normalized_accommodations(spark, data_dir))
    )
    return parsed_df.select("time_period_code", "year", "quarter", "period_date")


@job
def period_year_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by period code and its parsed year and quarter."""
    by_period = period_date(spark, data_dir).groupBy(
        "time_period_code", "year", "quarter"
    )
    return by_period.agg(F.count("*").alias("row_count"))


@job
def quarter_to_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by quarter number and its start month."""
    month = F.expr(quarter_start_month("quarter")).alias("month")
    by_quarter = period_date(spark, data_dir).groupBy("quarter", month)
    return by_quarter.agg(F.count("*").alias("row_count"))


@job
def filter_null_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned accommodation rows whose value was parsed successfully."""
    return read_cleaned(spark, data_dir, ACCOMMODATIONS).filter(
        cleaning.HAS_VALID_VALUE
    )


@job
def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows by partition year and staged year, which can differ."""
    years_df = read_cleaned(spark, data_dir, ACCOMMODATIONS).selectExpr(
        "year AS folder_year", f"{staging.YEAR} AS staged_year"
    )
    return years_df.groupBy("folder_year", "staged_year").agg(
        F.count("*").alias("row_count")
    )


@job
def label_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by accommodation type or age group code, published label and display label."""

    def read_labels(dataset: Dataset, dimension: Dimension) -> DataFrame:
        code_col = dimension.source_code
        label_col = dimension.source_label
        label_expr = label_or_fallback(dimension, code_col, label_col)
        df = read_cleaned(spark, data_dir, dataset).selectExpr(
            f"{code_col} AS code",
            f"{label_col} AS published_label",
            f"{label_expr} AS shown_label",
        )
        return tag(df, dimension_name=dimension.name)

    labels_df = union_by_name(
        [
            read_labels(ACCOMMODATIONS, ACCOMMODATION_TYPE),
            read_labels(AGE_SEX, AGE_GROUP),
        ]
    )
    return labels_df.groupBy(*labels_df.columns).agg(F.count("*").alias("row_count"))


@job
def map_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows by accommodation type code and its dashboard category."""
    staged_df = _read_staged(spark, data_dir, staging.STAGED_ACCOMMODATIONS)
    by_type = staged_df.groupBy("accommodation_type_code", "accommodation_category")
    return by_type.agg(F.count("*").alias("row_count"))


@job
def rename_to_business_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue rows as they would appear in the staging view."""
    return _read_staged(spark, data_dir, staging.STAGED_REVENUE)


@job
def exclude_totals_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned age and sex rows that have a specific sex and age group."""
    code_cols = [
        dimension.source_code for dimension in staging.STAGED_AGE_SEX.without_totals_of
    ]
    return exclude_totals(read_cleaned(spark, data_dir, AGE_SEX), code_cols)


@job
def exclude_totals_accommodation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged accommodation rows that have a specific country and accommodation type."""
    return BY_ACCOMMODATION.members(
        _read_staged(spark, data_dir, staging.STAGED_ACCOMMODATIONS)
    )


@job
def exclude_totals_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged age and sex rows that have a specific country, sex and age group."""
    return BY_DEMOGRAPHICS.members(
        _read_staged(spark, data_dir, staging.STAGED_AGE_SEX)
    )


@job
def exclude_annual_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the quarterly rows of the staged accommodation data."""
    return _read_staged(spark, data_dir, staging.STAGED_ACCOMMODATIONS).filter(
        cleaning.IS_QUARTERLY
    )
