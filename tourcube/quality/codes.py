"""Data quality checks for dimension codes and their labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.datasets import TERRITORY, Dataset
from tourcube.functions.codes import label_or_fallback
from tourcube.jobs import job
from tourcube.operators.cleaning import empty_strings_to_null
from tourcube.operators.totals import count_value_combinations, union_by_name, tag
from tourcube.plans.marts import BY_ACCOMMODATION, Mart
from tourcube.scratch import checkpoint_rows, materialize_with_size_stats
from tourcube.sources.tables import read_table, union_datasets


def code_counts(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Count a dataset's raw rows per dimension and code."""
    code_columns = {dim.name: [dim.source_code] for dim in dataset.dimensions}
    counts = count_value_combinations(
        empty_strings_to_null(raw), code_columns, ["code"]
    )
    return tag(
        counts.withColumnRenamed("family", "dimension_name"), dataset=dataset.name
    )


def label_counts(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Count raw rows per dimension, code and English label, ignoring empty codes and labels."""
    code_label_columns = {
        dimension.name: [dimension.source_code, f"{dimension.source_label}_en"]
        for dimension in dataset.dimensions
    }
    counts = count_value_combinations(raw, code_label_columns, ["code", "label"])
    return counts.filter("code <> '' AND label <> ''").withColumnRenamed(
        "family", "dimension_name"
    )


def find_unknown_codes(
    counts: DataFrame, territories: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Return codes missing from the code lists, with any match after trimming and uppercasing."""
    known_codes = union_by_name(
        [
            tag(
                territories.selectExpr("territory_code AS code"),
                dimension_name=TERRITORY.name,
            ),
            code_lists.filter(F.col("dimension_name") != TERRITORY.name),
        ]
    )
    suggestions = known_codes.selectExpr(
        "dimension_name", "code AS tidied", "code AS likely_code"
    )
    return (
        counts.join(known_codes, ["dimension_name", "code"], "left_anti")
        .withColumn("tidied", F.upper(F.trim("code")))
        .join(suggestions, ["dimension_name", "tidied"], "left")
        .select("dataset", "dimension_name", "code", "row_count", "likely_code")
    )


def rank_labels(counts: DataFrame) -> DataFrame:
    """Flag each code's most frequent label as preferred and add its label count as `labels`."""
    keys = ["dimension_name", "code"]
    totals = checkpoint_rows(
        counts.groupBy(*keys, "label").agg(F.sum("row_count").alias("row_count"))
    )
    # Labels are free text and unbounded per code, so aggregate rather than collect them in a list.
    top_label = F.min(F.struct(-F.col("row_count"), "label"))["label"]
    code_stats = totals.groupBy(*keys).agg(
        top_label.alias("best"), F.count("*").alias("labels")
    )
    is_preferred = (F.col("label") == F.col("best")).alias("is_preferred")
    return totals.join(code_stats, keys).select(*totals.columns, is_preferred, "labels")


def with_preferred_labels(df: DataFrame, mart: Mart, counts: DataFrame) -> DataFrame:
    """Re-aggregate a mart's rows without labels, then join each code's most frequent label."""
    dimensions = [
        dim for dim in mart.staging.dataset.dimensions if dim.label in mart.keys
    ]
    label_columns = {dimension.label for dimension in dimensions}
    group_keys = (name for name in mart.group_columns if name not in label_columns)
    cells = df.groupBy(*group_keys).agg(F.sum(mart.total).alias(mart.total))
    preferred_labels = checkpoint_rows(rank_labels(counts).filter("is_preferred"))
    for dimension in dimensions:
        label_lookup = preferred_labels.filter(
            F.col("dimension_name") == dimension.name
        ).selectExpr(f"code AS {dimension.code}", f"label AS {dimension.label}")
        display_label = F.expr(
            label_or_fallback(dimension, dimension.code, dimension.label)
        )
        labelled_df = cells.join(
            materialize_with_size_stats(label_lookup), dimension.code, "left"
        )
        cells = labelled_df.withColumn(dimension.label, display_label)
    return cells.select(*mart.group_columns, mart.total)


@job
def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observation codes missing from the code lists, with suggested corrections."""
    return find_unknown_codes(
        union_datasets(spark, data_dir, code_counts),
        read_table(spark, data_dir, "territories"),
        read_table(spark, data_dir, "code_lists"),
    )


@job
def label_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes with multiple English labels, each of which produces a separate mart row."""
    labels = rank_labels(union_datasets(spark, data_dir, label_counts))
    return labels.filter("labels > 1").drop("labels")


@job
def mart_with_preferred_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accommodation mart with one label per code, so no country is listed twice."""
    counts = union_datasets(spark, data_dir, label_counts)
    return with_preferred_labels(
        BY_ACCOMMODATION.read(spark, data_dir), BY_ACCOMMODATION, counts
    )
