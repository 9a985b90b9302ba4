"""Data quality checks for raw rows: column profiling, row loss and duplicate detection."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.datasets import TOTAL, Dataset
from tourcube.functions.quoting import quoted
from tourcube.jobs import job
from tourcube.operators.cells import CELL_CODES, cell_rows
from tourcube.operators.totals import count_value_combinations, tag
from tourcube.scratch import materialize_with_size_stats
from tourcube.sources.tables import union_datasets


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts and max length per column of a string table.

    The table is scanned once. A dimension's code and labels map almost one-to-one, so they are
    counted as a single tuple and only exploded after aggregation has reduced the row count.
    """
    column_groups = defaultdict(list)
    for name in raw.columns:
        column_groups[name.rsplit("_", 1)[0]].append(name)
    max_group_size = max(map(len, column_groups.values()))
    fields = [f"value_{index}" for index in range(max_group_size)]
    tuple_counts = count_value_combinations(
        raw,
        {prefix: list(map(quoted, names)) for prefix, names in column_groups.items()},
        fields,
    )
    columns_by_prefix = F.create_map(
        *(F.lit(item) for pair in column_groups.items() for item in pair)
    )
    value_counts = tuple_counts.select(
        "*",
        F.posexplode(columns_by_prefix[F.col("family")]).alias("index", "column_name"),
    ).select(
        "column_name", F.array(*fields)[F.col("index")].alias("value"), "row_count"
    )
    # Add a zero-count row per column so that an empty table still produces a profile.
    placeholder_rows = raw.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(raw.columns)), F.lit(None), F.lit(0)
    )
    return (
        value_counts.union(placeholder_rows)
        .groupBy("column_name", "value")
        .agg(F.sum("row_count").alias("occurrences"))
        .groupBy("column_name")
        .agg(
            F.sum("occurrences").alias("row_count"),
            F.expr("sum(if(value IS NULL, occurrences, 0))").alias("null_count"),
            F.expr("sum(if(trim(value) = '', occurrences, 0))").alias("blank_count"),
            F.count("value").alias("distinct_count"),
            F.expr("bigint(max(length(value)))").alias("max_length"),
        )
    )


def row_fates(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Count rows and sum values by the first rule, if any, that excludes them from the mart."""
    code_columns = ["country_code", *("code_1", "code_2")[: len(dataset.breakdowns)]]
    outcome = (
        F.when(~F.col("has_text"), "empty_value")
        .when(F.isnull("obs_value"), "unreadable_value")
        .when(
            F.expr(" OR ".join(f"{column} IS NULL" for column in code_columns)),
            "null_code",
        )
        .when(F.lit(TOTAL).isin(*map(F.col, code_columns)), "total_row")
        .when(F.isnull("period_date"), "not_quarterly")
        .otherwise("counted")
    )
    by_outcome = cell_rows(raw, dataset).groupBy("dataset", outcome.alias("fate"))
    return by_outcome.agg(
        F.count("*").alias("row_count"), F.sum("obs_value").alias("value_sum")
    )


def repeated_cells(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return cells with duplicate rows, with the distinct count and range of their values.

    Duplicates are rare, so the first pass shuffles only a hash of each cell key. Only rows with a
    duplicate hash are then read and grouped by the full key, which also resolves hash collisions.
    """
    keys = [
        *(dimension.source_code for dimension in dataset.dimensions),
        "time_period_code",
    ]
    hashed_df = raw.withColumn(
        "_hash", F.xxhash64(*(F.coalesce(key, F.lit("")) for key in keys))
    )
    duplicate_hashes = materialize_with_size_stats(
        hashed_df.groupBy("_hash").count().filter("count > 1").drop("count")
    )
    return (
        cell_rows(hashed_df.join(duplicate_hashes, "_hash", "left_semi"), dataset)
        .groupBy("dataset", *CELL_CODES, "time_period_code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("obs_value").alias("distinct_values"),
            F.min("obs_value").alias("min_value"),
            F.max("obs_value").alias("max_value"),
        )
        .filter("row_count > 1")
    )


@job
def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column so that a release can be reviewed before loading."""
    return union_datasets(
        spark,
        data_dir,
        lambda raw, dataset: tag(profile_columns(raw), dataset=dataset.name),
    )


@job
def row_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw row counts and value sums kept in the marts or excluded by each rule."""
    return union_datasets(spark, data_dir, row_fates)


@job
def duplicate_cell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cells with duplicate rows, which the marts silently sum."""
    return union_datasets(spark, data_dir, repeated_cells)
