"""Transform step: clean landed CSV files and write them as Parquet partitioned by year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.concurrency import map_concurrently
from tourcube.datasets import ACCOMMODATIONS, AGE_SEX, DATASETS, REVENUE, Dataset
from tourcube.jobs import job
from tourcube.operators.cleaning import clean, drop_empty_values
from tourcube.operators.totals import union_by_name, tag
from tourcube.plans.ingest import ingest, read_landed
from tourcube.plans.workspace import Workspace
from tourcube.sinks.folders import write_parquet
from tourcube.sources.parquet_folders import read_parquet_folder
from tourcube.sources.tables import read_cleaned, union_datasets


def write_by_year(cleaned_df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with Parquet partitioned by year, with one partition for unparseable years.

    No repartition is needed: each task reads millions of compressed rows spanning only a few years,
    so output files are already large enough. Skipping the shuffle also keeps a skewed year spread
    across all tasks.
    """
    return write_parquet(cleaned_df, path, partition_by=["year"])


def read_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_by_year` using the schema stored in its files."""
    return read_parquet_folder(spark, path).withColumn(
        "year", F.col("year").cast("int")
    )


def transform(space: Workspace, dataset: Dataset) -> DataFrame:
    """Clean a landed dataset, write it to the cleaned layer and return the written rows."""
    return write_by_year(clean(read_landed(space, dataset)), space.cleaned(dataset))


def ingest_and_transform(
    space: Workspace, dataset: Dataset, data_dir: str
) -> DataFrame:
    """Run the ingest and transform steps for one dataset."""
    ingest(space, dataset, data_dir)
    return transform(space, dataset)


@job
def clean_accommodations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Convert the accommodation CSV to typed, English-only Parquet, partitioned by year."""
    return ingest_and_transform(Workspace.at(spark, root), ACCOMMODATIONS, data_dir)


@job
def clean_age_sex(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Convert the age and sex CSV to typed, English-only Parquet, partitioned by year."""
    return ingest_and_transform(Workspace.at(spark, root), AGE_SEX, data_dir)


@job
def clean_revenue(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Convert the revenue CSV to typed, English-only Parquet by year, keeping its measures."""
    return ingest_and_transform(Workspace.at(spark, root), REVENUE, data_dir)


@job
def transform_all_datasets(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean every registered dataset and report row counts and value sums per year."""
    space = Workspace.at(spark, root)

    def process_dataset(dataset: Dataset) -> DataFrame:
        cleaned_df = ingest_and_transform(space, dataset, data_dir)
        return tag(cleaned_df.select("year", "obs_value"), dataset=dataset.name)

    return (
        union_by_name(map_concurrently(spark, DATASETS, process_dataset))
        .groupBy("dataset", "year")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("obs_value")).alias("unreadable_rows"),
            F.sum("obs_value").alias("value_sum"),
        )
    )


@job
def dataset_registry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: count the rows the transform would keep per dataset, without writing anything."""

    def count_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
        return tag(
            drop_empty_values(raw).selectExpr("count(*) AS row_count"),
            dataset=dataset.name,
        )

    return union_datasets(spark, data_dir, count_rows)


@job
def write_partitioned_parquet(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    dataset: Dataset = ACCOMMODATIONS,
) -> DataFrame:
    """Clean a dataset and write it partitioned by year, for sources that need no landing copy."""
    output_path = Workspace.at(spark, root).cleaned(dataset)
    return write_by_year(read_cleaned(spark, data_dir, dataset), output_path)


@job
def scan_parquet_partitioned(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the cleaned age and sex data, then read it by path as an external consumer would."""
    space = Workspace.at(spark, root)
    write_partitioned_parquet(spark, data_dir, space.root, AGE_SEX)
    return read_by_year(spark, space.cleaned(AGE_SEX))
