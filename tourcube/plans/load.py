"""Step `load`: populate the warehouse's raw tables, partitioned by month and clustered."""

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourcube.datasets import ACCOMMODATIONS, DATASETS, REVENUE, Dataset
from tourcube.jobs import job
from tourcube.operators.totals import union_by_name, tag
from tourcube.plans.workspace import Workspace
from tourcube.sources.parquet_folders import read_parquet_folder
from tourcube.sources.tables import read_cleaned

log = logging.getLogger(__name__)


def load(space: Workspace, dataset: Dataset, folder: str | None = None) -> int:
    """Overwrite a raw table with the Parquet files under `folder` and return its row count.

    `folder` defaults to the lake's processed zone. If it contains no Parquet files, raises
    FileNotFoundError and leaves the table unchanged.
    """
    folder = folder or space.processed_zone(dataset)
    table = space.raw_table(dataset).counting_rows()
    row_count = table.replace(
        read_parquet_folder(space.spark, folder, partitioned=False)
    ).count()
    log.info("Loaded %d rows into %s", row_count, table.full_name)
    return row_count


def load_from_source(space: Workspace, dataset: Dataset, data_dir: str) -> DataFrame:
    """Overwrite a raw table directly from the source, with the same rows as a load via the lake."""
    cleaned_df = read_cleaned(space.spark, data_dir, dataset)
    return space.raw_table(dataset).replace(cleaned_df.drop("year"))


def load_report(space: Workspace, datasets: Sequence[Dataset] = DATASETS) -> DataFrame:
    """Report monthly row counts and value sums for each raw table, plus its total row count."""
    loaded_df = union_by_name(
        tag(
            space.raw_table(dataset).read().select("period_date", "obs_value"),
            table_name=dataset.name,
        )
        for dataset in datasets
    )
    month = F.trunc("period_date", "month").alias("period_month")
    monthly_df = loaded_df.groupBy("table_name", month).agg(
        F.count("*").alias("row_count"), F.sum("obs_value").alias("value_sum")
    )
    table_window = Window.partitionBy("table_name")
    return monthly_df.withColumn("table_rows", F.sum("row_count").over(table_window))


@job
def load_month_partitioned(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load only the accommodation table and summarize each monthly partition."""
    space = Workspace.at(spark, root)
    load_from_source(space, ACCOMMODATIONS, data_dir)
    return load_report(space, [ACCOMMODATIONS])


@job
def load_row_count(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load only the revenue table and report its row count."""
    loaded_df = load_from_source(Workspace.at(spark, root), REVENUE, data_dir)
    return tag(loaded_df.agg(F.count("*").alias("row_count")), table_name=REVENUE.name)


@job
def filter_period_range(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_day: datetime.date = datetime.date(2020, 1, 1),
    last_day: datetime.date = datetime.date(2021, 12, 31),
) -> DataFrame:
    """Load the accommodation table and read a date range, pruning all other monthly partitions."""
    loaded_df = load_from_source(Workspace.at(spark, root), ACCOMMODATIONS, data_dir)
    return loaded_df.filter(F.col("period_date").between(first_day, last_day))
