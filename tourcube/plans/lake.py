"""Step `upload`: publish landed CSV and cleaned Parquet to the lake's raw and processed zones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcube.concurrency import map_concurrently, run_concurrently
from tourcube.datasets import DATASETS, Dataset
from tourcube.operators.totals import union_by_name, tag
from tourcube.plans.ingest import require_output
from tourcube.plans.transform import read_by_year
from tourcube.plans.workspace import Workspace
from tourcube.sinks.copies import write_copy
from tourcube.sources.csv_files import read_landed_csv


def publish(space: Workspace, dataset: Dataset) -> None:
    """Overwrite the dataset in both zones, so that publishing is idempotent.

    Both inputs are checked before either zone is modified. Executors copy the files without
    parsing them.
    """
    landed_dir = require_output(space.spark, space.landed(dataset), "ingest")
    cleaned_dir = require_output(space.spark, space.cleaned(dataset), "transform")
    run_concurrently(
        space.spark,
        lambda: write_copy(space.spark, landed_dir, space.raw_zone(dataset)),
        lambda: write_copy(space.spark, cleaned_dir, space.processed_zone(dataset)),
    )


def lake_inventory(
    space: Workspace, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Count rows per dataset in the raw zone, and per dataset and year in the processed zone."""
    row_count = F.count("*").alias("row_count")

    def count_zone_rows(dataset: Dataset) -> DataFrame:
        raw_df = read_landed_csv(space.spark, space.raw_zone(dataset))
        by_year = read_by_year(space.spark, space.processed_zone(dataset)).groupBy(
            "year"
        )
        return union_by_name(
            [
                tag(by_year.agg(row_count), zone="processed", dataset=dataset.name),
                tag(raw_df.agg(row_count), zone="raw", dataset=dataset.name),
            ]
        )

    return union_by_name(map_concurrently(space.spark, datasets, count_zone_rows))
