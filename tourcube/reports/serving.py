"""Serving layer: dashboard reports built solely from the refreshed warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.concurrency import map_concurrently
from tourcube.jobs import job
from tourcube.operators.totals import union_by_name, tag
from tourcube.plans.refresh import Refresh
from tourcube.plans.workspace import Workspace
from tourcube.reports.dashboard import (
    CATEGORY_COLUMN,
    age_group_years_for_sex,
    share_by_category,
)
from tourcube.reports.markets import market_area_totals, market_profile
from tourcube.reports.spending import spend_per_tourist
from tourcube.sinks.folders import write_parquet
from tourcube.sources.parquet_folders import read_parquet_folder

# Maps each report to the column its summary is grouped by.
REPORT_ITEMS = {
    "accommodation_chart": CATEGORY_COLUMN,
    "age_chart": "age_group",
    "market_area_totals": "area_code",
    "spend_per_tourist": "income_level_code",
    "market_profile": "country_code",
}


def publish_reports(
    workspace: Workspace, year: int | None, country_name: str | None, sex: str | None
) -> None:
    """Overwrite the stored reports. A selector set to None applies no filter.

    Only the mart layer is read. For the charts' marts, the year selector prunes partitions and
    the other selectors are pushed down to the scan.
    """
    spark = workspace.spark
    mart_dir = workspace.namespace("mart").location
    selectors = {"year": year, "country": country_name}
    selection = "_".join(name for name, value in selectors.items() if value is not None)
    reports = {
        "accommodation_chart": share_by_category(
            spark, mart_dir, year, country_name
        ).select(
            F.lit(selection or "none").alias("selection"),
            F.lit(year).cast("bigint").alias("year"),
            F.lit(country_name).cast("string").alias("country_name"),
            "*",
        ),
        "age_chart": age_group_years_for_sex(spark, mart_dir, sex),
        "market_area_totals": market_area_totals(spark, mart_dir),
        "spend_per_tourist": spend_per_tourist(spark, mart_dir),
        "market_profile": market_profile(spark, mart_dir),
    }
    map_concurrently(
        spark,
        list(reports),
        lambda name: write_parquet(reports[name], workspace.report(name)),
    )


def summarize_reports(workspace: Workspace) -> DataFrame:
    """Return row counts and tourist totals for each stored report, by year and item."""

    def read_report_items(name: str) -> DataFrame:
        report_df = read_parquet_folder(workspace.spark, workspace.report(name))
        item = F.col(REPORT_ITEMS[name]).alias("item")
        return tag(report_df.select("year", item, "tourists"), report=name)

    grouped = union_by_name(
        map_concurrently(workspace.spark, [*REPORT_ITEMS], read_report_items)
    ).groupBy("report", "year", "item")
    return grouped.agg(
        F.count("*").alias("row_count"), F.sum("tourists").alias("tourists")
    )


@job
def serve_reports_from_warehouse(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    refresh: bool = True,
    year: int | None = 2024,
    country_name: str | None = "Veldrunia",
    sex: str | None = "Female",
) -> DataFrame:
    """Refresh the warehouse, publish the dashboard reports and return their summary.

    If `refresh` is False, the warehouse under `root` is used as is and `data_dir` is not read.
    """
    workspace = Workspace.at(spark, root)
    if refresh:
        Refresh(workspace, data_dir).run()
    publish_reports(workspace, year, country_name, sex)
    return summarize_reports(workspace)
