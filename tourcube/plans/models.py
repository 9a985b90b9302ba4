"""Step `models`: build the staging views and dashboard marts from the warehouse's raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube import storage
from tourcube.concurrency import map_concurrently, run_concurrently
from tourcube.datasets import CODE_LISTS, DATASETS
from tourcube.jobs import job
from tourcube.operators.totals import union_by_name, tag
from tourcube.plans.load import load_from_source
from tourcube.plans.marts import BY_ACCOMMODATION, BY_DEMOGRAPHICS, BY_INCOME
from tourcube.plans.staging import STAGING_MODELS
from tourcube.plans.workspace import Workspace
from tourcube.sinks.catalog import Table

DASHBOARD_MARTS = (BY_ACCOMMODATION, BY_DEMOGRAPHICS)


def build_models(space: Workspace, for_all_reports: bool = False) -> None:
    """Create the staging views, then rebuild the marts that depend on them.

    Raises FileNotFoundError before making any changes if a raw table has not been loaded.
    If `for_all_reports` is set, also runs `build_report_tables`.
    """
    for model in STAGING_MODELS:
        space.raw_table(model.dataset).attach()
    views = {model: model.create_view(space) for model in STAGING_MODELS}
    facts_by_mart = {mart: mart.facts(views[mart.staging]) for mart in DASHBOARD_MARTS}
    build_tasks = [
        partial(mart.build, space, facts_df) for mart, facts_df in facts_by_mart.items()
    ]
    if for_all_reports:
        build_tasks.append(partial(build_report_tables, space))
    run_concurrently(space.spark, *build_tasks)


def build_report_tables(space: Workspace) -> None:
    """Write the revenue mart and code lists to the mart schema for non-dashboard reports."""
    revenue_df = space.raw_table(BY_INCOME.staging.dataset).read()
    BY_INCOME.build(space, BY_INCOME.facts(BY_INCOME.staging.stage(revenue_df)))
    for name in CODE_LISTS:
        if storage.is_complete(space.spark, space.landed_list(name)):
            code_list_df = space.spark.read.parquet(space.landed_list(name))
            Table(space.namespace("mart"), name).replace(code_list_df)


def model_report(space: Workspace) -> DataFrame:
    """Report the row count and tourist total of each view and mart, queried by catalog name."""
    for model in STAGING_MODELS:
        space.raw_table(model.dataset).attach()
    for mart in DASHBOARD_MARTS:
        mart.table(space).attach()

    def summarize(layer: str, name: str, kind: str, value_col: str) -> DataFrame:
        namespace = space.namespace(layer)
        totals_df = space.spark.table(namespace.qualify(name)).agg(
            F.count("*").alias("row_count"), F.sum(value_col).alias("tourists")
        )
        return tag(totals_df, schema_name=namespace.name, model=name, kind=kind)

    view_stats = [
        summarize("staging", model.name, "view", "tourists") for model in STAGING_MODELS
    ]
    table_stats = [
        summarize("mart", mart.name, "table", mart.total) for mart in DASHBOARD_MARTS
    ]
    return union_by_name(view_stats + table_stats)


@job
def build_warehouse_models(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the raw tables, build the staging views and dashboard marts and report on each model."""
    space = Workspace.at(spark, root)
    map_concurrently(
        spark, DATASETS, lambda dataset: load_from_source(space, dataset, data_dir)
    )
    build_models(space)
    return model_report(space)
