"""Source freshness checks that detect territories that have stopped reporting."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourcube.functions.arithmetic import quarter_index
from tourcube.jobs import job
from tourcube.operators.cells import cell_rows
from tourcube.operators.cleaning import HAS_VALID_VALUE
from tourcube.scratch import checkpoint_rows
from tourcube.sources.tables import union_datasets

# A gap of more than this many quarters starts a new era (an island of dates) within a dataset.
ERA_BREAK_QUARTERS = 40


def compute_reporting_spans(
    cells: DataFrame, as_of: datetime.date | None = None
) -> DataFrame:
    """Return the first and last quarter with data per dataset and territory, up to `as_of`.

    `quarters_behind` is the lag from the last quarter to `as_of`, and `later_quarters` counts the
    reported quarters after `as_of`. By default, `as_of` is the last quarter of the dataset's era
    with the most observations, so a mistyped century does not make territories appear stale.
    Territories with no valid values have null dates.
    """
    date_expr = f"if({HAS_VALID_VALUE}, period_date, NULL) AS date"
    territory_cells = cells.filter("territory_code IS NOT NULL")
    reported_df = checkpoint_rows(
        territory_cells.selectExpr("dataset", "territory_code", date_expr).distinct()
    )
    if as_of is None:
        # Safe to broadcast: one row per registered dataset.
        as_of_df = reported_df.join(
            F.broadcast(_infer_as_of_quarters(reported_df)), "dataset", "left"
        )
    else:
        as_of_df = reported_df.withColumn("as_of", F.lit(as_of))
    in_range_date = F.when(F.col("date") <= F.col("as_of"), F.col("date"))
    quarters_behind = quarter_index("as_of") - quarter_index(F.max(in_range_date))
    return as_of_df.groupBy("dataset", "territory_code", "as_of").agg(
        F.min(in_range_date).alias("first_date"),
        F.max(in_range_date).alias("last_date"),
        quarters_behind.cast("bigint").alias("quarters_behind"),
        F.count_if(F.col("date") > F.col("as_of")).alias("later_quarters"),
    )


def _infer_as_of_quarters(reported_df: DataFrame) -> DataFrame:
    date_window = Window.partitionBy("dataset").orderBy("date")
    gap_quarters = quarter_index("date") - quarter_index(
        F.lag("date").over(date_window)
    )
    eras = (
        reported_df.filter("date IS NOT NULL")
        .groupBy("dataset", "date")
        .count()
        .withColumn("begins_era", gap_quarters > ERA_BREAK_QUARTERS)
        .withColumn("era", F.count_if("begins_era").over(date_window))
        .groupBy("dataset", "era")
        .agg(F.sum("count").alias("figures"), F.max("date").alias("end"))
    )
    return eras.groupBy("dataset").agg(
        F.expr("max_by(end, (figures, -era))").alias("as_of")
    )


@job
def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime.date | None = None
) -> DataFrame:
    """Report the lag per dataset and territory. Stale territories look like drops in aggregates."""
    return compute_reporting_spans(union_datasets(spark, data_dir, cell_rows), as_of)
