"""Time series over the accommodation mart, keyed by territory and country of residence.

Each series has one row per quarter, so window partitions stay small regardless of input size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourcube.datasets import PANDEMIC_YEARS
from tourcube.operators.totals import sum_tourists

SERIES_KEYS = ("territory_code", "country_code")


def quarterly_series(mart_df: DataFrame) -> DataFrame:
    """Sum `tourists` per series and quarter. Quarters with no rows are omitted, not zero-filled."""
    totals_df = sum_tourists(
        mart_df.filter("territory_code IS NOT NULL"), *SERIES_KEYS, "period_date"
    )
    return totals_df.selectExpr(
        "*",
        "bigint(year(period_date)) AS year",
        "bigint(quarter(period_date)) AS quarter",
    )


def join_quarters(rows: DataFrame, quarters: DataFrame) -> DataFrame:
    """Broadcast join per-quarter metrics, which have one row per `period_date` (at most 36,000)."""
    return rows.join(F.broadcast(quarters), "period_date")


def is_pandemic_year() -> Column:
    """Return a predicate that is true when `year` had pandemic travel restrictions."""
    return F.col("year").isin(*PANDEMIC_YEARS)


def previous_year_value(column: str, key_cols: Sequence[str]) -> Column:
    """Return the value of `column` in the previous calendar year for the same `key_cols`.

    The result is null if that year has no row; it never falls back to an earlier year.
    """
    year_window = Window.partitionBy(*key_cols).orderBy("year")
    return F.when(
        F.lag("year").over(year_window) == F.col("year") - 1,
        F.lag(column).over(year_window),
    )
