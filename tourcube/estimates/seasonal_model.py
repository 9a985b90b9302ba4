"""Robust trend and seasonality model shared by forecasting and seasonal adjustment.

Suppressed cells lower a quarter's total and one-off events inflate it, so the model uses medians.
It is fitted on a log scale and excludes the pandemic years from training.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourcube.datasets import PRE_PANDEMIC_YEAR
from tourcube.operators.medians import MAD_SCALE_FACTOR
from tourcube.operators.series import SERIES_KEYS, is_pandemic_year

# Typical magnitude of a series' annual log growth.
DEFAULT_GROWTH = 0.03


def with_seasonal_model(series_df: DataFrame, training_filter: Column) -> DataFrame:
    """Add `time` in years, the annual log `growth` per series and the `season_level` per quarter.

    The fitted log value is `season_level + growth * time`. Training rows also get a `level`, which
    is their detrended log value.

    Growth is the median slope relative to each season's first year. It is shrunk towards zero as
    the dispersion of the slopes increases, to avoid extrapolating noise from short series.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    season_window = Window.partitionBy(*SERIES_KEYS, "quarter")
    is_training_row = training_filter & ~is_pandemic_year() & (F.col("tourists") > 0)
    point = F.when(is_training_row, F.struct("year", F.log("tourists").alias("log")))
    time = F.expr(f"year - {PRE_PANDEMIC_YEAR} + quarter / 4")
    scaled_mad = MAD_SCALE_FACTOR * F.expr("median(abs(slope - middle_slope))").over(
        series_window
    )
    shrinkage = F.try_divide(
        (scaled_mad / DEFAULT_GROWTH) ** 2, F.count("slope").over(series_window)
    )
    return (
        series_df.withColumns({"point": point, "time": time})
        .withColumn("start", F.min("point").over(season_window))
        .withColumn(
            "slope", F.expr("try_divide(point.log - start.log, year - start.year)")
        )
        .withColumn("middle_slope", F.median("slope").over(series_window))
        .withColumn("growth", F.zeroifnull(F.col("middle_slope") / (1 + shrinkage)))
        .withColumn("level", F.expr("point.log - growth * time"))
        .withColumn("season_level", F.median("level").over(season_window))
        .drop("point", "start", "slope", "middle_slope")
    )


def log_to_count(log_expr: str) -> str:
    """Return SQL that exponentiates a log value, capped to the 64-bit count range; 0 for null."""
    return f"if({log_expr} IS NULL, 0, least(exp({log_expr}), pow(2, 63)))"
