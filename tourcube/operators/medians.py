"""Exact medians of groups that are too large to fit in a single task's memory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourcube.operators.series import join_quarters

SKETCH_ACCURACY = 10_000
# Makes the median absolute deviation of a normal distribution equal its standard deviation.
MAD_SCALE_FACTOR = 1.4826


def with_quarter_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the exact median of `value_col` per `period_date`. Neither column may be null.

    A quantile sketch with bounded rank error first gives lower and upper bounds on each quarter's
    median. Clamping values to those bounds preserves the median and lets each task pre-aggregate
    all but a thousandth of its rows before the shuffle. The remaining values are sorted exactly.
    `df` is scanned three times and never shuffled.
    """
    margin = 4 / SKETCH_ACCURACY
    bounds = F.percentile_approx(
        value_col, [0.5 - margin, 0.5 + margin], SKETCH_ACCURACY
    )
    bounds_df = df.groupBy("period_date").agg(
        bounds.alias("bracket"), F.count("*").alias("size")
    )

    clamped = F.expr(f"least(greatest({value_col}, bracket[0]), bracket[1])").alias(
        "level"
    )
    value_counts = (
        join_quarters(df, bounds_df).groupBy("period_date", "size", clamped).count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("period_date").orderBy("level")
    )
    lower_median = F.expr("min(level) FILTER (WHERE 2 * reached >= size)")
    upper_median = F.expr("min(level) FILTER (WHERE 2 * reached > size)")
    by_quarter = value_counts.withColumn("reached", cumulative_count).groupBy(
        "period_date"
    )
    return join_quarters(
        df, by_quarter.agg(((lower_median + upper_median) / 2).alias(output_col))
    )
