"""Imputation of blank or unparseable accommodation cells.

On the log(1 + tourists) scale, a cell is modelled as the level of its series (territory, country
and type) plus a period effect. The period effect is the mean deviation of the market's other types
from their own levels in that quarter, shrunk towards the effect across all markets when there are
few such types. The level is the series' mean over its other quarters, net of their period effects.

Estimates are leave-one-out, so those for observed cells measure the model's accuracy. Logs are
stored as fixed-point integers (millionths), so subtracting a cell's own value from a sum is exact.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tourcube.datasets import ACCOMMODATIONS
from tourcube.jobs import job
from tourcube.operators.cells import ACCOMMODATION_CODES, extract_accommodation_cells
from tourcube.operators.cleaning import IS_QUARTERLY
from tourcube.operators.series import SERIES_KEYS, join_quarters
from tourcube.operators.totals import exclude_totals
from tourcube.scratch import materialize
from tourcube.sources.tables import read_table

LOG_SCALE_FACTOR = 1_000_000
# Prior weight of the all-market period effect, as an equivalent number of types in the same market.
COMMON_EFFECT_WEIGHT = 0.5


def estimate_cells(df: DataFrame) -> DataFrame:
    """Return each quarterly detail cell with its `observed` value, if any, and an `estimate`."""
    series_window = Window.partitionBy(*ACCOMMODATION_CODES)
    market_window = Window.partitionBy(*SERIES_KEYS, "period_date")
    detail_df = exclude_totals(
        df, (dim.code for dim in ACCOMMODATIONS.summed_dimensions)
    )
    cells_df = (
        detail_df.filter(IS_QUARTERLY)
        .groupBy(*ACCOMMODATION_CODES, "period_date")
        .agg(F.expr("max(if(obs_value >= 0, obs_value, NULL))").alias("observed"))
        .repartition(*SERIES_KEYS)
        .withColumn("log", F.expr(f"bigint(log1p(observed) * {LOG_SCALE_FACTOR})"))
    )
    # A series' sole observation equals its mean, so it carries no information on the period effect.
    deviation = F.col("log") - F.avg("log").over(series_window).cast("bigint")
    cells_df = cells_df.withColumn(
        "deviation", F.when(F.count("log").over(series_window) > 1, deviation)
    )

    quarter_stats_df = cells_df.groupBy("period_date").agg(
        _sum_and_count("deviation").alias("all_deviations"),
        _sum_and_count("log").alias("all_logs"),
    )
    common_effect = _leave_one_out_mean(
        "all_deviations", "deviation", prior="0", prior_weight=1
    )
    period_effect = _leave_one_out_mean(
        "market_deviations", "deviation", common_effect, COMMON_EFFECT_WEIGHT
    )
    effects_df = (
        cells_df.withColumns(
            {
                "market_deviations": _sum_and_count("deviation", market_window),
                "market_logs": _sum_and_count("log", market_window),
            }
        )
        .transform(join_quarters, quarter_stats_df)
        .selectExpr(
            *ACCOMMODATION_CODES,
            "period_date",
            "observed",
            f"bigint({period_effect}) AS swing",
            "log - swing AS level",
            f"coalesce({_leave_one_out_mean('market_logs', 'log')},"
            f" {_leave_one_out_mean('all_logs', 'log')}, 0) AS without_history",
        )
    )
    log_estimate = (
        f"coalesce({_leave_one_out_mean('levels', 'level')} + swing, without_history)"
    )
    return effects_df.withColumn(
        "levels", _sum_and_count("level", series_window)
    ).selectExpr(
        *ACCOMMODATION_CODES,
        "period_date",
        "observed",
        f"greatest(0, expm1({log_estimate} / {LOG_SCALE_FACTOR})) AS estimate",
    )


def _sum_and_count(column: str, window: WindowSpec | None = None) -> Column:
    """Return a struct of a column's sum (`total`) and count (`number`), per group or window."""
    aggregates = {"total": F.sum(column), "number": F.count(column)}
    return F.struct(
        *(
            (agg.over(window) if window else agg).alias(name)
            for name, agg in aggregates.items()
        )
    )


def _leave_one_out_mean(
    stats_col: str, value_col: str, prior: str = "0", prior_weight: float = 0
) -> str:
    """Return SQL for the mean excluding the row's `value_col`, shrunk towards `prior`.

    `stats_col` is a `_sum_and_count` struct. The mean is null if no other values remain and
    `prior_weight` is zero.
    """
    numerator = f"zeroifnull({stats_col}.total) - zeroifnull({value_col}) + {prior_weight}D * {prior}"
    return f"try_divide({numerator}, {stats_col}.number - nvl2({value_col}, 1, 0) + {prior_weight}D)"


@job
def impute_withheld_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a leave-one-out estimate for each detail cell, whether missing or observed."""
    raw_df = read_table(spark, data_dir, ACCOMMODATIONS.name)
    return materialize(estimate_cells(extract_accommodation_cells(raw_df)))
