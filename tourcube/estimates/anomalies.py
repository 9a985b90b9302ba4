"""Detection of quarters in which a series' growth is an outlier relative to other series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.jobs import job
from tourcube.operators.medians import MAD_SCALE_FACTOR, with_quarter_median
from tourcube.operators.series import SERIES_KEYS, quarterly_series, previous_year_value
from tourcube.plans.marts import BY_ACCOMMODATION
from tourcube.scratch import checkpoint_rows

# Below this many tourists, growth rates are mostly noise.
MIN_TOURISTS = 100


def find_growth_outliers(mart_df: DataFrame, threshold: float) -> DataFrame:
    """Return rows whose year-over-year log growth has an absolute robust z-score above `threshold`.

    Each row is scored against all series in the same quarter, so common shocks are not flagged.
    """
    growth_df = checkpoint_rows(
        quarterly_series(mart_df)
        .filter(F.col("tourists") >= MIN_TOURISTS)
        .withColumn(
            "previous_tourists",
            previous_year_value("tourists", [*SERIES_KEYS, "quarter"]),
        )
        .filter("previous_tourists IS NOT NULL")
        .drop("year", "quarter")
        .withColumn("growth", F.expr("ln(tourists / previous_tourists)"))
    )
    centred_df = with_quarter_median(growth_df, "growth", "usual").selectExpr(
        "*", "growth - usual AS excess", "abs(excess) AS deviation"
    )
    mad_df = with_quarter_median(centred_df, "deviation", "spread")
    z_score = F.try_divide("excess", F.col("spread") * MAD_SCALE_FACTOR).alias("score")
    scored_df = mad_df.select(
        *SERIES_KEYS, "period_date", "tourists", "previous_tourists", z_score
    )
    return scored_df.filter(F.abs("score") > threshold)


@job
def anomalous_quarters(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Find quarters in which a territory-country series has anomalous growth relative to others."""
    return find_growth_outliers(BY_ACCOMMODATION.read(spark, data_dir), threshold)
