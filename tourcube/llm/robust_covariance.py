"""Minimum covariance determinant (MCD) estimation for many groups of vectors, without sampling.

A concentration step (Rousseeuw and Van Driessen, 1999) refits a model to the rows nearest to it.
Here Spark aggregates the rows' moments into narrow distance bins, and the model is refitted from
the nearest bins. No group is ever sorted or collected, and the models stay in a DataFrame.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourcube.llm import frames
from tourcube.llm.batches import Columns, rows_to_columns
from tourcube.operators.medians import MAD_SCALE_FACTOR

_MODEL_SCHEMA = "group long, start int, centre array<double>, whitener array<double>, log_det double"
_DISTANCE_BINS_PER_DOUBLING = 16
_MODELS_PER_TASK = 500
# A model has converged when a step reduces its log-determinant by less than this.
_TOLERANCE = 1e-3


def fit_mcd(
    vectors: DataFrame,
    floors: Sequence[float],
    support: float,
    materialise: frames.Materialiser,
) -> DataFrame:
    """Fit a `centre` and `whitener` per `group`, using the `support` fraction of its `vector`s.

    `floors` are standard deviations whose squares are added to the estimated variances. They
    regularise the model when a feature is constant across most rows. Each group is initialised
    twice, from its medians and from its means, and the fit with the smaller determinant is kept.
    """
    n_dims, converged = len(floors), []
    moments = [
        "CAST(count(*) AS double)",
        *(f"sum(vector[{i}])" for i in range(n_dims)),
    ]
    moments += [
        f"sum(vector[{i}] * vector[{j}])" for i, j in zip(*np.tril_indices(n_dims))
    ]
    distance_bin = F.floor(
        F.log2(squared_distance(n_dims) + 0.01) * _DISTANCE_BINS_PER_DOUBLING
    ).alias("shell")
    refit = partial(_refit_models, np.array(floors), support)

    active = materialise(_initialize_models(vectors, floors))
    while n_active := active.count():
        binned_moments = (
            vectors.join(active, "group")
            .groupBy("group", "start", "log_det", distance_bin)
            .agg(F.expr(f"array({', '.join(moments)})").alias("moments"))
            .groupBy("group", "start", "log_det")
            .agg(
                F.sort_array(F.collect_list(F.struct("shell", "moments"))).alias(
                    "shells"
                )
            )
            .coalesce(math.ceil(n_active / _MODELS_PER_TASK))
        )
        models = materialise(
            frames.map_batches(
                binned_moments, refit, f"{_MODEL_SCHEMA}, settled boolean"
            )
        )
        converged.append(models.filter("settled").drop("settled"))
        active = models.filter("NOT settled").drop("settled")
    best = F.min(F.struct("log_det", "start", "centre", "whitener")).alias("best")
    models = reduce(DataFrame.union, converged, active).groupBy("group").agg(best)
    return materialise(models.select("group", "best.centre", "best.whitener"))


def squared_distance(n_dims: int) -> Column:
    """Compute the squared Mahalanobis distance from a row's `vector`, `centre` and `whitener`."""
    components = (
        " + ".join(
            f"whitener[{i * n_dims + j}] * (vector[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_dims)
    )
    return F.expr(" + ".join(f"pow({component}, 2)" for component in components))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile at `probability` for `dof` degrees of freedom."""
    low, high = 0.0, dof + 20 * math.sqrt(dof) + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    half = value / 2
    powers = dof / 2 + np.arange(int(value) + 60)
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def _initialize_models(vectors: DataFrame, floors: Sequence[float]) -> DataFrame:
    def build_model_sql(centres: list[str], scales: list[str]) -> str:
        whitener = (
            f"1 / hypot({scales[i]}, {floors[i]})" if i == j else "0D"
            for i in dims
            for j in dims
        )
        return f"struct(array({', '.join(centres)}), array({', '.join(whitener)}))"

    # Rounding limits the number of distinct values that the exact percentile has to count.
    dims = range(len(floors))
    quartiles = [
        f"percentile(rint(vector[{i}] * 100) / 100, array(0.25, 0.5, 0.75))"
        for i in dims
    ]
    scales = [f"({q}[2] - {q}[0]) / 2 * {MAD_SCALE_FACTOR}" for q in quartiles]
    median_sql = build_model_sql([f"{q}[1]" for q in quartiles], scales)
    mean_sql = build_model_sql(
        [f"avg(vector[{i}])" for i in dims], [f"stddev_pop(vector[{i}])" for i in dims]
    )
    model_pairs = vectors.groupBy("group").agg(
        F.expr(f"array({median_sql}, {mean_sql})").alias("models")
    )
    initial_models = model_pairs.select(
        "group", F.posexplode("models").alias("start", "model")
    )
    initial_models = initial_models.select("group", "start", "model.*", F.lit(math.inf))
    return initial_models.toDF("group", "start", "centre", "whitener", "log_det")


def _refit_models(
    floors: np.ndarray, support: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    n_dims = len(floors)
    # This factor corrects for the variance lost by trimming the tails of a normal distribution.
    consistency = support / _chi_square_cdf(
        chi_square_quantile(support, n_dims), n_dims + 2
    )
    for batch in batches:
        models = []
        for model, bins in zip(
            batch.drop_columns("shells").to_pylist(), batch["shells"]
        ):
            moments = (
                bins.values.field("moments").flatten().to_numpy().reshape(len(bins), -1)
            )
            counts = moments[:, 0]
            weights = np.clip(
                (support * counts.sum() - np.cumsum(counts) + counts) / counts, 0, 1
            )
            means = weights @ moments / (weights @ counts)
            centre = means[1 : n_dims + 1]
            products = np.zeros((n_dims, n_dims))
            products[np.tril_indices(n_dims)] = means[n_dims + 1 :]
            products += np.tril(products, -1).T
            covariance = consistency * (products - np.outer(centre, centre)) + np.diag(
                floors**2
            )
            cholesky_factor = np.linalg.cholesky(covariance)
            log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
            fitted = centre, np.linalg.inv(cholesky_factor).ravel(), log_det
            has_converged = log_det > model["log_det"] - _TOLERANCE
            models.append((model["group"], model["start"], *fitted, has_converged))
        yield rows_to_columns(models, f"{_MODEL_SCHEMA}, settled boolean")
