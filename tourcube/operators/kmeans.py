"""Deterministic k-means clustering, independent of row order and partitioning.

MLlib's initial centres depend on the partitioning, and it runs only one initialization. This module
seeds multiple runs from all rows with k-means++, deriving each row's random value from a hash of
its key. All runs are refined together, using a single aggregation per iteration that yields one row
per run and cluster. The run with the lowest cost over all rows is selected.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tourcube.scratch import checkpoint_rows

NUM_INITIALIZATIONS = 16
MAX_ITERATIONS = 1000
# A run has converged once at most this fraction of rows would be reassigned to another cluster.
CONVERGENCE_THRESHOLD = 0.005

Centres = list[list[float]]


def with_segment(
    df: DataFrame,
    key_cols: Sequence[str],
    feature_cols: Sequence[str],
    num_clusters: int,
) -> DataFrame:
    """Add the zero-based cluster id as `segment`. Rows with equal features share a cluster.

    Raises RuntimeError if any run has not converged after `MAX_ITERATIONS`.
    """
    df = checkpoint_rows(df)
    points = df.select(
        F.xxhash64(*key_cols).alias("key"), F.array(*feature_cols).alias("point")
    )
    solver = _KMeansSolver(points, len(feature_cols), num_clusters)
    centres = _referenced_literal(sorted(solver.best_centres()), "array<array<double>>")
    return df.withColumn(
        "segment",
        _nearest_centre_index(solver.distances(F.array(*feature_cols), centres)),
    )


class _KMeansSolver:
    def __init__(self, points: DataFrame, size: int, num_clusters: int) -> None:
        self._points = points
        self._size = size
        self._segments = num_clusters
        self._draws = count()
        self._now, self._before = (
            self.distances(F.col("point"), F.col(name))
            for name in ("centres", "previous")
        )

    def best_centres(self) -> Centres:
        """Return the lowest-cost centres across runs of Lloyd's algorithm, reseeding empty clusters."""
        active = self._filled({run_id: [] for run_id in range(NUM_INITIALIZATIONS)})
        # With fewer distinct points than clusters, every point is already a centre.
        if len(active[0]) < self._segments:
            return active[0]
        previous: dict[int, Centres] = {}
        converged = []
        for _ in range(MAX_ITERATIONS):
            cluster_stats, means = self._summarize(active, previous), {}
            for run_id in active:
                run_stats = [row for row in cluster_stats if row.start == run_id]
                num_points, num_reassigned, cost = np.sum(
                    [(row.size, row.moved, row.cost) for row in run_stats], axis=0
                )
                if (
                    run_id in previous
                    and num_reassigned <= CONVERGENCE_THRESHOLD * num_points
                ):
                    # Keep the previous centres, whose assignments were just shown to be stable.
                    converged.append((np.float32(cost), run_id, previous[run_id]))
                else:
                    # Rounding masks summation-order differences in the means and the cost above.
                    means[run_id] = np.round(
                        [row.mean for row in run_stats], 12
                    ).tolist()
            if not means:
                return min(converged)[2]
            previous = {
                run_id: active[run_id]
                for run_id in means
                if len(means[run_id]) == self._segments
            }
            active = self._filled(means)
        raise RuntimeError(
            f"The segments have not settled after {MAX_ITERATIONS} passes"
        )

    def distances(self, point: Column, centres: Column) -> Column:
        """Return an array of squared distances to the centres, null for uninitialized centres."""

        def squared_distance(centre: Column) -> Column:
            return sum((point[axis] - centre[axis]) ** 2 for axis in range(self._size))

        return F.array(
            *(
                squared_distance(F.get(centres, index))
                for index in range(self._segments)
            )
        )

    def _filled(self, runs: dict[int, Centres]) -> dict[int, Centres]:
        """Sample missing centres, weighting rows by squared distance to their nearest centre."""
        updated = runs
        while incomplete := {
            run_id: updated[run_id]
            for run_id in updated
            if len(updated[run_id]) < self._segments
        }:
            uniform = (
                F.xxhash64("key", "start", F.lit(next(self._draws))) / 2.0**64 + 0.5
            )
            weighted = self._with(incomplete, {}).withColumn(
                "gap", F.array_min(self._now)
            )
            # Weighted sampling: pick the row that minimizes an exponential variate over its weight.
            sampling_key = F.try_divide(-F.log(uniform), F.coalesce("gap", F.lit(1.0)))
            centre_exprs = (
                F.min_by(F.col("point")[axis], "wait") for axis in range(self._size)
            )
            sampled = (
                weighted.withColumn("wait", sampling_key)
                .groupBy("start")
                .agg(*centre_exprs)
                .dropna()
            )
            updated = {
                run_id: [*runs[run_id], point] for run_id, *point in sampled.collect()
            }
            runs |= updated
        return runs

    def _summarize(
        self, runs: Mapping[int, Centres], previous: Mapping[int, Centres]
    ) -> list[Row]:
        """Collect statistics per run and cluster. `moved` counts reassignments since `previous`."""
        distances_df = self._with(runs, previous).withColumns(
            {"now": self._now, "then": self._before}
        )
        cluster_stats = distances_df.groupBy(
            "start", _nearest_centre_index(F.col("now")).alias("segment")
        ).agg(
            F.count("*").alias("size"),
            F.count_if(
                _nearest_centre_index(F.col("now"))
                != _nearest_centre_index(F.col("then"))
            ).alias("moved"),
            F.sum(F.array_min("now")).alias("cost"),
            F.array(*(F.avg(F.col("point")[axis]) for axis in range(self._size))).alias(
                "mean"
            ),
        )
        return sorted(cluster_stats.collect())

    def _with(
        self, runs: Mapping[int, Centres], previous: Mapping[int, Centres]
    ) -> DataFrame:
        """Replicate each point per run, adding that run's `centres` and `previous` centres."""
        run_records = [
            {"start": run_id, "centres": runs[run_id], "previous": previous.get(run_id)}
            for run_id in runs
        ]
        fields = (
            "start int, centres array<array<double>>, previous array<array<double>>"
        )
        return self._points.select(
            "*", F.inline(_referenced_literal(run_records, f"array<struct<{fields}>>"))
        )


def _referenced_literal(value: list, data_type: str) -> Column:
    """Build a literal that generated code accesses by reference, so new values need no recompile."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _nearest_centre_index(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
