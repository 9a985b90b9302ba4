"""The distributed operators against brute force, on rows that are made up for the tests."""

import bisect
import datetime
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from tests.support import session_settings, collect_sorted_tuples
from tourcube.concurrency import map_concurrently
from tourcube.operators.hierarchy import build_transitive_closure
from tourcube.operators.kmeans import with_segment
from tourcube.operators.medians import with_quarter_median
from tourcube.operators.neighbours import find_nearest_neighbours
from tourcube.operators.ranking import with_position, with_rank

# Disable AQE partition coalescing so small inputs span multiple tasks, as large ones do.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_ranks_are_correct_across_partitions_with_many_ties(spark):
    rng = random.Random(1)
    rows = [(n, n % 2, 250 if n % 3 == 0 else rng.randrange(500)) for n in range(3000)]
    rows.append((3000, 7, -1))
    sort_keys = {
        group: sorted(-v for _, g, v in rows if g == group) for group in (0, 1, 7)
    }
    expected = [
        (*row, bisect.bisect_left(sort_keys[row[1]], -row[2]) + 1) for row in rows
    ]
    with session_settings(spark, NO_COALESCE_CONF):
        ranked_df = with_rank(
            spark.createDataFrame(rows, "n int, g int, v int"), ["g"], "v", "rank"
        )
        assert collect_sorted_tuples(ranked_df) == expected


def test_positions_are_contiguous_across_partitions(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        result = collect_sorted_tuples(
            with_position(spark.range(2000).selectExpr("hash(id) AS key"), ["key"])
        )
    assert [position for _, position in result] == list(range(2000))


def test_medians_are_exact(spark):
    rng = random.Random(2)
    groups = [
        [rng.gauss(0, 1) for _ in range(60_000)],
        [rng.expovariate(1) for _ in range(30_001)],
        [0.0] * 9000 + [1.0] * 9000,
        [2.5] * 500,
        [1.0, 4.0],
        [-3.0],
    ]
    values_by_quarter = {
        datetime.date(2000 + i, 1, 1): values for i, values in enumerate(groups)
    }
    rows = [
        (date, value) for date, values in values_by_quarter.items() for value in values
    ]
    medians_df = with_quarter_median(
        spark.createDataFrame(rows, "period_date date, v double"), "v", "m"
    )
    assert collect_sorted_tuples(medians_df.groupBy("period_date", "m").count()) == [
        (date, statistics.median(values), len(values))
        for date, values in values_by_quarter.items()
    ]


def test_transitive_closure_handles_long_chains_and_cycles(spark):
    rng = random.Random(3)
    parents = {f"chain{level}": f"chain{level - 1}" for level in range(70)}
    codes = [f"n{i}" for i in range(60)]
    parents |= {code: rng.choice([*codes, *[None, "unlisted"] * 5]) for code in codes}
    parents |= {"self": "self", "a": "b", "b": "a", "tail": "a"}
    expected = []
    for code in parents:
        visited = [code]
        while parents[visited[-1]] in parents and parents[visited[-1]] not in visited:
            visited.append(parents[visited[-1]])
        expected += [(code, ancestor, depth) for depth, ancestor in enumerate(visited)]
    edges_df = spark.createDataFrame(
        parents.items(), "territory_code string, parent_code string"
    )
    assert collect_sorted_tuples(build_transitive_closure(edges_df)) == sorted(expected)


def create_weights_df(spark, matrix: np.ndarray):
    rows = [(f"{i:04d}", str(j), int(matrix[i, j])) for i, j in zip(*matrix.nonzero())]
    return spark.createDataFrame(rows, "item string, feature string, weight bigint")


def test_nearest_neighbours_have_high_recall_with_small_tiles(spark):
    rng = np.random.default_rng(4)
    matrix = rng.integers(1, 1000, (900, 25)) * (rng.random((900, 25)) < 0.3)
    matrix[:, 0] += 1
    matrix[:300] = matrix[0]
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarity_matrix = unit_vectors @ unit_vectors.T - 2 * np.eye(900)
    fifth_best = np.sort(similarity_matrix)[:, -5]

    neighbours_df = find_nearest_neighbours(
        create_weights_df(spark, matrix), count=5, tile_size=16
    )
    neighbours_by_item, hits = defaultdict(list), []
    for item, rank, neighbour, similarity in collect_sorted_tuples(
        neighbours_df, "item", "place", "neighbour", "similarity"
    ):
        assert similarity == pytest.approx(
            similarity_matrix[int(item), int(neighbour)], abs=1e-11
        )
        neighbours_by_item[item].append((-similarity, neighbour))
        assert rank == len(neighbours_by_item[item])
        hits.append(similarity >= fifth_best[int(item)] - 0.001)
    assert len(neighbours_by_item) == 900
    assert all(
        len(top_k) == 5 and top_k == sorted(set(top_k))
        for top_k in neighbours_by_item.values()
    )
    assert np.mean(hits) >= 0.95


def test_neighbours_must_share_a_feature(spark):
    matrix = np.array([[1, 0, 0], [3, 4, 0], [0, 2, 0], [0, 0, 9]])
    neighbours_df = find_nearest_neighbours(create_weights_df(spark, matrix), count=5)
    assert collect_sorted_tuples(
        neighbours_df, "item", "place", "neighbour", "similarity"
    ) == [
        ("0000", 1, "0001", 0.6),
        ("0001", 1, "0002", 0.8),
        ("0001", 2, "0000", 0.6),
        ("0002", 1, "0001", 0.8),
    ]


def test_neighbours_with_near_zero_similarity_are_included(spark):
    matrix = np.array([[1, 2_000_000, 0], [1, 0, 2_000_000]])
    result = collect_sorted_tuples(
        find_nearest_neighbours(create_weights_df(spark, matrix), 5),
        "neighbour",
        "similarity",
    )
    assert result == [
        (item, pytest.approx(2.5e-13, abs=1e-20)) for item in ("0000", "0001")
    ]


def test_kmeans_separates_small_cluster_from_large_noisy_clusters(spark):
    feature_exprs = (
        f"int(kind = {axis}) + hash(id, {axis}) / 1e12 AS x{axis}" for axis in range(4)
    )
    df = spark.range(300_030).selectExpr(
        "id", "if(id < 30, 3, id % 3) AS kind", *feature_exprs
    )
    segmented_df = with_segment(df, ["id"], [f"x{axis}" for axis in range(4)], 4)
    pairs = collect_sorted_tuples(segmented_df.select("kind", "segment").distinct())
    assert len(pairs) == len({segment for _, segment in pairs}) == 4


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_kmeans_assigns_rare_points_to_separate_clusters(spark, kinds):
    df = spark.range(60_000).selectExpr("id", f"double(if(id < {kinds}, id, 0)) AS x")
    pairs = collect_sorted_tuples(
        with_segment(df, ["id"], ["x"], 4).select("x", "segment").distinct()
    )
    assert len(pairs) == len({segment for _, segment in pairs}) == kinds


def test_map_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark,
            [0, 1, 2],
            lambda size: completed.append(2 // spark.range(size).count()),
        )
    assert sorted(completed) == [1, 2]
