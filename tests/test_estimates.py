"""Tests for models, sketches and samples: accuracy on held-out data and invariants."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.made_up import quarters, stay
from tests.support import assert_same_rows, query, run_sql, collect_sorted_tuples
from tourcube.concurrency import map_concurrently
from tourcube.datasets import ACCOMMODATIONS
from tourcube.estimates.adjustment import seasonally_adjust_series
from tourcube.estimates.forecasts import (
    forecast_quarterly_tourists,
    forecast_year_ahead,
)
from tourcube.estimates.imputation import estimate_cells, impute_withheld_values
from tourcube.estimates.sampling import sample_by_country, stratified_cell_sample
from tourcube.estimates.similarity import (
    SHARE_COLUMNS,
    cluster_accommodation_mix,
    similar_territories,
)
from tourcube.estimates.sketches import approx_distinct_series, approx_value_quantiles
from tourcube.estimates.trends import fit_series_trend
from tourcube.jobs import all_jobs
from tourcube.operators.cells import extract_accommodation_cells
from tourcube.plans.marts import BY_ACCOMMODATION
from tourcube.sources.tables import read_table
from tourcube.statements import load_statement, list_statement_names

SERIES_KEYS = ["territory_code", "country_code"]
SEASONAL_FACTORS = np.array([0.5, 1.25, 2.0, 0.8])


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(load_statement(name), data_dir).to_pandas()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def make_series_rows(values, **codes) -> list[dict]:
    """Build one row per quarter from 2018 to 2025, skipping non-finite values."""
    pairs = zip(values, quarters(2018, 2025), strict=True)
    return [
        stay(round(value), period, **codes)
        for value, period in pairs
        if np.isfinite(value)
    ]


def make_steady_trend() -> np.ndarray:
    """Return a quarterly trend with 5% annual growth, scaled to 20% during the pandemic."""
    trend = 100_000 * 1.05 ** (np.arange(32) / 4)
    trend[8:16] /= 5
    return trend


def test_jobs_without_reference_sql_return_no_rows_for_empty_tables(spark, empty_dir):
    jobs = [
        job for name, job in all_jobs().items() if name not in list_statement_names()
    ]
    assert map_concurrently(
        spark, jobs, lambda job: job(spark, empty_dir).collect()
    ) == [[]] * len(jobs)


def test_trend_and_forecast_of_noise_free_series_ignore_pandemic(spark, input_dir):
    values = make_steady_trend() * np.tile(SEASONAL_FACTORS, 8)
    rows = make_series_rows(values) + make_series_rows(np.full(32, -1), country="BB")
    data_dir = input_dir(tourist_accommodations=rows)
    (fit,) = collect_sorted_tuples(
        fit_series_trend(spark, data_dir), "points", "growth_factor", "error_factor"
    )
    assert fit == pytest.approx((24, 1.05, 1), rel=1e-4)
    forecasts = [
        row[-1]
        for row in collect_sorted_tuples(forecast_quarterly_tourists(spark, data_dir))
    ]
    assert forecasts == pytest.approx([*values[-4:], 0, 0, 0, 0], rel=1e-4)


@pytest.mark.parametrize("folder", ["sample", "large", "odd"])
def test_forecasts_beat_seasonal_naive_baseline(request, spark, folder):
    data_dir = request.getfixturevalue(f"{folder}_dir")
    series = (
        run_reference_query("quarterly_series", data_dir)
        .set_index([*SERIES_KEYS, "quarter"])
        .sort_index()
    )
    baseline, actual = (series[series.year == year].tourists for year in (2024, 2025))
    baseline = baseline[baseline.groupby(SERIES_KEYS).transform("size") == 4]
    result = to_pandas(forecast_quarterly_tourists(spark, data_dir))
    result["quarter"] = pd.to_datetime(result.period_date).dt.quarter
    result = result.set_index([*SERIES_KEYS, "quarter"]).sort_index()

    assert list(result.index) == list(baseline.index)
    np.testing.assert_array_equal(result.actual, actual.reindex(result.index))
    assert result.forecast.between(0, 2**63).all()
    assert (result.forecast - result.actual).abs().sum() < (
        baseline - result.actual
    ).abs().sum()


def test_forecasts_have_no_target_year_leakage(spark, odd_dir):
    mart_df = BY_ACCOMMODATION.read(spark, odd_dir)
    with_target_df, without_target_df = (
        forecast_year_ahead(df, 2025) for df in (mart_df, mart_df.where("year < 2025"))
    )
    assert collect_sorted_tuples(
        with_target_df.drop("actual")
    ) == collect_sorted_tuples(without_target_df.drop("actual"))


def test_adjustment_recovers_trend_and_seasonality_despite_gaps_outliers_and_pandemic(
    spark, input_dir
):
    trend = make_steady_trend()
    seasonality = np.tile(SEASONAL_FACTORS, 8)
    values = trend * seasonality
    values[[2, 11, *range(18, 24)]] = np.nan
    values[9], values[28] = 0, 3 * values[28]
    data_dir = input_dir(tourist_accommodations=make_series_rows(values))
    result = to_pandas(seasonally_adjust_series(spark, data_dir).orderBy("period_date"))
    np.testing.assert_allclose(result.trend, trend, rtol=0.001)
    np.testing.assert_allclose(result.seasonal_factor, seasonality, rtol=0.001)
    np.testing.assert_allclose(result.adjusted, values / seasonality, rtol=0.001)
    assert list(result.is_gap) == list(np.isnan(values))
    assert list(np.flatnonzero(result.is_outlier)) == [9, 28]


def test_adjustment_tracks_moving_seasonality(spark, input_dir):
    seasonality = np.exp(np.outer(np.linspace(0.2, 0.4, 8), [-1, 1, -1, 1])).ravel()
    rows = make_series_rows(100_000 * seasonality)
    adjusted_df = seasonally_adjust_series(
        spark, input_dir(tourist_accommodations=rows)
    )
    result = to_pandas(adjusted_df.orderBy("period_date"))
    fixed_seasonality_error = np.abs(np.abs(np.log(seasonality)) - 0.3).mean()
    assert (
        np.abs(np.log(result.seasonal_factor / seasonality)).mean()
        < 0.6 * fixed_seasonality_error
    )


def test_adjustment_interpolates_gaps_of_any_length(spark, input_dir):
    periods = quarters(2000, 9999)
    gap_lengths = [20, 21, 30_000]
    rows = [
        stay(5, periods[i], country=str(gap))
        for gap in gap_lengths
        for i in (0, gap + 1)
    ]
    adjusted_df = seasonally_adjust_series(
        spark, input_dir(tourist_accommodations=rows)
    )
    gap_counts_df = (
        adjusted_df.where("is_gap AND abs(trend - 5) < 1e-9")
        .groupBy("country_code")
        .count()
    )
    assert collect_sorted_tuples(gap_counts_df) == [
        (str(gap), gap) for gap in gap_lengths
    ]


def test_exponential_growth_has_no_seasonality_and_is_extrapolated(spark, input_dir):
    values = 1_000_000 * 2 ** (np.arange(32) / 4)
    data_dir = input_dir(tourist_accommodations=make_series_rows(values))
    factors = to_pandas(seasonally_adjust_series(spark, data_dir)).seasonal_factor
    np.testing.assert_allclose(factors, 1, rtol=1e-4)
    forecasts = [
        row[-1]
        for row in collect_sorted_tuples(forecast_quarterly_tourists(spark, data_dir))
    ]
    assert forecasts == pytest.approx(values[-4:], rel=1e-4)


def test_decomposition_components_multiply_to_observed_values(spark, any_dir):
    result = to_pandas(seasonally_adjust_series(spark, any_dir))
    columns = [*SERIES_KEYS, "period_date", "tourists"]
    observed = result[~result.is_gap]
    expected = run_reference_query("quarterly_series", any_dir)
    assert sorted(observed[columns].values.tolist()) == sorted(
        expected[columns].values.tolist()
    )
    assert np.isfinite(result[["trend", "seasonal_factor"]]).all(axis=None)
    components = observed[observed.trend > 0]
    product = components.trend * components.seasonal_factor * components.remainder
    np.testing.assert_allclose(product, components.tourists)


def test_every_detail_cell_gets_an_estimate(spark, any_dir):
    cells_sql = """-- uses: dataset_cells
        SELECT territory_code, country_code, code_1, period_date,
               max(obs_value) FILTER (obs_value >= 0)
        FROM dataset_cells
        WHERE dataset = 'tourist_accommodations' AND country_code <> '_T' AND code_1 <> '_T'
          AND territory_code IS NOT NULL AND period_date IS NOT NULL
        GROUP BY ALL"""
    result = collect_sorted_tuples(impute_withheld_values(spark, any_dir))
    assert [row[:5] for row in result] == sorted(query(cells_sql, any_dir))
    assert all(0 <= row[5] < math.inf for row in result)


def test_imputation_beats_series_mean_on_known_cells(spark, sample_dir):
    known = to_pandas(impute_withheld_values(spark, sample_dir)).dropna()
    known["log"] = np.log1p(known.observed)
    mean = known.groupby([*SERIES_KEYS, "accommodation_type_code"]).log.transform(
        "mean"
    )
    assert (np.log1p(known.estimate) - known.log).abs().mean() < (
        mean - known.log
    ).abs().mean() / 2


def test_imputation_ignores_target_cell_totals_and_annual_rows(spark, sample_dir):
    cells_df = extract_accommodation_cells(
        read_table(spark, sample_dir, ACCOMMODATIONS.name)
    )
    target = estimate_cells(cells_df).where("observed > 100").first()
    is_target = F.struct(*target.__fields__[:4]) == F.struct(*map(F.lit, target[:4]))
    is_aggregate = F.expr(
        "'_T' IN (country_code, accommodation_type_code) OR period_date IS NULL"
    )
    modified_df = cells_df.withColumn(
        "obs_value", F.when(is_target | is_aggregate, 7).otherwise(cells_df.obs_value)
    )
    recomputed = estimate_cells(modified_df).where(is_target).first()
    assert (recomputed.observed, recomputed.estimate) == (7, target.estimate)


def test_stratified_sample_has_exact_sizes_and_weights_and_no_year_bias(spark, any_dir):
    cells_sql = """-- uses: mart_tourists_by_accommodation
        SELECT country_code, territory_code, accommodation_type_code, period_date,
               sum(total_tourists)::bigint
        FROM mart_tourists_by_accommodation GROUP BY ALL"""
    population = query(cells_sql, any_dir)
    stratum_sizes = Counter(cell[0] for cell in population)
    sample_sizes = {
        code: min(size, max(30, math.ceil(size / 20)))
        for code, size in stratum_sizes.items()
    }
    sample = collect_sorted_tuples(stratified_cell_sample(spark, any_dir))

    assert [(*row[:2], row[-1]) for row in sample] == [
        (code, i + 1, stratum_sizes[code] / sample_sizes[code])
        for code in sorted(stratum_sizes)
        for i in range(sample_sizes[code])
    ]
    assert len({(row[0], *row[2:6]) for row in sample} & set(population)) == len(sample)
    deviation_by_year = Counter(row[4].year for row in sample)
    for code, _, _, date, _ in population:
        deviation_by_year[date.year] -= sample_sizes[code] / stratum_sizes[code]
    assert max(map(abs, deviation_by_year.values())) <= 2 * math.sqrt(len(sample))


def test_sample_depends_on_seed_but_not_partitioning(spark, odd_dir):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    mart_df, other_mart_df = (
        BY_ACCOMMODATION.read(session, odd_dir) for session in (spark, other_session)
    )
    sample_df = sample_by_country(mart_df, 20, 30, seed=0)
    assert_same_rows(
        sample_df, sample_by_country(other_mart_df.repartition(5), 20, 30, seed=0)
    )
    assert collect_sorted_tuples(sample_df) != collect_sorted_tuples(
        sample_by_country(mart_df, 20, 30, seed=1)
    )


@pytest.mark.parametrize("folder", ["large", "odd"])
def test_sketches_are_within_their_error_bounds(request, spark, root, folder):
    data_dir = request.getfixturevalue(f"{folder}_dir")
    counts_sql = """-- uses: dataset_cells
        SELECT dataset, year(period_date), count(*),
               count(DISTINCT [territory_code, country_code, code_1, code_2])
        FROM dataset_cells WHERE obs_value IS NOT NULL AND period_date IS NOT NULL
        GROUP BY dataset, ROLLUP (year(period_date))"""
    exact_counts = {row[:3]: row[3] for row in query(counts_sql, data_dir)}
    approx_counts = {
        row[:3]: row[3]
        for row in collect_sorted_tuples(approx_distinct_series(spark, data_dir, root))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.03)
    assert (
        spark.read.parquet(f"{root}/series_sketches").count() == len(exact_counts) - 3
    )

    values_sql = """-- uses: stg_tourist_accommodations
        SELECT country_code, list(tourists ORDER BY tourists) FROM stg_tourist_accommodations
        WHERE period_date IS NOT NULL AND country_code <> '_T' AND accommodation_type_code <> '_T'
        GROUP BY ALL"""
    values = dict(query(values_sql, data_dir))
    quantiles = collect_sorted_tuples(approx_value_quantiles(spark, data_dir))
    assert [row[:2] for row in quantiles] == sorted(
        (code, len(values[code])) for code in values
    )
    for code, size, *estimates in quantiles:
        for probability, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.ceil((probability - 0.005) * size - 1)
            max_rank = int((probability + 0.005) * size + 1)
            assert estimate in values[code][max(min_rank - 1, 0) : max_rank]


@pytest.mark.parametrize("folder", ["large", "odd"])
def test_similar_territories_match_brute_force_search(request, spark, folder):
    data_dir = request.getfixturevalue(f"{folder}_dir")
    series = run_reference_query("quarterly_series", data_dir)
    totals = series[series.country_code != "_O"].groupby(SERIES_KEYS).tourists.sum()
    vectors = totals[totals > 0].unstack(fill_value=0)
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    similarity_matrix = unit_vectors @ unit_vectors.T

    actual = defaultdict(list)
    for code, _, neighbour, similarity in collect_sorted_tuples(
        similar_territories(spark, data_dir)
    ):
        assert similarity == pytest.approx(similarity_matrix.at[code, neighbour])
        actual[code].append(similarity)
    for code, scores in similarity_matrix.items():
        assert actual[code] == pytest.approx(
            list(scores[scores > 0].drop(code).nlargest(5))
        )


def test_similarity_search_scales_linearly_with_high_recall(spark, input_dir, caplog):
    rng = np.random.default_rng(1)
    comparisons_per_territory = []
    for size in (1500, 6000):
        popularity = 1 / np.arange(1, 121) ** 0.7
        matrix = rng.lognormal(8, 1, (size, 120)) * popularity
        matrix = matrix.round() * (rng.random((size, 120)) < 2 * popularity)
        rows = [
            stay(int(matrix[i, j]), territory=str(i), country=str(j))
            for i, j in zip(*matrix.nonzero())
        ]
        with caplog.at_level("INFO", "tourcube.operators.neighbours"):
            result = to_pandas(
                similar_territories(spark, input_dir(tourist_accommodations=rows))
            )
        comparisons_per_territory.append(caplog.records[-1].args[0] / size)

        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        fifth_best = np.partition(unit_vectors @ unit_vectors.T, -6)[:, -6]
        assert len(result) == 5 * size
        hits = (
            result.similarity >= fifth_best[result.territory_code.astype(int)] - 0.001
        )
        assert hits.mean() >= 0.97
    assert comparisons_per_territory[1] < 1.3 * comparisons_per_territory[0]


def test_clustering_is_deterministic_and_converges_to_low_cost(spark, any_dir):
    first_df, second_df = (cluster_accommodation_mix(spark, any_dir) for _ in range(2))
    assert collect_sorted_tuples(first_df) == collect_sorted_tuples(second_df)
    result = to_pandas(first_df).set_index(SERIES_KEYS).sort_index()
    mart = run_reference_query("mart_tourists_by_accommodation", any_dir)
    totals = mart.groupby([*SERIES_KEYS, "accommodation_category"]).total_tourists.sum()
    totals = (
        totals[totals > 0]
        .unstack(fill_value=0)[list(SHARE_COLUMNS.values())]
        .sort_index()
    )
    points = result[list(SHARE_COLUMNS)].to_numpy()
    np.testing.assert_allclose(points, totals.div(totals.sum(axis=1), axis=0))

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_reference_kmeans_cost(seed: int) -> float:
        initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(30):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    assignments = result.segment.to_numpy()
    assert set(assignments) == {0, 1, 2, 3}
    assert (
        np.mean(compute_squared_distances(assignments).argmin(axis=1) == assignments)
        >= 0.98
    )
    cost = compute_squared_distances(assignments)[
        np.arange(len(assignments)), assignments
    ].sum()
    assert cost <= 1.1 * min(map(compute_reference_kmeans_cost, range(50)))
