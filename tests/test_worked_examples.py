"""Edge-case tests for the reports and checks, using synthetic rows and hand-computed results."""

import datetime
import math

import pytest

from tests.made_up import (
    HOTEL,
    VILLA,
    income,
    person,
    quarters,
    make_release_record,
    stay,
    make_territory,
)
from tests.support import collect_sorted_tuples
from tourcube.jobs import all_jobs

JOBS = all_jobs()
APRIL = "2025-04-01 06:00"
JULY = "2025-07-01 06:00"
OLDER = "Y_GE44"


def quarter_start_date(year: int, quarter: int) -> datetime.date:
    return datetime.date(year, 3 * quarter - 2, 1)


@pytest.fixture
def rows_of(spark, input_dir):
    """Return a helper that runs a job and collects the selected columns, with doubles rounded."""

    def run_job(
        job_name: str,
        columns: str,
        stays=(),
        people=(),
        revenue=(),
        records=(),
        **tables,
    ):
        data_dir = input_dir(
            tourist_accommodations=stays,
            tourist_age_sex=people,
            tourist_revenue=revenue,
            accommodation_releases=records,
            **tables,
        )
        return [
            tuple(
                round(value, 4) if isinstance(value, float) else value for value in row
            )
            for row in collect_sorted_tuples(
                JOBS[job_name](spark, data_dir), *columns.split()
            )
        ]

    return run_job


def test_rebuilt_cube_totals_equal_sum_of_members(rows_of):
    people = [
        person(1),
        person(2, "2019-Q2", "M"),
        person(99, sex="_T"),
        person(99, "2019"),
    ]
    columns = "time_period_code sex_code country_code age_group_code tourists"
    totals = {("2019", "F"): 1, ("2019", "M"): 2, ("2019", "_T"): 3}
    totals |= {
        ("2019-Q1", "F"): 1,
        ("2019-Q1", "_T"): 1,
        ("2019-Q2", "M"): 2,
        ("2019-Q2", "_T"): 2,
    }
    assert rows_of("rebuild_cube_totals", columns, people=people) == [
        (*key, country, age, value)
        for key, value in totals.items()
        for country in ("AA", "_T")
        for age in ("Y16T44", "_T")
    ]


def test_unified_observations_flag_totals_by_exact_code_match(rows_of):
    stays = [
        stay(1, kind="_T "),
        stay(2, country=None),
        stay(3, country="_T"),
        stay(".."),
    ]
    actual = rows_of(
        "unified_observations", "obs_value is_total", stays, [person(4, age="_T")]
    )
    assert actual == [(1, False), (2, False), (3, True), (4, True)]


def test_yoy_change_requires_nonzero_previous_calendar_year(rows_of):
    people = [
        person(0, "2018-Q1"),
        person(10),
        person(30, sex="M"),
        person(15, "2020-Q1"),
    ]
    columns = "year sex_code previous_tourists change_pct share_pct share_change"
    assert rows_of(
        "yoy_change_by_age_sex", columns, people=[*people, person(9, "2022-Q1")]
    ) == [
        (2018, "F", None, None, None, None),
        (2019, "F", 0, None, 25, None),
        (2019, "M", None, None, 75, None),
        (2020, "F", 10, 50, 100, 75),
        (2022, "F", None, None, 100, None),
    ]


def test_crossover_excludes_ties_and_switch_requires_both_groups_in_previous_year(
    rows_of,
):
    younger = {2018: 5, 2019: 6, 2020: 7, 2021: 9, 2022: 8}
    people = [person(value, f"{year}-Q1") for year, value in younger.items()]
    people += [person(5, f"{year}-Q1", age=OLDER) for year in younger if year != 2021]
    actual = rows_of("age_group_crossover", "year is_switch", people=people)
    assert actual == [(2019, True), (2020, False), (2022, False)]


def test_market_concentration_threshold_is_inclusive_and_ties_break_by_code(rows_of):
    totals = {"b": 40, "C": 40, "A": 20, "_O": 500, "D": 0, "E": -7}
    stays = [stay(value, country=code) for code, value in totals.items()]
    columns = "markets tourists concentration top_country_code markets_for_80_pct"
    assert rows_of("market_concentration", columns, stays) == [(3, 100, 0.36, "C", 2)]


def test_growth_contribution_includes_new_and_lost_markets_and_is_null_for_zero_base(
    rows_of,
):
    stays = [
        stay(0, "2018-Q1"),
        stay(50),
        stay(80, "2020-Q1", country="BB"),
        stay(1, "2022-Q1"),
    ]
    assert rows_of(
        "growth_contribution", "year country_code contribution_pct", stays
    ) == [
        (2019, "AA", None),
        (2020, "AA", -100),
        (2020, "BB", 160),
    ]


def test_pivot_zero_fills_missing_categories_and_counts_unmapped_types(rows_of):
    stays = [
        stay(1),
        stay(2, kind="HOTEL_ESTRELLAS_4"),
        stay(4, kind="TENT"),
        stay(8, kind="_O"),
    ]
    columns = "hotel apartment_villa other unmapped tourists"
    assert rows_of("accommodation_mix_pivot", columns, stays) == [(3, 0, 8, 4, 15)]


def test_market_profile_distinguishes_missing_segment_from_missing_dataset(rows_of):
    stays = [stay(4, kind=VILLA), stay(0, country="BB"), stay(9, country="_O")]
    people = [person(1, country="CC"), person(3, sex="M", age=OLDER, country="CC")]
    revenue = [income(1, level="TRAMO_4"), income(1), income(500, measure="GASTO")]
    columns = "country_code tourists hotel_pct female_pct high_income_pct"
    assert rows_of("market_profile", columns, stays, people, revenue) == [
        ("AA", 4, 0, None, 50),
        ("BB", 0, None, None, None),
        ("CC", None, None, 25, None),
    ]


def test_market_area_totals_include_only_top_level_territories(rows_of):
    stays = [
        stay(6),
        stay(1, country="_O"),
        stay(1, country="F"),
        stay(9, territory="T2"),
    ]
    codes = [("PAIS_RESIDENCIA", "AA", "NORTH"), ("SEXO", "F", "WRONG")]
    actual = rows_of(
        "market_area_totals",
        "area_code countries tourists share_pct",
        [*stays, stay(9, territory="unlisted")],
        territories=[make_territory("T1"), make_territory("T2", "T1")],
        code_lists=[
            dict(zip(("dimension_name", "code", "area_code"), row)) for row in codes
        ],
    )
    assert actual == [(None, 2, 2, 25), ("NORTH", 1, 6, 75)]


def test_pandemic_recovery_uses_earliest_trough_and_inclusive_threshold(rows_of):
    since_2020 = {
        "2020-Q1": 100,
        "2020-Q3": 10,
        "2021-Q1": 10,
        "2021-Q2": 99,
        "2022-Q1": 100,
    }
    values = dict.fromkeys(quarters(2019, 2019), 100) | since_2020 | {"2023-Q4": 5}
    stays = [stay(value, period) for period, value in values.items()]
    actual = rows_of(
        "pandemic_recovery", "trough_date recovered_date latest_ratio", stays
    )
    assert actual == [(quarter_start_date(2020, 3), quarter_start_date(2022, 1), 0.05)]


def test_seasonality_uses_complete_non_pandemic_years_and_earliest_peak(rows_of):
    values = [1, 3, 3, 1, *[9, 0, 0, 0] * 2, 9, 9, 9]
    stays = [stay(*pair) for pair in zip(values, quarters(2019, 2022))]
    assert rows_of(
        "seasonality_index", "quarter years_used seasonal_index is_peak", stays
    ) == [
        (1, 1, 0.5, False),
        (2, 1, 1.5, True),
        (3, 1, 1.5, False),
        (4, 1, 0.5, False),
    ]


def test_rolling_window_spans_four_calendar_quarters(rows_of):
    stays = [
        stay(1, "2019-Q1"),
        stay(2, "2019-Q4"),
        stay(4, "2020-Q1"),
        stay(8, "2021-Q1"),
    ]
    columns = "tourists rolling_tourists quarters_present year_to_date"
    actual = rows_of("rolling_four_quarters", columns, stays)
    assert actual == [(1, 1, 1, 1), (2, 3, 2, 3), (4, 6, 2, 4), (8, 8, 1, 8)]


def test_spend_per_tourist_requires_both_measures_per_cell(rows_of):
    revenue = [income(4), income("100.9", measure="GASTO"), income(7, "2019-Q2")]
    revenue += [income(0, "2020-Q1"), income(5, "2020-Q1", measure="GASTO")]
    actual = rows_of(
        "spend_per_tourist", "year cells spend_per_tourist", revenue=revenue
    )
    assert actual == [(2019, 1, 25), (2020, 1, None)]


def test_spending_rate_falls_back_to_nearest_ancestor_then_pooled_rate_within_year(
    rows_of,
):
    spend_and_tourists = {
        "top": (100, 10),
        "middle": (60, 3),
        "zero": (50, 0),
        "unlisted": (40, 7),
    }
    revenue = [
        income(value, measure=measure, territory=code)
        for code, pair in spend_and_tourists.items()
        for measure, value in zip(("GASTO", "TURISTAS"), pair)
    ]
    stays = [stay(7, territory=code) for code in ("zero", "unlisted", "loop")]
    hierarchy = [("top", None), ("middle", "top"), ("zero", "middle"), ("loop", "loop")]
    assert rows_of(
        "estimate_territory_spending",
        "territory_code rate_territory_code estimated_spend",
        [*stays, stay(7, "2020-Q1", territory="top")],
        revenue=revenue,
        territories=[make_territory(*edge) for edge in hierarchy],
    ) == [
        ("loop", None, 70),
        ("top", None, None),
        ("unlisted", "unlisted", 40),
        ("zero", "middle", 140),
    ]


def test_top_destinations_break_ties_by_code_and_compute_share_over_all_leaves(rows_of):
    codes = [f"L{i:02d}" for i in range(20)]
    territories = [
        make_territory("top"),
        *(make_territory(code, "top") for code in codes),
    ]
    stays = [stay(5, territory=code) for code in ["top", "unlisted", *codes]]
    columns = "place territory_code share_pct"
    actual = rows_of(
        "top_destinations_per_market", columns, stays, territories=territories
    )
    assert actual == [(rank, code, 5) for rank, code in enumerate(codes[:10], 1)]


def test_tied_intensities_share_rank_and_skip_next_rank(rows_of):
    residents = {"A": 10, "B": 10, "C": 20, "D": 0, "E": None}
    territories = [
        make_territory(code, residents=count) for code, count in residents.items()
    ]
    stays = [stay(40, territory=code) for code in residents]
    actual = rows_of(
        "tourist_intensity",
        "territory_code intensity_rank",
        stays,
        territories=territories,
    )
    assert actual == [("A", 1), ("B", 1), ("C", 3)]


def test_unknown_code_report_suggests_likely_matches(rows_of):
    stays = [stay(None, territory="t1 "), stay(1, country=""), stay(1, country=None)]
    codes = [("PAIS_RESIDENCIA", "AA"), ("TIPO_ALOJAMIENTO", HOTEL)]
    assert rows_of(
        "unknown_code_report",
        "dimension_name code row_count likely_code",
        stays,
        territories=[make_territory("T1")],
        code_lists=[{"dimension_name": name, "code": code} for name, code in codes],
    ) == [("PAIS_RESIDENCIA", None, 2, None), ("TERRITORIO", "t1 ", 1, "T1")]


def test_preferred_label_breaks_frequency_ties_by_code_point_order(rows_of):
    stays = [stay(1, territorio_en=label) for label in ("land", "", None)]
    people = [person(None, territorio_en="Zone")]
    actual = rows_of("label_conflict_report", "code label is_preferred", stays, people)
    assert actual == [("T1", "Zone", True), ("T1", "land", False)]


def test_mart_row_can_fail_multiple_checks(rows_of):
    stays = [
        stay(-1, kind="TENT", territory=None),
        stay(1),
        stay(1, pais_residencia_en=None),
    ]
    actual = rows_of("mart_integrity_checks", "passed check_name failing_rows", stays)
    assert [row[1:] for row in actual[:5]] == [
        ("negative_total", 1),
        ("null_label", 1),
        ("null_territory", 1),
        ("split_cell", 2),
        ("unmapped_code", 1),
    ]
    assert [(row[0], row[2]) for row in actual[5:]] == [(True, 0)] * 5


def test_gap_report_treats_blanks_as_missing_and_zeros_as_present(rows_of):
    stays = [
        stay(1, "2019-Q2"),
        stay(0, "2019-Q3"),
        stay("..", "2019-Q4"),
        stay(1, "2020-Q2"),
    ]
    actual = rows_of("series_gap_report", "gap_start gap_end missing_quarters", stays)
    assert actual == [(quarter_start_date(2019, 4), quarter_start_date(2020, 1), 2)]


def test_freshness_ignores_mistyped_year_and_includes_territories_without_values(
    rows_of,
):
    stays = [stay(1, "2025-Q4"), stay(1, "2205-Q1"), stay(1, "2024-Q4", territory="T2")]
    columns = "territory_code last_date quarters_behind later_quarters"
    assert rows_of(
        "source_freshness", columns, [*stays, stay("", "2025-Q4", territory="T3")]
    ) == [
        ("T1", quarter_start_date(2025, 4), 0, 1),
        ("T2", quarter_start_date(2024, 4), 4, 0),
        ("T3", None, None, 0),
    ]


def test_freshness_respects_as_of_date(spark, input_dir):
    data_dir = input_dir(
        tourist_accommodations=[stay(1, "2024-Q1"), stay(1, "2025-Q4")]
    )
    result_df = JOBS["source_freshness"](spark, data_dir, datetime.date(2024, 8, 15))
    assert collect_sorted_tuples(result_df, "last_date", "quarters_behind") == [
        (quarter_start_date(2024, 1), 2)
    ]


def test_dimension_reconciliation_skips_matching_and_blank_totals(rows_of):
    stays = [
        stay(10, kind="_T"),
        stay(3),
        stay(3),
        stay("..", kind=VILLA),
        stay(6, country="_T"),
    ]
    stays.append(stay(None, kind="_T", country="_T"))
    columns = "summed_over other_code member_sum difference blank_members"
    assert rows_of("reconcile_dimension_totals", columns, stays) == [
        ("type", "AA", 6, 4, 1)
    ]


def test_annual_reconciliation_treats_missing_quarters_as_zero(rows_of):
    stays = [stay(5, "2018 "), stay(4, "2019"), stay(2), stay(2), stay(9, "2019-M03")]
    stays += [
        stay(9, "2020"),
        stay(1, "2020-Q1"),
        stay(1, "2020-Q1"),
        stay(1, "2021-Q1"),
    ]
    actual = rows_of(
        "reconcile_annual_quarters", "year quarter_sum quarters difference", stays
    )
    assert actual == [(2018, 0, 0, 5), (2020, 2, 1, 7)]


def test_dataset_reconciliation_compares_max_totals_and_requires_two_datasets(rows_of):
    stays = [stay(10, kind="_T"), stay(12, kind="_T"), stay(1, "2019-Q2", "_T")]
    revenue = [income(9, level="_T"), income(900, level="_T", measure="GASTO")]
    columns = "accommodation_total age_sex_total revenue_total spread"
    assert rows_of("reconcile_datasets", columns, stays, revenue=revenue) == [
        (12, None, 9, 3)
    ]


def test_rollup_sums_only_leaf_territories(rows_of):
    territories = [make_territory("top"), make_territory("mid", "top")]
    territories += [make_territory("a", "mid"), make_territory("b", "top")]
    stays = [
        stay(value, territory=code)
        for code, value in {"mid": 9, "a": 1, "b": 2}.items()
    ]
    columns = "territory_code leaf_tourists reporting_leaves difference"
    actual = rows_of("territory_rollup_check", columns, stays, territories=territories)
    assert actual == [("mid", 1, 1, 8), ("top", 3, 2, None)]


def test_row_loss_funnel_assigns_first_matching_outcome(rows_of):
    stays = [stay("", kind=None), stay(" ", kind=None), stay(1, kind="_T", country="")]
    stays += [stay(2, "2019", "_T"), stay(4, "2019-Q5"), stay(8, territory=None)]
    assert rows_of("row_loss_funnel", "value_sum fate", stays) == [
        (None, "empty_value"),
        (None, "unreadable_value"),
        (1, "null_code"),
        (2, "total_row"),
        (4, "not_quarterly"),
        (8, "counted"),
    ]


def test_duplicate_report_compares_raw_codes_and_parsed_values(rows_of):
    stays = [stay(value, country=None) for value in ("12", "12.7", None)]
    stays += [stay(1), stay(1, "2019-Q1 ")]
    actual = rows_of(
        "duplicate_cell_report", "country_code row_count distinct_values", stays
    )
    assert actual == [(None, 3, 1)]


def test_column_profile_counts_blanks_as_values_and_measures_length_in_code_points(
    rows_of,
):
    stays = [stay(value) for value in (None, "", " ", " ", "é😀")]
    columns = "column_name row_count null_count blank_count distinct_count max_length"
    assert ("obs_value", 5, 1, 3, 3, 2) in rows_of("raw_column_profile", columns, stays)


def test_anomaly_detection_ignores_common_shocks_and_low_volume_series(rows_of):
    values_2020 = {"A": 200, "B": 400, "C": 400, "D": 800, "E": 25_600, "small": 99}
    stays = [stay(1000, country=code) for code in values_2020]
    stays += [
        stay(value, "2020-Q1", country=code) for code, value in values_2020.items()
    ]
    stays += [
        stay(value, "2021-Q1", country=code)
        for code, value in (values_2020 | {"A": 9000}).items()
    ]
    actual = rows_of("anomalous_quarters", "country_code period_date score", stays)
    assert actual == [
        (
            "E",
            quarter_start_date(2020, 1),
            round(math.log(64) / math.log(2) / 1.4826, 4),
        )
    ]


def test_pandemic_loss_requires_twelve_quarters_and_treats_missing_actuals_as_zero(
    rows_of,
):
    periods = [*quarters(2018, 2019), *quarters(2022, 2022)]
    stays = [stay(100, period) for period in [*periods, "2020-Q1"]]
    stays += [stay(100, period, country="BB") for period in periods[1:]]
    columns = "year series_count expected_tourists actual_tourists retained_pct"
    actual = rows_of("pandemic_loss_estimate", columns, stays)
    assert actual == [(2020, 1, 400, 100, 25), (2021, 1, 400, 0, 0)]


def test_mart_as_of_excludes_records_arriving_exactly_at_cutoff(rows_of):
    records = [
        make_release_record(1, APRIL, stay(10)),
        make_release_record(2, JULY, stay(15), delay_hours=18),
    ]
    records += [
        make_release_record(3, JULY, stay(7, "2019-Q2"), 17.9),
        make_release_record(4, JULY, stay("", "2019-Q2"), 19),
    ]
    actual = rows_of(
        "mart_as_of", "tourists_then tourists_now revision", records=records
    )
    assert actual == [(7, None, None), (10, 15, 5)]


def test_release_change_summary_and_revision_bias(rows_of):
    changes = [(10, 13), (10, 9), (20, "20.9"), (10, None), (None, ".."), ("", 5)]
    records = [
        make_release_record(
            2 * cell_idx + release_idx, published_at, stay(value, country=str(cell_idx))
        )
        for cell_idx, values in enumerate(changes)
        for release_idx, (published_at, value) in enumerate(zip((APRIL, JULY), values))
    ] * 2
    columns = (
        "added revised confirmed withdrawn still_blank net_revision absolute_revision"
    )
    actual = rows_of("release_change_summary", columns, records=records)
    assert actual == [(1, 2, 1, 1, 1, 2, 4), (4, 0, 0, 0, 2, 0, 0)]
    columns = "cells revised_up revised_down net_revision_pct absolute_revision_pct"
    assert rows_of("revision_bias", columns, records=records) == [(3, 1, 1, 5, 10)]
