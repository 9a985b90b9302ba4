"""Tests for the physical plan properties that the jobs need to scale to large tables."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    get_executed_plan,
    get_physical_plan,
    run_sql,
    session_settings,
)
from tourcube.concurrency import map_concurrently
from tourcube.jobs import all_jobs
from tourcube.plans.marts import BY_ACCOMMODATION
from tourcube.revisions.history import build_version_history
from tourcube.revisions.records import read_releases
from tourcube.statements import load_statement

JOBS = all_jobs()

# Maximum number of shuffles allowed for each single-mart report.
EXPECTED_SHUFFLES = {
    "accommodation_mix_pivot": 1,
    "rebuild_cube_totals": 1,
    "tourists_by_year_age_group": 1,
    "tourists_over_time": 1,
    "age_group_crossover": 2,
    "filter_territory": 2,
    "fit_series_trend": 2,
    "growth_contribution": 2,
    "market_concentration": 2,
    "pandemic_recovery": 2,
    "rolling_four_quarters": 2,
    "seasonality_index": 2,
    "series_gap_report": 2,
    "share_by_category": 2,
    "share_by_category_selectors": 3,
    "yoy_change_by_age_sex": 3,
}
EXPECTED_MODEL_SHUFFLES = {
    "forecast_quarterly_tourists": 2,
    "seasonally_adjust_series": 2,
}


def get_plan_node_types(df) -> list[str]:
    """Return the physical plan's node types in bottom-up order, starting at the scans."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"), (EXPECTED_SHUFFLES | EXPECTED_MODEL_SHUFFLES).items()
)
def test_report_scans_once_and_aggregates_before_shuffle(
    spark, sample_dir, name, shuffles
):
    node_types = get_plan_node_types(JOBS[name](spark, sample_dir))
    assert node_types.count("Scan") == 1
    assert node_types.count("Exchange") <= shuffles
    assert node_types[node_types.index("Exchange") - 1] == "HashAggregate"
    assert not re.search("Python|Arrow|Pandas|Join|Cartesian", " ".join(node_types))


def test_share_by_category_prunes_columns_and_parses_values_once(spark, sample_dir):
    plan = get_physical_plan(JOBS["share_by_category"](spark, sample_dir))
    assert re.findall(r"(\w+):string", re.search("ReadSchema: .*", plan)[0]) == [
        "pais_residencia_code",
        "tipo_alojamiento_code",
        "time_period_code",
        "obs_value",
    ]
    assert "Not(EqualTo(tipo_alojamiento_code,_T))" in plan
    assert plan.count("RLIKE(obs_value") == 1


def test_territory_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(
        JOBS["filter_territory"](spark, sample_dir, territory_code="T1")
    )
    assert "EqualTo(territorio_code,T1)" in plan


def test_dashboard_filters_are_pushed_down_to_source(spark, sample_dir):
    share_plan = get_physical_plan(
        JOBS["share_by_category"](spark, sample_dir, year=2024, country_name="X")
    )
    assert (
        "EqualTo(pais_residencia_en,X)" in share_plan
        and "StringContains(time_period_code,2024)" in share_plan
    )
    assert "EqualTo(sexo_en,Female)" in get_physical_plan(
        JOBS["age_group_years_for_sex"](spark, sample_dir)
    )


def test_cleaning_avoids_shuffle_and_mart_shuffles_once(spark, sample_dir):
    facts_df = BY_ACCOMMODATION.read_facts(spark, sample_dir)
    assert "Exchange" not in get_plan_node_types(facts_df)
    assert get_plan_node_types(BY_ACCOMMODATION.summed(facts_df)).count("Exchange") == 1


def test_version_history_applies_window_group_limit_before_shuffle(spark, sample_dir):
    node_types = get_plan_node_types(
        build_version_history(read_releases(spark, sample_dir))
    )
    assert node_types[node_types.index("Exchange") - 1] == "WindowGroupLimit"


def test_top_destinations_applies_partial_limit_and_scans_facts_once(spark, sample_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(JOBS["top_destinations_per_market"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)
    assert len(re.findall(r"FileScan parquet \[territorio_code", plan)) == 1


def test_reports_from_stored_marts_match_reference_sql(spark, odd_dir, root):
    for name in ("mart_tourists_by_accommodation", "mart_tourists_by_demographics"):
        JOBS[name](spark, odd_dir, root)
    marts_dir = f"{root}/warehouse/tourism_mart"

    def assert_matches_sql(name: str) -> None:
        assert_same_rows(
            JOBS[name](spark, marts_dir), run_sql(load_statement(name), odd_dir)
        )

    map_concurrently(
        spark, [*EXPECTED_SHUFFLES, "mart_integrity_checks"], assert_matches_sql
    )

    share_plan = get_physical_plan(
        JOBS["share_by_category"](spark, marts_dir, year=2024, country_name="X")
    )
    assert re.search(r"PartitionFilters: .*year\(period_date.* = 2024", share_plan)
    assert "EqualTo(country_name,X)" in share_plan
    assert "EqualTo(sex,Female)" in get_physical_plan(
        JOBS["age_group_years_for_sex"](spark, marts_dir)
    )
