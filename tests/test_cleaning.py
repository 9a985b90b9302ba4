"""Cleaning, staging and the marts on a handful of rows, all made up for the tests."""

import datetime

import pytest

from tests.made_up import HOTEL, VILLA, person, stay
from tests.support import collect_sorted_tuples
from tourcube.datasets import ACCOMMODATIONS, AGE_SEX
from tourcube.operators.cleaning import clean
from tourcube.plans.marts import BY_ACCOMMODATION
from tourcube.plans.staging import STAGED_ACCOMMODATIONS, STAGED_AGE_SEX
from tourcube.reports import dashboard
from tourcube.sources.tables import read_cleaned


def test_passes_through_unknown_columns_and_casts_known_columns(spark):
    header = ["X#es", "X#en", " Odd.Name `1` ", "NOTAS_OBSERVACION"]
    header += ["TIME_PERIOD_CODE", "OBS_VALUE"]
    rows = [
        ("uno", "", " kept ", "note", "2019-Q2", "7.9"),
        ("dos", "two", "", "", "2019", ""),
    ]
    assert [
        row.asDict() for row in clean(spark.createDataFrame(rows, header)).collect()
    ] == [
        {
            "x": None,
            "odd.name_`1`": " kept ",
            "time_period_code": "2019-Q2",
            "obs_value": 7,
            "year": 2019,
            "quarter": 2,
            "period_date": datetime.date(2019, 4, 1),
        }
    ]


def test_derived_columns_replace_source_columns_of_the_same_name(spark):
    header = ["YEAR", "PERIOD_DATE", "TIME_PERIOD_CODE", "OBS_VALUE"]
    cleaned_df = clean(
        spark.createDataFrame([("soon", "later", "2019-Q1", "1")], header)
    )
    assert collect_sorted_tuples(cleaned_df) == [
        ("2019-Q1", 1, 2019, 1, datetime.date(2019, 1, 1))
    ]


def test_rejects_column_name_collisions(spark):
    source_df = spark.createDataFrame(
        [("a", "b", "1")], ["TERRITORIO", "TERRITORIO#en", "OBS_VALUE"]
    )
    with pytest.raises(ValueError, match="TERRITORIO#en"):
        clean(source_df)


def test_label_precedence_is_published_then_fallback_then_code(spark, input_dir):
    rows = [stay(1, tipo_alojamiento_en="Palace"), stay(2)]
    rows += [stay(3, kind="_T"), stay(4, kind="TENT")]
    cleaned_df = read_cleaned(
        spark, input_dir(tourist_accommodations=rows), ACCOMMODATIONS
    )
    staged_df = STAGED_ACCOMMODATIONS.stage(cleaned_df)
    assert collect_sorted_tuples(
        staged_df, "tourists", "accommodation_type", "accommodation_category"
    ) == [
        (1, "Palace", "Hotel"),
        (2, "5-star hotel", "Hotel"),
        (3, "Total", None),
        (4, "TENT", None),
    ]


def test_staged_age_sex_keeps_country_totals_and_has_null_year_for_annual_rows(
    spark, input_dir
):
    rows = [person(1, country="_T"), person(2, "2019"), person(3, sex="_t")]
    rows += [
        person(4, sex="_T"),
        person(5, age="_T"),
        person(6, age=None),
        person(".."),
    ]
    staged_df = STAGED_AGE_SEX.stage(
        read_cleaned(spark, input_dir(tourist_age_sex=rows), AGE_SEX)
    )
    assert collect_sorted_tuples(staged_df, "tourists", "year") == [
        (1, 2019),
        (2, None),
        (3, 2019),
    ]


def test_mart_sums_duplicates_excludes_totals_and_groups_by_label(spark, input_dir):
    rows = [stay(1), stay(1), stay("2.9"), stay(10, territorio_en="Renamed")]
    rows += [
        stay(99, kind="_T"),
        stay(99, country="_T"),
        stay(99, country=""),
        stay(99, "2019"),
    ]
    mart_df = BY_ACCOMMODATION.read_summed(
        spark, input_dir(tourist_accommodations=rows)
    )
    assert collect_sorted_tuples(mart_df, "territory_name", "total_tourists") == [
        ("Land T1", 4),
        ("Renamed", 10),
    ]


def test_chart_filters_apply_before_computing_shares(spark, input_dir):
    rows = [
        stay(30),
        stay(10, kind=VILLA),
        stay(500, "2020-Q1"),
        stay(500, country="BB"),
    ]
    data_dir = input_dir(tourist_accommodations=[*rows, stay(500, territory="T2")])
    filters = {"year": 2019, "country_name": "State AA", "territory_code": "T1"}
    shares_df = dashboard.share_by_category(spark, data_dir, **filters)
    assert collect_sorted_tuples(shares_df) == [
        ("Apartment / villa", 10, 25.0),
        ("Hotel", 30, 75.0),
    ]


def test_unset_sex_filter_counts_all_tourists_in_territory(spark, input_dir):
    data_dir = input_dir(
        tourist_age_sex=[person(1), person(2, sex="M"), person(4, territory="T2")]
    )
    for sex, expected_tourists in [("Male", 2), (None, 3)]:
        chart_df = dashboard.age_group_years_for_sex(
            spark, data_dir, sex, territory_code="T1"
        )
        assert collect_sorted_tuples(chart_df) == [
            (2019, "From 16 to 44 years", expected_tourists)
        ]


def test_shares_are_null_when_total_is_zero(spark, input_dir):
    data_dir = input_dir(
        tourist_accommodations=[stay(5, kind=HOTEL), stay(-5, kind=VILLA)]
    )
    assert collect_sorted_tuples(
        dashboard.share_by_category(spark, data_dir), "share_pct"
    ) == [(None,), (None,)]
