"""Tests for the star schema and the reports served from the warehouse."""

import pytest

from tests.made_up import income, person, stay, make_territory
from tests.support import collect_sorted_tuples
from tourcube.reports.serving import serve_reports_from_warehouse


def test_reports_depend_only_on_mart_layer(spark, input_dir, tmp_path):
    data_dir = input_dir(
        tourist_accommodations=[
            stay(5, "2024-Q1"),
            stay(6),
            stay(7, "2024-Q1", country="BB"),
        ],
        tourist_age_sex=[person(3), person(4, sex="M")],
        tourist_revenue=[income(2), income(90, measure="GASTO")],
        territories=[make_territory("T1")],
    )
    root = tmp_path / "root"
    serve_reports_from_warehouse(spark, data_dir, str(root))
    # Corrupt the data files in all other layers so that reading them would fail.
    for path in root.rglob("part-*"):
        if "tourism_mart" not in path.parts:
            path.write_bytes(b"broken")
    summary_df = serve_reports_from_warehouse(
        spark, "nowhere", str(root), refresh=False, country_name="State AA", sex="Male"
    )
    assert collect_sorted_tuples(summary_df) == [
        ("accommodation_chart", 2024, "Hotel", 1, 5),
        ("age_chart", 2019, "From 16 to 44 years", 1, 4),
        ("market_area_totals", 2019, None, 1, 6),
        ("market_area_totals", 2024, None, 1, 12),
        ("market_profile", 2019, "AA", 1, 6),
        ("market_profile", 2024, "AA", 1, 5),
        ("market_profile", 2024, "BB", 1, 7),
        ("spend_per_tourist", 2019, "TRAMO_1", 1, 2),
    ]
