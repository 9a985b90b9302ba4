"""Applying release records to stored outputs. All records are made up for the tests."""

from pathlib import Path

import pytest

from tests.made_up import VILLA, make_release_record, stay
from tests.support import (
    get_data_file_mtimes,
    get_table_path,
    session_settings,
    collect_sorted_tuples,
)
from tourcube.datasets import ACCOMMODATIONS
from tourcube.plans.load import load_from_source
from tourcube.plans.marts import BY_ACCOMMODATION
from tourcube.plans.transform import write_partitioned_parquet
from tourcube.plans.workspace import Workspace
from tourcube.revisions.current import CurrentSnapshotTable
from tourcube.revisions.history import revision_history
from tourcube.revisions.records import read_releases
from tourcube.revisions.reprocessing import (
    backfill_year,
    incremental_mart_refresh,
    refresh_revised_quarters,
    rewrite_year,
)

APRIL = "2024-04-01 06:00"
JULY = "2024-07-01 06:00"
OCTOBER = "2024-10-01 06:00"


def test_stale_record_does_not_overwrite_or_restore_cell(spark, input_dir, root):
    older_records = [
        make_release_record(1, APRIL, stay(10)),
        make_release_record(2, APRIL, stay(20, kind=VILLA)),
    ]
    older_records += [make_release_record(3, APRIL, stay(30, country=""))] * 2
    newer_records = [
        make_release_record(4, JULY, stay(11)),
        make_release_record(5, JULY, stay("..", kind=VILLA)),
    ]
    snapshot = CurrentSnapshotTable(spark, root)
    for batch in (older_records, newer_records, older_records):
        snapshot.merge(read_releases(spark, input_dir(accommodation_releases=batch)))
    assert collect_sorted_tuples(snapshot.read(), "tourists", "record_id") == [(11, 4)]
    assert collect_sorted_tuples(
        snapshot.quarantine.read(), "record_id", "obs_value"
    ) == [(3, "30")]


def test_history_merges_only_consecutive_equal_values(spark, input_dir):
    values = [
        ("2024-01-01", 9),
        ("2024-01-01", 5),
        (APRIL, "5.5"),
        (JULY, None),
        (OCTOBER, 5),
    ]
    records = [
        make_release_record(record_id, day, stay(value))
        for record_id, (day, value) in enumerate(values)
    ]
    history_df = revision_history(spark, input_dir(accommodation_releases=records))
    validity_df = history_df.selectExpr(
        "version_no", "tourists", "month(valid_from)", "month(valid_to)"
    )
    assert collect_sorted_tuples(validity_df) == [
        (1, 5, 1, 7),
        (2, None, 7, 10),
        (3, 5, 10, None),
    ]


def test_mart_refresh_rebuilds_only_revised_quarters(spark, input_dir, root):
    rows = [
        stay(1, "2024-Q1"),
        stay(2, "2024-Q2"),
        stay(2, "2024-Q2"),
        stay(3, "2024-Q3"),
    ]
    revisions = [stay(20, "2024-Q2"), stay(None, "2024-Q3"), stay(40, "2024-Q4")]
    data_dir = input_dir(
        tourist_accommodations=[*rows, stay(7, "2024-Q2", VILLA)],
        accommodation_releases=[
            make_release_record(i, JULY, cell) for i, cell in enumerate(revisions)
        ],
    )
    workspace = Workspace(spark, root)
    loaded_df = load_from_source(workspace, ACCOMMODATIONS, data_dir)
    BY_ACCOMMODATION.build(workspace, BY_ACCOMMODATION.read_facts(spark, data_dir))
    mart_table = BY_ACCOMMODATION.table(workspace)
    mart_dir = Path(get_table_path(mart_table))
    mtimes_before = get_data_file_mtimes(mart_dir / "period_date=2024-01-01")
    for expected_count in (3, 0):
        rebuilt_quarters = refresh_revised_quarters(
            mart_table, loaded_df, read_releases(spark, data_dir)
        )
        assert len(rebuilt_quarters) == expected_count
        actual = collect_sorted_tuples(mart_table.read(), "quarter", "total_tourists")
        assert actual == [(1, 1), (2, 7), (2, 20), (4, 40)]
    assert (
        mtimes_before
        and get_data_file_mtimes(mart_dir / "period_date=2024-01-01") == mtimes_before
    )
    assert not (mart_dir / "period_date=2024-07-01").exists()


def test_backfill_rewrites_only_target_year_and_is_idempotent(spark, input_dir, root):
    revisions = [
        stay(99, "2023-Q1"),
        stay(20, "2024-Q1"),
        stay("", "2024"),
        stay("..", "2024-Q2"),
    ]
    data_dir = input_dir(
        tourist_accommodations=[
            stay(1, "2023-Q1"),
            stay(3, "2024"),
            *[stay(2, "2024-Q1")] * 2,
        ],
        accommodation_releases=[
            make_release_record(i, JULY, cell) for i, cell in enumerate(revisions)
        ],
    )
    stored_df = write_partitioned_parquet(spark, data_dir, root)
    cleaned_dir = Workspace(spark, root).cleaned(ACCOMMODATIONS)
    mtimes_before = get_data_file_mtimes(f"{cleaned_dir}/year=2023")
    for _ in range(2):
        stored_df = rewrite_year(
            stored_df, cleaned_dir, read_releases(spark, data_dir), 2024
        )
        actual = collect_sorted_tuples(stored_df, "time_period_code", "obs_value")
        assert actual == [("2023-Q1", 1), ("2024-Q1", 20), ("2024-Q2", None)]
    assert (
        mtimes_before
        and get_data_file_mtimes(f"{cleaned_dir}/year=2023") == mtimes_before
    )


def test_backfill_write_failure_preserves_year_partition(spark, input_dir, root):
    data_dir = input_dir(
        tourist_accommodations=[stay(1, "2024-Q1")],
        accommodation_releases=[make_release_record(1, JULY, stay(2, "2024-Q1"))],
    )
    stored_df = write_partitioned_parquet(spark, data_dir, root)
    cleaned_dir = Workspace(spark, root).cleaned(ACCOMMODATIONS)
    # Spark does not bundle the LZO codec, so every task fails when it opens its output file.
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "lzo"}):
        with pytest.raises(Exception, match="Lzo"):
            rewrite_year(stored_df, cleaned_dir, read_releases(spark, data_dir), 2024)
    assert collect_sorted_tuples(spark.read.parquet(cleaned_dir), "obs_value") == [(1,)]


def test_backfill_empties_year_when_all_cells_are_withdrawn(spark, input_dir):
    data_dir = input_dir(
        tourist_accommodations=[stay(1, "2023-Q1"), stay(2, "2024-Q1")],
        accommodation_releases=[make_release_record(1, JULY, stay(None, "2024-Q1"))],
    )
    assert collect_sorted_tuples(backfill_year(spark, data_dir)) == [(2023, 1, 1)]


def test_successive_backfills_on_same_root_keep_both_revisions(spark, input_dir, root):
    periods = ["2023-Q1", "2024-Q1", "2025-Q1"]
    data_dir = input_dir(
        tourist_accommodations=[stay(1, period) for period in periods],
        accommodation_releases=[
            make_release_record(i, JULY, stay(100, p)) for i, p in enumerate(periods)
        ],
    )
    backfill_year(spark, data_dir, root, 2024)
    actual = collect_sorted_tuples(backfill_year(spark, data_dir, root, 2025))
    assert actual == [(2023, 1, 1), (2024, 1, 100), (2025, 1, 100)]


def test_incremental_refresh_rewrites_only_affected_partition(spark, input_dir, root):
    rows = [stay(1, "2024-Q1"), stay(2, "2024-Q2"), stay(3, "2024-Q3")]

    def refresh_and_collect(*records: dict) -> list[tuple]:
        data_dir = input_dir(
            tourist_accommodations=rows, accommodation_releases=records
        )
        return collect_sorted_tuples(
            incremental_mart_refresh(spark, data_dir, root), "quarter", "total_tourists"
        )

    refresh_and_collect(
        make_release_record(2, JULY, stay(20, "2024-Q2")),
        make_release_record(3, JULY, stay(30, "2024-Q3")),
    )
    mart_dir = get_table_path(BY_ACCOMMODATION.table(Workspace(spark, root)))
    mtimes_before = get_data_file_mtimes(mart_dir)
    stale_record = make_release_record(1, APRIL, stay(99, "2024-Q2"))
    actual = refresh_and_collect(
        stale_record, make_release_record(4, OCTOBER, stay(7, "2024-Q3", VILLA))
    )
    assert actual == [(1, 1), (2, 20), (3, 7), (3, 30)]
    changed_partitions = {
        Path(name).parent.name
        for name, _ in mtimes_before.items() ^ get_data_file_mtimes(mart_dir).items()
    }
    assert changed_partitions == {"period_date=2024-07-01"}
