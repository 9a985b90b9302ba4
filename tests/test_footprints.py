"""Tests for job resource usage: shuffle volume, storage, and rows and memory per task."""

import itertools
import time
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest

from tests.made_up import stay, write_tables
from tests.support import assert_same_rows, session_settings, stage_figures
from tourcube import storage, task_sizes
from tourcube.datasets import ACCOMMODATIONS
from tourcube.jobs import all_jobs
from tourcube.plans.load import load
from tourcube.plans.transform import write_by_year
from tourcube.plans.workspace import Workspace
from tourcube.revisions import reprocessing
from tourcube.scratch import get_shared_folder
from tourcube.sources.tables import read_cleaned, read_table

JOBS = all_jobs()
PERIODS = [f"{year}-Q{quarter}" for year in (2023, 2024) for quarter in (1, 2, 3, 4)]
CELLS = list(itertools.product(range(50), ["_T", *"ABCDEFG"], ["_T", *"WXYZ"], PERIODS))


@pytest.fixture(scope="module")
def cube_dir(tmp_path_factory) -> str:
    """Write a synthetic accommodation cube in which every 97th cell is blank."""
    rows = [
        stay(i % 97 or None, territory=f"T{t}", country=c, kind=k, period=p)
        for i, (t, c, k, p) in enumerate(CELLS)
    ]
    return write_tables(tmp_path_factory.mktemp("cube"), tourist_accommodations=rows)


@pytest.fixture
def stages_of(spark, cube_dir) -> Callable[..., list[Counter]]:
    """Provide a function that runs a job (on the cube by default) and returns its stage metrics."""

    def run_job(name: str, data_dir: str = cube_dir) -> list[Counter]:
        with stage_figures(spark) as stages:
            JOBS[name](spark, data_dir).write.format("noop").mode("overwrite").save()
        return stages

    return run_job


@pytest.fixture
def tiny_tasks(spark, monkeypatch) -> Iterator[None]:
    """Set task size limits below the cube's size, in a session with one shuffle partition."""
    _, shuffle_size_key = task_sizes.MAX_TASK_BYTES
    monkeypatch.setitem(task_sizes.MAX_TASK_BYTES, shuffle_size_key, 1000)
    monkeypatch.setattr(task_sizes, "FILE_BYTES_PER_PARTITION", 1000)
    min_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "1", min_size_key: "1"}
    ):
        yield


@pytest.fixture
def fixed_plans(spark, monkeypatch) -> Iterator[None]:
    """Cap rows per task below the cube's row count, with one shuffle partition and AQE disabled."""
    monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", 1000, raising=False)
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def total(stages: list[Counter], metric: str) -> int:
    return sum(stage[metric] for stage in stages)


def max_stage_metric(stages: list[Counter], metric: str) -> int:
    return max(stage[metric] for stage in stages)


def test_bounded_tasks_keeps_lower_limits_and_restores_session_config(spark):
    file_size_key, shuffle_size_key = task_sizes.MAX_TASK_BYTES
    with session_settings(spark, {file_size_key: "1g", shuffle_size_key: "64k"}):
        with task_sizes.bounded_tasks(spark.range(1)):
            with task_sizes.bounded_tasks(spark.range(1)):
                assert int(spark.conf.get(shuffle_size_key)) == 64 << 10
            assert (
                int(spark.conf.get(file_size_key))
                == task_sizes.MAX_TASK_BYTES[file_size_key]
            )
        assert (spark.conf.get(file_size_key), spark.conf.get(shuffle_size_key)) == (
            "1g",
            "64k",
        )


def test_balancing_shuffles_cells_at_most_twice_across_all_passes(stages_of):
    assert total(stages_of("balance_cells_to_totals"), "shuffled_rows") <= 2 * len(
        CELLS
    )


def test_reload_shuffles_once_per_table(spark, cube_dir, root):
    cleaned_df = read_cleaned(spark, cube_dir, ACCOMMODATIONS)
    with stage_figures(spark) as stages:
        reprocessing.reload_accommodations(Workspace.at(spark, root), cleaned_df)
    assert sum(stage["shuffled_rows"] > 0 for stage in stages) == 2


def test_revising_one_period_does_not_shuffle_other_periods(spark, cube_dir):
    raw_df = read_table(spark, cube_dir, ACCOMMODATIONS.name)
    revisions_df = raw_df.filter(
        "time_period_code = '2024-Q4' AND territorio_code = 'T1'"
    )
    revisions_df = revisions_df.selectExpr(
        "*", "1L AS record_id", "localtimestamp() AS published_at"
    )
    cleaned_df = read_cleaned(spark, cube_dir, ACCOMMODATIONS)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with stage_figures(spark) as stages:
            assert_same_rows(
                reprocessing.apply_revisions(cleaned_df, revisions_df), cleaned_df
            )
    assert total(stages, "shuffled_rows") < len(CELLS) / 4


def test_load_cleans_up_shuffle_files(spark, cube_dir, root):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    cleaned_df = read_cleaned(spark, cube_dir, ACCOMMODATIONS)
    Workspace.at(spark, root).raw_table(ACCOMMODATIONS).replace(cleaned_df)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before


def test_load_shuffles_fewer_bytes_than_plain_range_repartition(spark, large_dir, root):
    cleaned_df = read_cleaned(spark, large_dir, ACCOMMODATIONS)
    table = Workspace.at(spark, root).raw_table(ACCOMMODATIONS)
    with stage_figures(spark) as baseline_stages:
        repartitioned_df = cleaned_df.repartitionByRange(
            "period_date", *table.cluster_by
        )
        repartitioned_df.write.format("noop").mode("overwrite").save()
    with stage_figures(spark) as load_stages:
        table.replace(cleaned_df)
    assert total(load_stages, "shuffled_bytes") < 0.85 * total(
        baseline_stages, "shuffled_bytes"
    )


def test_transform_writes_year_partitions_without_sorting(stages_of, odd_dir):
    assert max_stage_metric(stages_of("clean_revenue", odd_dir), "task_memory") == 0


def test_partitioned_write_and_scan_do_not_buffer_rows(stages_of, odd_dir):
    assert (
        max_stage_metric(stages_of("scan_parquet_partitioned", odd_dir), "task_memory")
        == 0
    )


def test_mart_build_splits_large_input_across_tasks(stages_of, tiny_tasks):
    assert (
        max_stage_metric(stages_of("mart_tourists_by_accommodation"), "task_rows")
        < len(CELLS) / 3
    )


def test_mart_aggregation_limits_rows_per_task_regardless_of_session_config(
    stages_of, fixed_plans
):
    assert (
        0
        < max_stage_metric(stages_of("mart_tourists_by_accommodation"), "task_rows")
        < 1500
    )


def test_cell_suppression_splits_large_input_across_tasks(stages_of, tiny_tasks):
    assert (
        max_stage_metric(stages_of("secondary_cell_suppression"), "task_rows")
        < len(CELLS) / 3
    )


def test_audit_stores_under_20_bytes_per_cell(spark, cube_dir):
    shared_dir = Path(
        storage.qualify_path(spark, get_shared_folder(spark)).removeprefix("file:")
    )
    files_before = set(shared_dir.rglob("part-*"))
    audit_df = JOBS["withheld_cell_audit"](spark, cube_dir)
    stored_bytes = sum(
        path.stat().st_size for path in set(shared_dir.rglob("part-*")) - files_before
    )
    assert audit_df.count() == len(CELLS[::97]) and stored_bytes < 20 * len(CELLS)


def test_unified_observations_does_not_buffer_rows(stages_of, odd_dir):
    assert (
        max_stage_metric(stages_of("unified_observations", odd_dir), "task_memory") == 0
    )


def test_clean_age_sex_does_not_buffer_rows(stages_of, odd_dir):
    assert max_stage_metric(stages_of("clean_age_sex", odd_dir), "task_memory") == 0


def test_imputation_splits_large_input_across_tasks(stages_of, tiny_tasks):
    assert (
        max_stage_metric(stages_of("impute_withheld_values"), "task_rows")
        < len(CELLS) / 3
    )


def test_mart_integrity_checks_split_large_input_across_tasks(stages_of, tiny_tasks):
    assert (
        max_stage_metric(stages_of("mart_integrity_checks"), "task_rows")
        < len(CELLS) / 3
    )


def test_backfill_writes_missing_folder_without_buffering_rows(
    spark, cube_dir, monkeypatch
):
    monkeypatch.setattr(reprocessing, "rewrite_year", lambda stored, *_: stored)
    with stage_figures(spark) as stages:
        reprocessing.backfill_year(spark, cube_dir)
    assert max_stage_metric(stages, "task_memory") == 0


def test_clean_accommodations_does_not_buffer_rows(stages_of, odd_dir):
    assert (
        max_stage_metric(stages_of("clean_accommodations", odd_dir), "task_memory") == 0
    )


def test_load_splits_large_input_across_tasks(stages_of, tiny_tasks):
    assert (
        max_stage_metric(stages_of("load_month_partitioned"), "task_rows")
        < len(CELLS) / 3
    )


def test_load_sort_limits_rows_per_task_regardless_of_session_config(
    spark, cube_dir, root, fixed_plans
):
    workspace = Workspace.at(spark, root)
    folder = workspace.cleaned(ACCOMMODATIONS)
    cleaned_df = write_by_year(read_cleaned(spark, cube_dir, ACCOMMODATIONS), folder)
    with stage_figures(spark) as stages:
        load(workspace, ACCOMMODATIONS, folder)
    assert 0 < max_stage_metric(stages, "task_rows") < 1500
    assert_same_rows(
        workspace.raw_table(ACCOMMODATIONS).read(), cleaned_df.drop("year")
    )


def test_transform_all_datasets_does_not_buffer_rows(spark, odd_dir):
    with stage_figures(spark) as stages:
        JOBS["transform_all_datasets"](spark, odd_dir)
    assert max_stage_metric(stages, "task_memory") == 0


def test_write_partitioned_parquet_does_not_buffer_rows(stages_of, odd_dir):
    assert (
        max_stage_metric(stages_of("write_partitioned_parquet", odd_dir), "task_memory")
        == 0
    )
