"""The steps of the refresh, alone and together. All rows and failures are made up for the tests."""

import logging
from pathlib import Path

import pytest

from tests.made_up import income, person, stay, write_tables
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    run_sql,
    collect_sorted_tuples,
)
from tourcube.datasets import ACCOMMODATIONS, AGE_SEX, REVENUE
from tourcube.plans import refresh
from tourcube.plans.ingest import ingest, get_landing_status, read_landed
from tourcube.plans.lake import lake_inventory, publish
from tourcube.plans.load import load, load_from_source, load_report
from tourcube.plans.models import build_models, model_report
from tourcube.plans.refresh import STEPS, Refresh
from tourcube.plans.staging import STAGED_REVENUE
from tourcube.plans.transform import ingest_and_transform, transform
from tourcube.plans.workspace import Workspace
from tourcube.statements import load_statement

REVENUE_HEADER = (
    "TERRITORIO_CODE,TERRITORIO#en,PAIS_RESIDENCIA_CODE,PAIS_RESIDENCIA#en,"
    "NIVEL_INGRESOS_CODE,NIVEL_INGRESOS#en,MEDIDAS_CODE,TIME_PERIOD_CODE,OBS_VALUE"
)


@pytest.fixture
def space(spark, root) -> Workspace:
    return Workspace(spark, root)


@pytest.fixture
def small_dir(input_dir) -> str:
    return input_dir(
        tourist_accommodations=[stay(1), stay(2, "2020-Q1"), stay(None)],
        tourist_age_sex=[person(3)],
        tourist_revenue=[income(4)],
    )


def test_ingest_prefers_valid_source_over_backup(space, small_dir):
    write_tables(Path(small_dir, "backup"), tourist_revenue=[income(99)])
    assert ingest(space, REVENUE, small_dir) == small_dir
    assert collect_sorted_tuples(read_landed(space, REVENUE), "OBS_VALUE") == [("4",)]
    assert collect_sorted_tuples(get_landing_status(space)) == [
        (ACCOMMODATIONS.name, "missing", None),
        (AGE_SEX.name, "missing", None),
        (REVENUE.name, "landed", 1),
    ]


@pytest.mark.parametrize("content", [None, b"<html>Service unavailable</html>"])
def test_missing_or_corrupt_source_falls_back_to_backup(space, tmp_path, content):
    backup_dir = write_tables(
        tmp_path / "source" / "backup", tourist_revenue=[income(99)]
    )
    if content:
        (tmp_path / "source" / "tourist_revenue.parquet").write_bytes(content)
    assert ingest(space, REVENUE, str(tmp_path / "source")) == backup_dir
    assert collect_sorted_tuples(read_landed(space, REVENUE), "OBS_VALUE") == [("99",)]


@pytest.mark.parametrize(
    "content", [b"<html>\n<p>Not found</p>", b"OBS_VALUE,obs_value\n1,2", b""]
)
def test_invalid_csv_header_preserves_landed_data_or_falls_back_to_backup(
    space, small_dir, content
):
    ingest(space, REVENUE, small_dir)
    source_dir = Path(space.root, "source")
    source_dir.mkdir()
    (source_dir / "tourist_revenue.csv").write_bytes(content)
    with pytest.raises(FileNotFoundError, match="backup"):
        ingest(space, REVENUE, str(source_dir))
    assert collect_sorted_tuples(read_landed(space, REVENUE), "OBS_VALUE") == [("4",)]
    backup_dir = write_tables(source_dir / "backup", tourist_revenue=[income(99)])
    assert ingest(space, REVENUE, str(source_dir)) == backup_dir
    assert collect_sorted_tuples(read_landed(space, REVENUE), "OBS_VALUE") == [("99",)]


def test_csv_is_published_unchanged_and_malformed_lines_are_quarantined(
    space, tmp_path
):
    row_prefix = 'T1,"A, ""B""",AA,,TRAMO_1,Low,TURISTAS,2019-Q1'
    malformed_lines = [
        f"{row_prefix},12,5",
        'T1,"Two',
        'lines",AA,,TRAMO_1,Low,TURISTAS,2019-Q1,1',
        "T1,cut",
    ]
    content = "\r\n".join(
        [f"\ufeff{REVENUE_HEADER}", f"{row_prefix},7", "", *malformed_lines]
    ).encode()
    (tmp_path / "tourist_revenue.csv").write_bytes(content)
    cleaned_df = ingest_and_transform(space, REVENUE, str(tmp_path))
    assert collect_sorted_tuples(
        cleaned_df, "territorio", "pais_residencia", "obs_value"
    ) == [('A, "B"', None, 7)]
    quarantined_df = space.spark.read.parquet(space.quarantine(REVENUE))
    assert collect_sorted_tuples(quarantined_df) == [
        ("tourist_revenue.csv", line) for line in sorted(malformed_lines)
    ]

    publish(space, REVENUE)
    assert (
        Path(space.raw_zone(REVENUE), "delivered", "tourist_revenue.csv").read_bytes()
        == content
    )
    (file_name,) = get_data_file_mtimes(space.cleaned(REVENUE))
    published_path = Path(space.processed_zone(REVENUE), file_name)
    assert (
        published_path.read_bytes()
        == Path(space.cleaned(REVENUE), file_name).read_bytes()
    )


def test_csv_directory_requires_matching_headers(space, tmp_path):
    csv_dir = tmp_path / "tourist_revenue.csv"
    csv_dir.mkdir()
    for value in "12":
        (csv_dir / f"part {value}%.csv").write_text(
            f"{REVENUE_HEADER}\n,,,,,,,,{value}"
        )
    ingest(space, REVENUE, str(tmp_path))
    assert collect_sorted_tuples(read_landed(space, REVENUE), "OBS_VALUE") == [
        ("1",),
        ("2",),
    ]
    (csv_dir / "3.csv").write_text(",".join(sorted(REVENUE_HEADER.split(","))))
    with pytest.raises(FileNotFoundError) as exc_info:
        ingest(space, REVENUE, str(tmp_path))
    assert "differs" in str(exc_info.value.__cause__)


def test_each_step_reports_its_missing_input(space, small_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="tourist_revenue.*backup"):
        ingest(space, REVENUE, str(tmp_path))
    for step in (transform, publish):
        with pytest.raises(FileNotFoundError, match="tourist_revenue.*step 'ingest'"):
            step(space, REVENUE)
    ingest(space, REVENUE, small_dir)
    with pytest.raises(FileNotFoundError, match="step 'transform'"):
        publish(space, REVENUE)
    with pytest.raises(FileNotFoundError, match="processed/tourist_revenue"):
        load(space, REVENUE)
    with pytest.raises(FileNotFoundError, match="tourism_raw.tourist_accommodations"):
        build_models(space)
    assert [path.name for path in Path(space.root).iterdir()] == ["landed"]


def test_republishing_fully_overwrites_previous_output(
    spark, root, small_dir, input_dir
):
    space = Workspace(spark, root, raw_lake=f"{root}/one", processed_lake=f"{root}/two")
    for data_dir in (small_dir, input_dir(tourist_accommodations=[stay(5), stay("")])):
        ingest_and_transform(space, ACCOMMODATIONS, data_dir)
        publish(space, ACCOMMODATIONS)
    inventory_df = lake_inventory(space, [ACCOMMODATIONS])
    assert collect_sorted_tuples(inventory_df.drop("dataset")) == [
        ("processed", 2019, 1),
        ("raw", None, 2),
    ]
    assert len(get_data_file_mtimes(f"{root}/one/raw/tourist_accommodations")) == 1
    assert (
        len(
            get_data_file_mtimes(
                f"{root}/two/processed/tourist_accommodations/year=2019"
            )
        )
        == 1
    )
    assert not Path(root, "two/processed/tourist_accommodations/year=2020").exists()


def test_view_uses_configured_namespace_and_reflects_reloads(spark, root, input_dir):
    space = Workspace(spark, root, {"raw": " own_raw ", "staging": "own_staging"})
    assert space.namespace("mart").name == "tourism_staging"
    load_from_source(space, REVENUE, input_dir(tourist_revenue=[income(1)]))
    assert collect_sorted_tuples(STAGED_REVENUE.create_view(space), "tourists") == [
        (1,)
    ]
    load_from_source(space, REVENUE, input_dir(tourist_revenue=[income(2, "2025-Q1")]))
    assert collect_sorted_tuples(
        spark.table("own_staging.stg_tourist_revenue"), "tourists"
    ) == [(2,)]
    assert spark.table("own_raw.tourist_revenue").count() == 1


def test_unknown_step_error_lists_valid_steps(space):
    with pytest.raises(ValueError, match="ingest, transform, upload, load, models"):
        Refresh(space).run_step("download")


def test_load_without_parquet_files_leaves_table_unchanged(space, small_dir, tmp_path):
    load_from_source(space, REVENUE, small_dir)
    (tmp_path / "delivery").mkdir()
    (tmp_path / "delivery" / "notes.txt").write_text("not Parquet")
    with pytest.raises(FileNotFoundError, match="No Parquet files"):
        load(space, REVENUE, str(tmp_path / "delivery"))
    assert collect_sorted_tuples(space.raw_table(REVENUE).read(), "obs_value") == [(4,)]


def test_refresh_resumes_from_failed_step(spark, space, odd_dir, monkeypatch, caplog):
    def load_accommodations_or_fail(space, dataset):
        if dataset != ACCOMMODATIONS:
            raise ConnectionError("made up for the test")
        load(space, dataset)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(refresh, "load", load_accommodations_or_fail)
        Refresh(space, odd_dir).run()
    errors = [
        record.getMessage()
        for record in caplog.records
        if record.levelno == logging.ERROR
    ]
    assert errors == ["Step load failed: made up for the test"]
    assert not Path(space.root, "warehouse", "tourism_mart").exists()

    def get_upstream_mtimes() -> list[dict]:
        return [
            get_data_file_mtimes(f"{space.root}/{layer}")
            for layer in ("landed", "cleaned", "lake")
        ]

    mtimes_before = get_upstream_mtimes()
    resumed_pipeline = Refresh(Workspace(spark, space.root), odd_dir)
    resumed_pipeline.run(resume=True)
    assert get_upstream_mtimes() == mtimes_before
    assert resumed_pipeline.finished_steps() == dict(zip(STEPS, [1, 1, 1, 2, 2]))
    assert resumed_pipeline.output_report().count() == 17
    for build_report, statement_name in [
        (lake_inventory, "lake_inventory"),
        (load_report, "loaded_months"),
        (model_report, "build_warehouse_models"),
    ]:
        assert_same_rows(
            build_report(space), run_sql(load_statement(statement_name), odd_dir)
        )


def test_resume_applies_only_to_interrupted_refresh(space, monkeypatch):
    started_steps, failing_steps = [], {"upload"}

    def fake_run_step(_, name):
        started_steps.append(name)
        if name in failing_steps:
            raise ConnectionError("made up for the test")

    monkeypatch.setattr(Refresh, "run_step", fake_run_step)
    for resume in (True, False):
        with pytest.raises(ConnectionError):
            Refresh(space).run(resume)
    failing_steps.clear()
    for _ in range(2):
        Refresh(space).run(resume=True)
    assert started_steps == [*STEPS[:3], *STEPS[:3], *STEPS[2:], *STEPS]
