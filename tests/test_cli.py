"""The command line. All rows are made up for the tests."""

import csv
import os
from pathlib import Path

import pytest

from tests import made_up
from tests.made_up import VILLA, income, person, stay
from tests.support import collect_sorted_tuples
from tourcube.cli import main
from tourcube.functions.headers import header_spelling
from tourcube.jobs import all_jobs


def write_source_csv(folder: Path, **rows_by_table: list[dict]) -> None:
    """Write datasets in the CSV format published by the statistics office."""
    folder.mkdir()
    for name, rows in rows_by_table.items():
        columns = [column for column, _ in made_up.SCHEMAS[name]]
        with (folder / f"{name}.csv").open("w", newline="") as file:
            csv.writer(file).writerow(map(header_spelling, columns))
            csv.DictWriter(file, columns).writerows(rows)


def test_individual_steps_run_end_to_end_from_csv_to_mart_and_chart(spark, tmp_path):
    write_source_csv(
        tmp_path / "source",
        tourist_accommodations=[stay(30), stay(10, kind=VILLA), stay(7, "2020-Q1")],
        tourist_age_sex=[person(3)],
        tourist_revenue=[income(4)],
    )
    root = os.path.relpath(tmp_path / "root")
    chart_dir = str(tmp_path / "chart")
    main(["ingest", "--source", str(tmp_path / "source"), "--root", root])
    for step in ("transform", "upload", "load", "models"):
        main([step, "--root", root, "--mart-namespace", "own_marts"])
    assert collect_sorted_tuples(
        spark.table("own_marts.mart_tourists_by_demographics"), "sex"
    ) == [("Female",)]

    marts_dir = f"{root}/warehouse/own_marts"
    main(
        [
            "run",
            "share_by_category",
            "--source",
            marts_dir,
            "--set",
            "year=2019",
            "--output",
            chart_dir,
        ]
    )
    shares = collect_sorted_tuples(spark.read.parquet(chart_dir))
    assert shares == [("Apartment / villa", 10, 25.0), ("Hotel", 30, 75.0)]


def test_job_writes_output_under_given_root(spark, input_dir, root, capsys):
    source_dir = input_dir(tourist_revenue=[income(4321)])
    arguments = [
        "--source",
        source_dir,
        "--root",
        root,
        "--set",
        "dataset=tourist_revenue",
    ]
    main(["run", "write_partitioned_parquet", *arguments])
    assert "4321" in capsys.readouterr().out
    assert Path(root, "cleaned", "tourist_revenue", "year=2019").exists()


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["download"], "transform"),
        (["ingest", "--root", "out"], "--source"),
        (["run", "share", "--source", "in"], "unknown job 'share'"),
        (
            ["run", "share_by_category", "--source", "in", "--set", "y=1"],
            "has: year, country_name",
        ),
        (
            ["run", "mart_as_of", "--source", "in", "--set", "moment=soon"],
            "not a valid datetime",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err


def test_every_job_is_listed_with_summary_and_documented_in_readme(capsys):
    main(["jobs"])
    job_summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(job_summaries) == list(all_jobs())
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in job_summaries if f"`{name}`" not in readme] == []
