"""Landing and parsing extracts. All files, the damaged ones too, are made up for the tests."""

import datetime
import hashlib
import time
from pathlib import Path

import pytest

from tests.made_up import copy
from tests.support import get_data_file_mtimes, collect_sorted_tuples
from tourcube.extracts.archive import Archive, archive_raw_deliveries
from tourcube.extracts.deliveries import refresh_from_deliveries
from tourcube.extracts.landing import ingest_with_fallback, read_landed_extract
from tourcube.extracts.parsing import (
    clean_source_files,
    normalize_source_headers,
    quarantine_malformed_lines,
)
from tourcube.plans.workspace import Workspace

DATASET = "tourist_accommodations"


def test_ingest_prefers_successful_download_to_backup_and_preserves_content(
    spark, input_dir, root
):
    text = "\ufeffé,b\r\n1,2\r\n"
    files = [copy(1, "older"), copy(2, text), copy(3, "error page", status=503, day=2)]
    files += [
        copy(4, "backup", origin="backup", day=3),
        copy(5, "half", "b.csv", status=None),
    ]
    files += [copy(6, "kept", "b.csv", "backup"), copy(7, None, "../c.csv", "backup")]
    landed_df = ingest_with_fallback(spark, input_dir(source_files=files), root)
    assert collect_sorted_tuples(landed_df.drop("dataset")) == [
        ("../c.csv", "missing", None, None),
        ("a.csv", "fresh", 2, len(text.encode())),
        ("b.csv", "backup", 6, 4),
    ]
    assert collect_sorted_tuples(
        read_landed_extract(spark, f"{root}/extracts/raw", DATASET, "a.csv")
    ) == [(2, text)]


def test_rerun_overwrites_landed_extracts_unless_strict_check_fails(
    spark, input_dir, root
):
    ingest_with_fallback(
        spark, input_dir(source_files=[copy(1, "first")]), root, strict=True
    )
    rerun_dir = input_dir(
        source_files=[copy(2, "second", "b.csv"), copy(3, None, "c.csv")]
    )
    with pytest.raises(FileNotFoundError, match=f"{DATASET}/c.csv"):
        ingest_with_fallback(spark, rerun_dir, root, strict=True)
    assert (
        read_landed_extract(spark, f"{root}/extracts/raw", DATASET, "a.csv").count()
        == 1
    )
    ingest_with_fallback(spark, rerun_dir, root)
    assert (
        read_landed_extract(spark, f"{root}/extracts/raw", DATASET, "a.csv").count()
        == 0
    )


def test_columns_are_matched_by_name_and_invalid_headers_are_rejected(
    spark, input_dir, root
):
    contents = [
        'TERRITORIO#en,TIME_PERIOD_CODE,OBS_VALUE\n"A, ""B""",2019-Q1,1\n\n"cut,2019-Q1,2\nC,2019',
        "\ufeff Obs_Value ,EXTRA,time period code\r\n3.9,x,2020,surplus\r\n",
        "TERRITORIO,TERRITORIO#en,TIME_PERIOD_CODE,OBS_VALUE\nA,B,2019,5",
        "TERRITORIO#en,OBS_VALUE\r\nA,6",
    ]
    files = [
        copy(file_id, text, f"{file_id}.csv") for file_id, text in enumerate(contents)
    ]
    cleaned_df = clean_source_files(spark, input_dir(source_files=files), root)
    assert collect_sorted_tuples(
        cleaned_df, "file_id", "line_no", "territorio", "time_period_code", "obs_value"
    ) == [
        (0, 2, 'A, "B"', "2019-Q1", 1),
        (1, 2, None, "2020", 3),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{root}/extracts/rejected"), "file_name", "reason"
    ) == [
        ("2.csv", "colliding columns: territorio"),
        ("3.csv", "absent columns: time_period_code"),
    ]
    assert Path(root, "extracts", "cleaned", f"dataset={DATASET}", "year=2020").exists()


def test_malformed_lines_are_quarantined_with_first_error(spark, input_dir, root):
    data_dir = input_dir(
        source_files=[copy(1, 'a,b\r\n"1,5",2\r\n1\r\n\r\n1,2,3\r\n1,"2,3\r\n1')]
    )
    for _ in range(2):
        quarantine_malformed_lines(spark, data_dir, root)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{root}/extracts/quarantine").drop("file_id")
    ) == [
        (3, "too_few_fields", 2, 1, "1"),
        (5, "too_many_fields", 2, 3, "1,2,3"),
        (6, "open_quote", 2, 2, '1,"2,3'),
        (7, "too_few_fields", 2, 1, "1"),
    ]


def test_megabyte_header_line_is_parsed_within_time_limit(spark, input_dir):
    wide_header = ",".join(
        ["OBS_VALUE", '"TIME_PERIOD_CODE"', *(f"F{n}" for n in range(200_000))]
    )
    data_dir = input_dir(
        source_files=[
            copy(1, f"{wide_header}\n5,2019"),
            copy(2, f"{wide_header},f7", "b.csv"),
        ]
    )
    start_time = time.monotonic()
    collisions_df = normalize_source_headers(spark, data_dir).filter("collides")
    assert collect_sorted_tuples(collisions_df, "file_id", "raw_name") == [
        (2, "F7"),
        (2, "f7"),
    ]
    assert collect_sorted_tuples(
        clean_source_files(spark, data_dir), "file_id", "obs_value"
    ) == [(1, 5)]
    assert time.monotonic() - start_time < 120


def test_refresh_skips_error_pages_and_deduplicates_cells(spark, input_dir, root):
    header = "TERRITORIO_CODE,TIME_PERIOD_CODE,OBS_VALUE\n"
    files = [
        copy(1, "<html>Sorry</html>", day=9),
        copy(
            2,
            f"{header}A,2019-Q1,100\nB,2019-Q1,200\n,2019,300\nC,2019-Q1,4",
            origin="backup",
        ),
        copy(
            3,
            f"{header}A,2019-Q1,1\nA,2019-Q1,..\nB,2019-Q1,\n,2019,3\nC,2019-Q1,4,5",
            "b.csv",
        ),
        copy(4, f"{header}A,2019-Q1,7", "c.csv", status=404),
    ]
    report_df = refresh_from_deliveries(spark, input_dir(source_files=files), root)
    assert collect_sorted_tuples(report_df.drop("dataset", "period_date")) == [
        (None, 1, 1, 3),
        ("A", 2, 1, 1),
        ("B", 0, 1, None),
        ("C", 1, 0, 4),
    ]

    def read_output_column(folder: str, column: str) -> list[tuple]:
        return collect_sorted_tuples(
            spark.read.parquet(f"{root}/deliveries/{folder}"), column
        )

    assert read_output_column("rejected", "file_id") == [(1,), (4,)]
    assert read_output_column("missing", "file_name") == [("c.csv",)]
    assert read_output_column("quarantine", "line_text") == [("C,2019-Q1,4,5",)]


def test_archive_retains_raw_bytes_for_exactly_90_days(spark, input_dir, root):
    text = '﻿é,"b\r\n1'
    expiry = datetime.datetime(2025, 4, 1)
    initial_dir = input_dir(
        source_files=[copy(1, text), copy(2, "", status=500, day=2), copy(3, None)]
    )
    archive = Archive(Workspace(spark, root), expiry)
    archive_raw_deliveries(
        spark, initial_dir, root, expiry - datetime.timedelta(seconds=1)
    )
    assert [archive.content(DATASET, "a.csv", file_id) for file_id in (1, 2)] == [
        text.encode(),
        b"",
    ]

    mtimes_before = get_data_file_mtimes(
        f"{root}/lake/raw/deliveries/fetched_on=2025-01-02"
    )
    rerun_dir = input_dir(source_files=[copy(1, text), copy(4, text, day=3)])
    digests = [hashlib.sha256(content).hexdigest() for content in (text.encode(), b"")]
    for _ in range(2):
        manifest_df = archive_raw_deliveries(spark, rerun_dir, root, expiry)
        assert collect_sorted_tuples(
            manifest_df, "file_id", "sha256", "is_retained"
        ) == [
            (1, digests[0], False),
            (2, digests[1], True),
            (4, digests[0], True),
        ]
    assert (
        mtimes_before
        == get_data_file_mtimes(f"{root}/lake/raw/deliveries/fetched_on=2025-01-02")
        != {}
    )
    with pytest.raises(FileNotFoundError, match="Copy 1"):
        archive.content(DATASET, "a.csv", 1)
    with pytest.raises(ValueError, match="copy 4 .* not as delivered"):
        archive_raw_deliveries(
            spark, input_dir(source_files=[copy(4, "other")]), root, expiry
        )
