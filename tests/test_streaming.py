"""Tests that streaming results are independent of batch boundaries and restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.made_up import (
    VILLA,
    make_arrow_table,
    make_release_record,
    stay,
    write_tables,
)
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples
from tourcube.jobs import all_jobs
from tourcube.revisions.records import RELEASES_TABLE
from tourcube.statements import load_statement
from tourcube.streaming.arrivals import ReleaseCutoffProcessor
from tourcube.streaming.totals import CurrentTotals

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if name.startswith("stream_")
}
APRIL = "2024-04-01 06:00"
JULY = "2024-07-01 06:00"


def write_input_chunk(
    source_dir: str, target_dir: Path, chunk_index: int, parts: int
) -> None:
    """Write one chunk of each streaming source table to a directory named after the table."""
    for name in (RELEASES_TABLE, "tourist_age_sex"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        chunk_size = len(table) // parts + 1
        (target_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.slice(chunk_index * chunk_size, chunk_size),
            target_dir / f"{name}.parquet/{chunk_index}.parquet",
        )


def write_inbox_records(inbox_dir: Path, *records: dict) -> str:
    """Add a file of records, which are made up for the test, and return the inbox's path."""
    inbox_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(RELEASES_TABLE, records),
        inbox_dir / f"{len(list(inbox_dir.iterdir()))}.parquet",
    )
    return str(inbox_dir)


def simulate_crash_before_commit(root: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after the batch output was written."""
    commit_dirs = list(Path(root).glob("streams/*/progress/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(path.name) for path in commit_dir.iterdir() if path.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_crash_before_commit_causes_no_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, root, name
):
    feed_dir = tmp_path / "feed"
    for chunk_index in (2, 0):
        write_input_chunk(odd_dir, feed_dir, chunk_index, parts=3)
    shutil.copy(f"{odd_dir}/tourist_accommodations.parquet", feed_dir)
    STREAMING_JOBS[name](spark, str(feed_dir), root)
    simulate_crash_before_commit(root)
    write_input_chunk(odd_dir, feed_dir, 1, parts=3)
    result_df = STREAMING_JOBS[name](spark, str(feed_dir), root)
    assert_same_rows(result_df, run_sql(load_statement(name), odd_dir))

    if name == "stream_close_releases":
        stream = ReleaseCutoffProcessor(spark, f"{root}/streams/release_closing")
        late_ids = collect_sorted_tuples(stream.late_records(), "record_id")
        assert (
            0
            < len(late_ids)
            == len(set(late_ids))
            == result_df.groupBy().sum("late_records").first()[0]
        )


def test_current_totals_apply_revisions_and_withdrawals_but_ignore_stale_records(
    spark, tmp_path, root
):
    stream = CurrentTotals(spark, root)

    def process_and_collect(*records: dict) -> list[tuple]:
        stream.catch_up(write_inbox_records(tmp_path / "inbox", *records))
        return collect_sorted_tuples(
            stream.result(), "accommodation_category", "cells", "tourists"
        )

    first_batch = [
        make_release_record(1, APRIL, stay(10)),
        make_release_record(2, APRIL, stay(5, kind=VILLA)),
    ]
    assert process_and_collect(*first_batch) == [
        ("Apartment / villa", 1, 5),
        ("Hotel", 1, 10),
    ]
    second_batch = [
        make_release_record(3, JULY, stay(12)),
        make_release_record(4, JULY, stay(None, kind=VILLA)),
    ]
    assert process_and_collect(*second_batch) == [("Hotel", 1, 12)]
    assert process_and_collect(
        *first_batch, make_release_record(5, APRIL, stay(1, country="BB"))
    ) == [("Hotel", 2, 13)]
