"""Reading and replacing folders of CSV and Parquet files. All content is made up for the tests."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.odd_tables import DIRTY_LABELS
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    session_settings,
    collect_sorted_tuples,
)
from tourcube import storage
from tourcube.operators.cleaning import empty_strings_to_null
from tourcube.scratch import (
    CHECKPOINT_SETTING,
    checkpoint_rows,
    resolve_output_root,
    get_shared_folder,
)
from tourcube.sinks.folders import write_csv, write_parquet, write_partitions
from tourcube.sources.csv_files import read_csv, read_landed_csv
from tourcube.sources.parquet_folders import read_parquet_folder
from tourcube.sources.tables import read_table


def test_landed_csv_round_trips_dirty_strings(spark, root):
    pairs = [(first, second) for first in DIRTY_LABELS for second in DIRTY_LABELS]
    df = spark.createDataFrame(pairs, "`A#en` string, `B, C` string")
    write_csv(df, root)
    assert_same_rows(read_landed_csv(spark, root), empty_strings_to_null(df))


def test_source_csv_is_read_as_strings_and_allows_bom_and_crlf(spark, tmp_path):
    text = '\ufeffTERRITORIO#en,OBS_VALUE\r\n"Old ""Town"", north",0012\r\n'
    (tmp_path / "visits.csv").write_bytes(text.encode())
    result = read_table(spark, str(tmp_path), "visits").first().asDict()
    assert result == {"territorio_en": 'Old "Town", north', "obs_value": "0012"}


@pytest.mark.parametrize(
    ("text", "error"),
    [(None, FileNotFoundError), ("\n", FileNotFoundError), ("a,A\n", ValueError)],
)
def test_read_csv_rejects_missing_or_empty_file_and_duplicate_columns(
    spark, tmp_path, text, error
):
    if text is not None:
        (tmp_path / "in.csv").write_text(text)
    with pytest.raises(error):
        read_csv(spark, str(tmp_path / "in.csv"))


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_parquet_reader_skips_other_files_and_raises_without_parquet_files(
    spark, tmp_path, root
):
    write_parquet(spark.createDataFrame([(1, 2019)], "n int, year int"), root, ["year"])
    Path(root, "year=2019", "notes.txt").write_text("not Parquet")
    assert collect_sorted_tuples(read_parquet_folder(spark, root)) == [(1, 2019)]
    assert collect_sorted_tuples(
        read_parquet_folder(spark, root, partitioned=False)
    ) == [(1,)]

    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "notes.txt").write_text("not Parquet")
    for folder in ("other", "absent"):
        with pytest.raises(FileNotFoundError, match=folder):
            read_parquet_folder(spark, str(tmp_path / folder))


def test_write_removes_stale_partitions_even_in_dynamic_overwrite_mode(spark, root):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for rows in ([(1, 2018), (2, 2019)], [(3, 2019), (4, None)]):
            write_partitions(
                spark.createDataFrame(rows, "n int, year int"), root, ["year"]
            )
    assert collect_sorted_tuples(read_parquet_folder(spark, root)) == [
        (3, 2019),
        (4, None),
    ]
    assert not Path(root, "year=2018").exists()


def test_small_partition_is_one_file_and_large_partition_is_split(spark, root):
    df = spark.range(0, 400_000, 1, 8).selectExpr(
        "xxhash64(id) AS n", "id % 500 = 0 AS rare"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    ):
        write_partitions(df, root, ["rare"])
    assert len(get_data_file_mtimes(f"{root}/rare=true")) == 1
    assert len(get_data_file_mtimes(f"{root}/rare=false")) > 2


def test_journal_returns_latest_committed_entry(spark, root):
    journal = storage.Journal(spark, root)
    assert journal.latest() is None
    for number in range(11):
        journal.append({"number": number})
    Path(root, "000000000012.json.draft").write_text('{"numb')
    assert journal.latest() == {"number": 10}
    journal.append({"number": 11})
    assert journal.latest() == {"number": 11}


def test_move_does_not_overwrite_destination(spark, tmp_path):
    for name in ("old", "new"):
        (tmp_path / name).write_text(name)
    with pytest.raises(FileExistsError):
        storage.move(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    assert (tmp_path / "new").read_text() == "new"


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    mtimes_before = get_data_file_mtimes(checkpoint_dir)
    checkpointed_df = checkpoint_rows(spark.range(3))
    assert get_data_file_mtimes(checkpoint_dir).keys() - mtimes_before.keys()
    assert checkpointed_df.count() == 3
    assert resolve_output_root(spark).startswith(checkpoint_dir)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
