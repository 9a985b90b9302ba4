"""Copy files byte for byte on the executors using PyArrow file systems."""

import posixpath
import shutil
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from tourcube import storage
from tourcube.shipping import register_for_pickling
from tourcube.sinks.folders import create_overwrite_writer

_BUFFER_BYTES = 8 << 20


def write_copy(
    spark: SparkSession, source: str, folder: str, subfolder: str = ""
) -> None:
    """Overwrite `folder` with a copy of `source`, either a single file or a folder of data files.

    Relative paths are preserved under `subfolder`. As with any other write, the `_SUCCESS` marker
    is written only after every task has succeeded.
    """
    source = storage.qualify_path(spark, source)
    target = storage.qualify_path(spark, folder)
    source_root = (
        source if storage.is_folder(spark, source) else posixpath.dirname(source)
    )

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                _copy_file(
                    path,
                    posixpath.join(
                        target, subfolder, posixpath.relpath(path, source_root)
                    ),
                )
            yield batch.slice(0, 0)

    register_for_pickling(copy_files)
    files_df = spark.read.load(source, "binaryFile", recursiveFileLookup=True).select(
        "path", "length"
    )
    # An empty partitioned write creates no data files, so the copies are the only output.
    create_overwrite_writer(
        files_df.mapInArrow(copy_files, files_df.schema)
    ).partitionBy("length").text(folder)


def _copy_file(source: str, target: str) -> None:
    (source_fs, source_path), (target_fs, target_path) = _resolve_filesystem(
        source
    ), _resolve_filesystem(target)
    target_fs.create_dir(posixpath.dirname(target_path))
    with (
        source_fs.open_input_stream(source_path, compression=None) as reader,
        target_fs.open_output_stream(target_path, compression=None) as writer,
    ):
        shutil.copyfileobj(reader, writer, _BUFFER_BYTES)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, _, path_without_scheme = path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path_without_scheme
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path_without_scheme, '/:@')}"
    )
