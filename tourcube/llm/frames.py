"""DataFrame helpers for reading documents, running NumPy code and materialising intermediates."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tourcube import storage
from tourcube.llm.batches import SLICE_BYTES, Columns, slice_text_batches
from tourcube.scratch import resolve_output_root, get_shared_folder
from tourcube.session import default_settings

Materialiser = Callable[[DataFrame], DataFrame]


def doc_id() -> Column:
    """Return the `doc_id` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitise_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def text_hash() -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return F.xxhash64(sanitise_text()).alias("text_hash")


def row_join_key() -> Column:
    """Return the key for joining results back to rows. It is never null, even if its fields are."""
    return F.struct(doc_id(), text_hash())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column names to array-likes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    sized_by: str = "text",
) -> DataFrame:
    """Apply `func` to batch slices bounded by the size of the text or binary column `sized_by`.

    Columns in `schema` that `func` does not return are passed through from its input.
    """

    def map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, slice_bytes, sized_by):
            yield {**dict(zip(batch.schema.names, batch.columns)), **func(batch)}

    return map_batches(df, map_slices, schema)


def nondeterministic_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF marked nondeterministic so filters on its result don't re-evaluate it."""
    return F.arrow_udf(func, return_type).asNondeterministic()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of literals that executors can read without a Python worker."""
    names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(names, row)) for row in rows])
    parsed = F.from_json(F.lit(rows_json), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join so that `df` is never broadcast.

    Use this on the smaller side of a join with document text when that side grows with the corpus.
    The plan then stays the same at any scale, and the text is never sorted.
    """
    return df.hint("shuffle_hash")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete each query's shuffle files as soon as it ends, within the `with` block."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return default_settings(spark, {config_key: "true"})


def materialise(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet folder, by default under the shared folder, and read it back.

    The result survives executor loss and gives Spark size statistics for join planning.
    """
    spark = df.sparkSession
    folder = resolve_output_root(spark, folder)
    with eager_shuffle_cleanup(spark):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a variant of `materialise` whose tables are deleted when the `with` block exits."""
    table_ids = count()
    with storage.temporary_folder(spark, get_shared_folder(spark)) as folder:
        yield lambda df: materialise(df, f"{folder}/{next(table_ids)}")
