"""Test helpers for comparing results and inspecting query plans."""

import contextlib
import io
import json
import tempfile
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tourcube.sinks.catalog import Table
from tourcube.statements import prepend_dependency_ctes


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet file in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def query(sql: str, data_dir: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may reference the package's statements as CTEs."""
    return [
        tuple(row.values())
        for row in run_sql(prepend_dependency_ctes(sql), data_dir).to_pylist()
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (_to_sorted_table(data) for data in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(pair for pair in pairs if pair[0][name] != pair[1][name])
            )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including per-node details."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan tree."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


def get_data_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Return the modification time of each data file under `folder`, keyed by relative path."""
    files = Path(folder).rglob("part-*")
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


def get_table_path(table: Table) -> str:
    """Return the local directory containing a warehouse table's current files."""
    return table.files().removeprefix("file:")


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Override the shared session's configuration for the duration of a `with` block."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextlib.contextmanager
def stage_figures(spark: SparkSession) -> Iterator[list[Counter]]:
    """Yield a list of per-stage metrics for the `with` block, filled from an event log on exit."""
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    stage_metrics = []
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener_args = (
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *listener_args, conf
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            yield stage_metrics
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        metrics_by_stage = defaultdict(Counter)
        join_metric_ids = set()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if plan := event.get("sparkPlanInfo"):
                join_metric_ids.update(_iter_join_metrics(plan))
            if task_metrics := event.get("Task Metrics"):
                metrics, shuffle_write = (
                    metrics_by_stage[event["Stage ID"]],
                    task_metrics["Shuffle Write Metrics"],
                )
                metrics["shuffled_bytes"] += shuffle_write["Shuffle Bytes Written"]
                metrics["shuffled_rows"] += shuffle_write["Shuffle Records Written"]
                join_accumulators = (
                    acc
                    for acc in event["Task Info"]["Accumulables"]
                    if acc["ID"] in join_metric_ids
                )
                metrics["joined_rows"] += sum(
                    int(acc["Update"]) for acc in join_accumulators
                )
                records_read = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics |= Counter(
                    task_memory=task_metrics["Peak Execution Memory"],
                    task_rows=records_read,
                )
        stage_metrics += metrics_by_stage.values()


def _iter_join_metrics(node: dict) -> Iterator[int]:
    for metric in node["metrics"] if "Join" in node["nodeName"] else ():
        if metric["name"] == "number of output rows":
            yield metric["accumulatorId"]
    for child in node["children"]:
        yield from _iter_join_metrics(child)


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
