"""Aggregation, filter and union helpers shared by most reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourcube.functions.arithmetic import percent
from tourcube.functions.codes import are_member_codes
from tourcube.functions.quoting import sql_literal


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tag(rows: DataFrame, **labels: str | int) -> DataFrame:
    """Prepend literal columns that identify each row's source after a union."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in labels.items()), "*"
    )


def exclude_totals(rows: DataFrame, code_cols: Iterable[str]) -> DataFrame:
    """Drop rows that have a total code or a missing code in any of `code_cols`."""
    return rows.filter(are_member_codes(code_cols))


def filter_by_selectors(rows: DataFrame, **selectors: object) -> DataFrame:
    """Apply an equality filter for each selector, ignoring selectors that are None."""
    for column, value in selectors.items():
        if value is not None:
            rows = rows.filter(F.col(column) == value)
    return rows


def sum_tourists(mart_df: DataFrame, *group_cols: str) -> DataFrame:
    """Sum a mart's `total_tourists` by `group_cols` into a `tourists` column.

    Partial aggregation runs before the shuffle, so skewed keys cost no more than other keys.
    """
    return mart_df.groupBy(*group_cols).agg(F.sum("total_tourists").alias("tourists"))


def with_share(totals_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add `share_pct`, each row's `tourists` as a percentage of its group's total.

    Expects pre-aggregated input, so that no window partition is larger than a code list.
    """
    group_total = F.sum("tourists").over(Window.partitionBy(*group_cols))
    return totals_df.withColumn("share_pct", percent(F.col("tourists"), group_total))


def count_value_combinations(
    rows: DataFrame, families: Mapping[str, Sequence[str]], output_cols: Sequence[str]
) -> DataFrame:
    """Compute `row_count` for every value combination in each `family` of columns, in one pass.

    A family is a named list of SQL expressions. Its values fill `output_cols`, padded with nulls.
    """
    stack_args = (
        ", ".join(
            [sql_literal(family), *exprs, *["NULL"] * (len(output_cols) - len(exprs))]
        )
        for family, exprs in families.items()
    )
    unpivoted_df = rows.selectExpr(
        f"stack({len(families)}, {', '.join(stack_args)}) AS (family, {', '.join(output_cols)})"
    )
    return unpivoted_df.groupBy("family", *output_cols).agg(
        F.count("*").alias("row_count")
    )
