"""Disclosure audit: find suppressed values that can be derived from the published totals.

Within a territory and period, a line is the set of cells sharing a country or accommodation type.
A line with a total is an equation that can be solved if it has exactly one unknown cell. Known
cells are summed once per line, so each iteration only processes the remaining unknown cells.
"""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourcube.datasets import ACCOMMODATIONS, TOTAL
from tourcube.jobs import job
from tourcube.operators.cells import CELL, extract_accommodation_cells
from tourcube.operators.totals import union_by_name
from tourcube.scratch import materialize
from tourcube.sources.tables import read_table

SLICE_KEYS = ("territory_code", "time_period_code")
# The code column held constant along a line, per axis. If both of a cell's lines solve it in the
# same iteration, the first axis takes precedence.
AXES = ("country_code", "accommodation_type_code")

_LINE_KEYS = (*SLICE_KEYS, "axis", "line_code")


def infer_missing_values(df: DataFrame) -> DataFrame:
    """Return cells with no valid value, plus any implied value and the iteration that solved it.

    Each iteration uses only the values known at its start. Absent cells count as zero. Sums are
    exact, and the job fails on overflow only if an implied value itself exceeds 64 bits.
    """
    cells = materialize(df.groupBy(*CELL).agg(F.max("obs_value").alias("value")))
    unknown_cells = cells.filter("value IS NULL").drop("value")
    lines = _explode_to_line_terms(cells).groupBy(*_LINE_KEYS)
    residual = F.sum(_signed_value("value")).alias("surplus")
    equations = lines.agg(residual, F.min("sign").alias("least_sign"))
    terms = materialize(
        _explode_to_line_terms(unknown_cells).join(
            equations.filter("least_sign < 0"), [*_LINE_KEYS]
        )
    )

    solved_dfs = []
    for iteration in itertools.count(1):
        solved_cells = materialize(_solve_single_unknowns(terms))
        solved_dfs.append(solved_cells.withColumn("round_no", F.lit(iteration)))
        if solved_cells.isEmpty():
            return unknown_cells.join(union_by_name(solved_dfs), [*CELL], "left")
        terms = materialize(_substitute_solved_cells(terms, solved_cells))


def _explode_to_line_terms(cells: DataFrame) -> DataFrame:
    """Explode each cell into one row per line, with the `sign` that makes the line sum to zero."""
    terms = (
        f"{axis}, {fixed}, if({varying} = '{TOTAL}', -1, 1)"
        for axis, (fixed, varying) in enumerate((AXES, AXES[::-1]))
    )
    return cells.selectExpr(
        "*", f"stack(2, {', '.join(terms)}) AS (axis, line_code, sign)"
    )


def _signed_value(column: str) -> Column:
    return F.expr(f"sign * CAST(zeroifnull({column}) AS decimal(20))")


def _substitute_solved_cells(terms: DataFrame, solved_cells: DataFrame) -> DataFrame:
    """Add the solved values to each line's residual (`surplus`) and return the unsolved terms."""
    residual = F.col("surplus") + F.sum(_signed_value("implied_value")).over(
        Window.partitionBy(*_LINE_KEYS)
    )
    updated_terms = terms.join(solved_cells, [*CELL], "left").withColumn(
        "surplus", residual
    )
    return updated_terms.filter("implied_value IS NULL").drop("implied_value")


def _solve_single_unknowns(terms: DataFrame) -> DataFrame:
    """Aggregate terms by line and solve each line that has exactly one unknown cell."""
    lines = terms.groupBy(*_LINE_KEYS, "surplus").agg(
        F.count("*").alias("open_cells"),
        *(F.max(name).alias(name) for name in (*AXES, "sign")),
    )
    solution = F.expr("min_by(-sign * surplus, axis)")
    overflow_error = F.raise_error(
        F.concat(F.lit("An implied value exceeds 64 bits: "), solution)
    )
    implied_value = F.coalesce(solution.try_cast("bigint"), overflow_error).alias(
        "implied_value"
    )
    return lines.filter("open_cells = 1").groupBy(*CELL).agg(implied_value)


@job
def withheld_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blank accommodation cells and any values derivable from totals. Run before sharing."""
    return infer_missing_values(
        extract_accommodation_cells(read_table(spark, data_dir, ACCOMMODATIONS.name))
    )
