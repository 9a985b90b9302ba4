"""Secondary cell suppression, which prevents deriving confidential cells from totals.

Each territory and period is an independent table whose size is bounded by the country and type code
lists. Spark aggregates the rows into cells and selects the tables with a confidential cell. Only
the codes and flags of those tables are passed to the Python search.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.datasets import ACCOMMODATIONS
from tourcube.jobs import job
from tourcube.operators.cells import CELL, extract_accommodation_cells
from tourcube.quality.cover import Table
from tourcube.quality.disclosure import AXES, SLICE_KEYS
from tourcube.scratch import materialize, resolve_output_root
from tourcube.shipping import register_for_pickling
from tourcube.sinks.folders import write_parquet
from tourcube.sources.tables import read_table

CONFIDENTIALITY_COLUMNS = (
    "confidencialidad_observacion_es",
    "confidencialidad_observacion_en",
)
_FLAG_COLUMNS = ("is_unprotectable", "is_secondary")


def build_suppression_plan(raw: DataFrame) -> DataFrame:
    """Return each accommodation cell with `tourists` (null if confidential) and suppression flags.

    `is_secondary` marks cells suppressed to protect confidential ones, preferring detail cells over
    totals. `is_unprotectable` marks confidential cells that no suppression can protect.
    """
    is_confidential = F.bool_or(F.concat_ws("", *CONFIDENTIALITY_COLUMNS) != "")
    tourists = F.when(~is_confidential, F.max("obs_value")).alias("tourists")
    rows = extract_accommodation_cells(raw, *CONFIDENTIALITY_COLUMNS)
    cells = materialize(
        rows.groupBy(*CELL).agg(tourists, is_confidential.alias("is_confidential"))
    )

    confidential_slices = cells.filter("is_confidential").select(*SLICE_KEYS).distinct()
    search_input = cells.selectExpr(
        *CELL, "is_confidential", "tourists IS NULL AS is_unknown"
    )
    fields = [
        *(f"{key} string" for key in CELL),
        *(f"{flag} boolean" for flag in _FLAG_COLUMNS),
    ]
    register_for_pickling(Table, _find_flagged_cells)
    by_slice = search_input.join(
        confidential_slices, [*SLICE_KEYS], "left_semi"
    ).groupBy(*SLICE_KEYS)
    flags = by_slice.applyInArrow(_find_flagged_cells, ", ".join(fields))
    return materialize(cells.join(materialize(flags), [*CELL], "left")).fillna(
        False, _FLAG_COLUMNS
    )


def _find_flagged_cells(rows: pa.Table) -> pa.Table:
    cells = list(zip(*(rows[column].to_pylist() for column in AXES)))
    confidential, unknown = (
        {cell for cell, flag in zip(cells, rows[name].to_pylist()) if flag}
        for name in ("is_confidential", "is_unknown")
    )
    table = Table(cells)
    cell_sets = confidential - table.protectable, table.cover(confidential, unknown)
    flagged = rows.select(CELL)
    for flag, cell_set in zip(_FLAG_COLUMNS, cell_sets):
        flagged = flagged.append_column(flag, [[cell in cell_set for cell in cells]])
    return flagged.filter(
        [any(cell in cell_set for cell_set in cell_sets) for cell in cells]
    )


@job
def secondary_cell_suppression(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a cube that is safe to publish and return its suppression plan."""
    plan = build_suppression_plan(read_table(spark, data_dir, ACCOMMODATIONS.name))
    # Omit the flags from the cube: they would tell an attacker which blank cells are confidential.
    cube = plan.selectExpr(*CELL, "if(is_secondary, NULL, tourists) AS tourists")
    write_parquet(
        cube, f"{resolve_output_root(spark, root)}/publication/{ACCOMMODATIONS.name}"
    )
    return plan
