"""Iterative proportional fitting (raking) of detail cells to the published totals.

After any number of iterations, a cell equals its initial value times a country factor and a type
factor. Only the factors therefore need updating: each is its target total divided by the sum of its
cells, scaled by the other dimension's factors.

Each territory-quarter slice is independent and has at most one cell per country and type. Spark
deduplicates the rows into cells and collects each slice into one row, reused by all iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.datasets import ACCOMMODATIONS, TOTAL
from tourcube.jobs import job
from tourcube.operators.cells import extract_accommodation_cells
from tourcube.operators.cleaning import IS_QUARTERLY
from tourcube.scratch import materialize
from tourcube.shipping import register_for_pickling
from tourcube.sources.tables import read_table

RAKING_ITERATIONS = 10
SLICE_KEYS = ("territory_code", "period_date")
COUNTRY = "country_code"
TYPE = "accommodation_type_code"
OUTPUT_COLUMNS = (*SLICE_KEYS, COUNTRY, TYPE, "tourists", "balanced")


def rake_cells(df: DataFrame) -> DataFrame:
    """Rake positive quarterly detail cells to their totals for `RAKING_ITERATIONS` iterations.

    Each iteration scales to the country totals, then to the type totals. A country or type without
    a positive total is not scaled.
    """
    positive_df = df.filter(f"{IS_QUARTERLY} AND obs_value > 0")
    cells_df = positive_df.groupBy(*SLICE_KEYS, COUNTRY, TYPE).agg(
        F.max("obs_value").alias("tourists")
    )
    cell_list = F.collect_list(F.struct(COUNTRY, TYPE, "tourists")).alias("cells")
    slices_df = cells_df.repartition(*SLICE_KEYS).groupBy(*SLICE_KEYS).agg(cell_list)
    register_for_pickling(_rake_batches)
    return materialize(
        slices_df.mapInArrow(
            _rake_batches, cells_df.withColumn("balanced", F.lit(0.0)).schema
        )
    )


def _rake_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_ids = np.repeat(
            np.arange(len(batch)), batch["cells"].value_lengths().to_numpy()
        )
        fields = countries, types, tourists = batch["cells"].flatten().flatten()
        is_detail = pc.and_(pc.not_equal(countries, TOTAL), pc.not_equal(types, TOTAL))
        is_detail, values = np.asarray(is_detail), tourists.to_numpy().astype(float)
        country_margins, type_margins = (
            _get_margin_targets(slice_ids, codes, values, is_detail)
            for codes in fields[:2]
        )
        initial_values = values[is_detail]
        type_factors = 1.0
        for _ in range(RAKING_ITERATIONS):
            scaled = initial_values * _compute_scaling_factors(
                *country_margins, initial_values * type_factors
            )
            type_factors = _compute_scaling_factors(*type_margins, scaled)
        key_arrays = [batch[name].take(slice_ids[is_detail]) for name in SLICE_KEYS]
        detail_arrays = [field.filter(is_detail) for field in fields]
        yield pa.record_batch(
            [*key_arrays, *detail_arrays, pa.array(scaled * type_factors)],
            list(OUTPUT_COLUMNS),
        )


def _get_margin_targets(
    slice_ids: np.ndarray, codes: pa.Array, values: np.ndarray, is_detail: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each detail cell's (slice, code) group ID and target total (zero if missing)."""
    composite_keys = (
        slice_ids * len(codes) + codes.dictionary_encode().indices.to_numpy()
    )
    group_ids = (
        pa.array(composite_keys).dictionary_encode().indices.to_numpy().astype(np.intp)
    )
    targets = np.bincount(group_ids, np.where(is_detail, 0, values))
    return group_ids[is_detail], targets[group_ids[is_detail]]


def _compute_scaling_factors(
    group_ids: np.ndarray, targets: np.ndarray, scaled: np.ndarray
) -> np.ndarray:
    return np.where(
        targets > 0, targets / np.bincount(group_ids, scaled)[group_ids], 1.0
    )


@job
def balance_cells_to_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale accommodation cells to match the published country and type totals."""
    return rake_cells(
        extract_accommodation_cells(read_table(spark, data_dir, ACCOMMODATIONS.name))
    )
