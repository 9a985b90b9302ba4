"""Helpers for processing Arrow batches within a task.

Executor-side code may use this module, but not `frames`, which depends on the rest of the library.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tourcube.llm.arrays import run_offsets

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

SLICE_BYTES = 1 << 20
# Arrays derived from a text slice of this size fit in the CPU cache.
CACHED_BYTES = 1 << 18


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into at most `slice_bytes` of `column` each, plus one row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + 1, dtype=np.int64
        )
        for start, end in pairwise(run_offsets(cumulative_bytes // slice_bytes)):
            yield batch.slice(start, end - start)


def rows_to_columns(rows: Sequence[Sequence], schema: str) -> Columns:
    """Transpose rows into columns named by a DDL schema, which must not have nested structs."""
    names = [field.split()[0] for field in schema.split(",")]
    return {name: [row[i] for row in rows] for i, name in enumerate(names)}
