"""Streaming deduplication of replayed release records."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcube.shipping import register_for_pickling


def deduplicate_records(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by `record_id`.

    Duplicates can arrive arbitrarily late, so no watermark is used to evict state. Only the IDs
    are kept in the state store.

    Unlike batch deduplication, Spark's streaming deduplication has no partial aggregation before
    the shuffle, so a heavily replayed record would overload one task. To limit this skew, each task
    first drops duplicates within each Arrow batch. Only the IDs are sent to the Python worker.
    """
    register_for_pickling(_is_first_occurrence)
    is_first_udf = F.arrow_udf(_is_first_occurrence, "boolean").asNondeterministic()
    return stream_df.filter(is_first_udf("record_id")).dropDuplicates(["record_id"])


def _is_first_occurrence(ids: pa.Array) -> pa.Array:
    _, first_indices = np.unique(ids, return_index=True)
    is_first = np.zeros(len(ids), dtype=bool)
    is_first[first_indices] = True
    return pa.array(is_first)
