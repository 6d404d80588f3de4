"""Apply Arrow kernels to a text column, with bounded memory use and broadcast models."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.llm.corpus import null_to_empty

# Target input size per kernel call. Texts are never split, so the last one may overshoot it.
SLICE_BYTES = 4 * 1024**2

MAX_SHARED_BYTES = 256 * 1024**2

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickledValue:
    """A cloudpickle wrapper that unpickles to the wrapped value.

    A plain broadcast would not serialize the value's class definitions.
    """

    def __init__(self, value: object):
        self.data = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.data,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model after checking its size. Each worker reuses its copy across tasks."""
    pickled = _PickledValue(model)
    if len(pickled.data) > MAX_SHARED_BYTES:
        raise ValueError(
            f"a model of {len(pickled.data)} bytes is too large to broadcast"
        )
    return spark.sparkContext.broadcast(pickled)


def slice_by_bytes(
    values: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``max_bytes`` of non-null string or binary values, each kept whole."""
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        consumed_bytes = end_offsets[start - 1] if start else 0
        stop = int(np.searchsorted(end_offsets, consumed_bytes + max_bytes)) + 1
        yield values[start:stop]
        start = stop


def _prepare_for_arrow(text: Column | str) -> Column:
    """Sanitize a text column for Arrow transfer to Python workers.

    Also sets the session's Arrow batch size to ``SLICE_BYTES`` if unset. Spark's default is much
    larger, and its buffers stay allocated off-heap in both the JVM and the Python worker.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES)
    return F.make_valid_utf8(null_to_empty(text))


def map_texts(
    text: Column | str, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``kernel`` to slices of whole texts, producing a column of ``return_type``.

    Nulls are passed as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, slice_by_bytes(batch))
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply_kernel, return_type)(_prepare_for_arrow(text))


def map_text_partitions(
    documents: DataFrame,
    kernel: Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition's texts, sanitized and sliced as in ``map_texts``."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from kernel(
            texts for batch in batches for texts in slice_by_bytes(batch.column(0))
        )
        pa.default_memory_pool().release_unused()

    return documents.select(_prepare_for_arrow("text").alias("text")).mapInArrow(
        apply_kernel, schema
    )
