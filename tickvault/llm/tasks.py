"""Run Python functions inside Spark tasks on Arrow batches of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tickvault.llm.columns import sanitize_text
from tickvault.scaling.shipping import ship_library

# Approximate input size per call. The functions use many times their input size in memory.
SLICE_BYTES = 2 << 20


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or binary array into slices of about ``SLICE_BYTES``, without splitting a value."""
    sizes = pc.binary_length(values).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True)
    return map(slice, starts, [*starts[1:], len(values)])


def strings(values: pa.Array) -> np.ndarray:
    """Convert Arrow strings or bytes to Python objects, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def map_slices(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType, values: Column
) -> Column:
    """Apply a vectorized ``func`` to a string or binary column that contains no nulls."""
    ship_library(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield func(batch[batch_slice])

    return arrow_udf(process_batches, from_arrow_type(return_type))(values)


def map_texts(
    func: Callable[[str], object], return_type: pa.DataType, text: Column | str
) -> Column:
    """Apply ``func`` to the full sanitized text of each row."""
    return map_slices(
        lambda texts: pa.array(map(func, strings(texts)), return_type),
        return_type,
        sanitize_text(text),
    )
