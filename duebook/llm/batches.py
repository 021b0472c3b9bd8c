"""Working through Arrow batches inside a task, in pieces that keep its memory bounded."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Texts of this size give working arrays that still fit a processor's cache.
_SLICE_BYTES = 512 << 10
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark hand texts to Python a few megabytes at a time, unless the session says otherwise.

    By default a batch may take 64 MB, and both sides hold it several times outside the heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 8 * _SLICE_BYTES)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive row ranges with a bounded amount of text. A longer text is alone in its own."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    bounds = lengths_to_offsets(sizes + 1)
    start = 0
    while start < len(texts):
        fitting = (
            int(np.searchsorted(bounds, bounds[start] + _SLICE_BYTES, side="right")) - 1
        )
        stop = max(fitting, start + 1)
        yield slice(start, stop)
        start = stop


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with a ``text`` column, cut by ``text_slices``."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            yield batch[rows]


def make_text_udf(
    function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """A column function that hands ``function`` a text column, and any others, slice by slice."""

    def by_slices(*columns: pa.Array) -> pa.Array:
        slices = iter_text_slices(columns[0])
        return pa.concat_arrays(
            [function(*(each[rows] for each in columns)) for rows in slices]
        )

    limit_arrow_batch_size(SparkSession.active())
    by_slices.__name__ = function.__name__
    return F.arrow_udf(by_slices, result_type)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null is empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Each text as a string; a null is empty, and bytes that are not UTF-8 read as U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """One or more lists of equal length as the rows of a matrix."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(len(lists), -1)


def as_lists(rows: Sequence[np.ndarray] | np.ndarray) -> pa.ListArray:
    """One or more arrays, or the rows of a matrix, as an Arrow column of lists."""
    offsets = lengths_to_offsets([len(row) for row in rows])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), np.concatenate(rows))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and then where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values: the finaliser of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
