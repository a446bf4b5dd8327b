"""Apply vectorized functions to a text column in batches sized by bytes rather than row count."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

from cartstrata.llm.workers import prepare_workers

BATCH_BYTES = 2**19

# Per-row overhead added to the text size, so that batches of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 64


def make_batched_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a UDF over Spark columns.

    The first column must be non-null string or binary data. Each call to ``func`` receives at most
    ``batch_bytes`` of that column, or a single row that exceeds the limit.
    """
    prepare_workers(spark)

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            row_sizes = pc.binary_length(columns[0]).to_numpy() + _ROW_OVERHEAD_BYTES
            for row_slice in slice_by_size(row_sizes, batch_bytes):
                yield func(*(column[row_slice] for column in columns))

    return lambda *columns: process_batches(struct(*columns))


def sanitize_text(text_col: str) -> Column:
    """Prepare text for Arrow: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing any with the same name."""
    return df.withColumns({name: struct_col[name] for name in field_names})


def to_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``, or holding one oversized item."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``flatten_bytes``. Offsets count elements of ``data``, regardless of byte width."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and the code point count per text."""
    data, _ = flatten_bytes(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, pc.utf8_length(texts).to_numpy()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the words in order, with each word's row index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(is_non_empty),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )
