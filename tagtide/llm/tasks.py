"""Helpers for running Python UDFs on bounded batches and converting between Arrow and NumPy."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_SIZE = 1 << 21


def whole_text(column: Column | str) -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names."""
    struct_column = unique_column_name(df, "fields")
    df = df.withColumn(struct_column, struct)
    fields = {
        field: df[struct_column][field]
        for field in df.schema[struct_column].dataType.names
    }
    return df.withColumns(fields).drop(struct_column)


def broadcast_dataclass(spark: SparkSession, instance: Any) -> Callable[[], Any]:
    """Broadcast a dataclass of bounded size and return a callable that rebuilds it in tasks."""
    # Broadcasts pickle classes by name, so broadcast only the fields.
    cls, fields = type(instance), spark.sparkContext.broadcast(vars(instance))
    return lambda: cls(**fields.value)


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about ``SLICE_SIZE`` bytes or list items. Rows aren't split."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_SIZE
    offsets = [*np.unique(slice_ids, return_index=True)[1].tolist(), len(values)]
    return map(slice, offsets, offsets[1:])


def make_batch_udf(
    fn_factory: Callable[[], Callable[[pa.Array], pa.Array | Sequence]],
    return_type: str,
    is_cheap: bool = False,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF for a string or array column.

    ``fn_factory`` is called inside the task and returns the function to apply to each slice.

    Spark re-evaluates a deterministic UDF wherever its result is used, so only cheap UDFs are
    marked deterministic. This lets cheap UDFs in the same projection share one Python process.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        batch_fn = fn_factory()
        results = [
            pa.array(batch_fn(values[rows]), arrow_type) for rows in iter_slices(values)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    batch_udf = F.arrow_udf(apply, spark_type)
    return batch_udf if is_cheap else batch_udf.asNondeterministic()


def make_text_udf(
    fn_factory: Callable[[], Callable[[str], Any]], return_type: str
) -> Callable[[Column | str], Column]:
    """Create a UDF like ``make_batch_udf``, but apply the function to each ``whole_text`` value."""

    def make_batch_fn() -> Callable[[pa.Array], list]:
        text_fn = fn_factory()
        return lambda texts: [text_fn(text) for text in texts.to_pylist()]

    batch_udf = make_batch_udf(make_batch_fn, return_type)
    return lambda text: batch_udf(whole_text(text))


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and the offsets delimiting each string."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_strings``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(
    lists: pa.ListArray, null: float = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric list array and the offsets delimiting each list."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().fill_null(null).to_numpy(), np.concatenate(
        [[0], np.cumsum(lengths)]
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
