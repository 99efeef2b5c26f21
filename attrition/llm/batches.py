"""Helpers for running vectorized code over a DataFrame in size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructField, StructType

from attrition.llm.arrays import run_lengths, run_starts

SLICE_BYTES = 4 << 20


class BatchSchema:
    """A task's output schema. Exposes the Spark schema and builds matching Arrow batches and tables."""

    def __init__(self, **columns: pa.DataType | str):
        self._arrow = pa.schema(columns.items())
        self.schema = from_arrow_schema(self._arrow)

    def batch(self, *columns: Any) -> pa.RecordBatch:
        return pa.record_batch(list(columns), schema=self._arrow)

    def table(self, *columns: Any) -> pa.Table:
        return pa.Table.from_batches([self.batch(*columns)])

    def from_rows(self, rows: Sequence[Sequence[Any]]) -> pa.RecordBatch:
        return self.batch(*[[row[i] for row in rows] for i in range(len(self._arrow))])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices in which the bytes, list items or integers in `column` total about `limit`. Rows are never split."""
    for batch in batches:
        sizes = _value_sizes(batch[column])
        starts = run_starts((np.cumsum(sizes) - sizes) // limit)
        for start, length in zip(starts, run_lengths(starts, len(sizes))):
            yield batch.slice(start, length)


def with_arrow_columns(
    df: DataFrame,
    source_col: str,
    columns: str,
    compute: Callable[[pa.Array], Sequence],
    *,
    keep_source: bool = True,
) -> DataFrame:
    """Add the `columns` that `compute` derives from `source_col`, replacing existing columns of the same name."""
    added_schema = StructType.fromDDL(columns)
    dropped_names = {
        name.lower()
        for name in (
            added_schema.names if keep_source else [*added_schema.names, source_col]
        )
    }
    input_names = [name.lower() for name in df.columns]
    passthrough_indices = [
        i for i, name in enumerate(input_names) if name not in dropped_names
    ]
    fields = [*(df.schema[i] for i in passthrough_indices), *added_schema]
    # Use positional aliases so that arbitrary column names are supported.
    schema = StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(fields)]
    )
    source_alias = f"c{input_names.index(source_col.lower())}"
    added_arrow_schema = to_arrow_schema(added_schema)

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, source_alias):
            computed = pa.record_batch(
                list(compute(batch[source_alias])), schema=added_arrow_schema
            )
            yield pa.record_batch(
                [*batch.select(passthrough_indices).columns, *computed.columns],
                names=schema.names,
            )

    aliased_df = df.toDF(*[f"c{i}" for i in range(len(input_names))])
    return aliased_df.mapInArrow(append_columns, schema).toDF(
        *[field.name for field in fields]
    )


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split a flat array at `offsets` and return each slice as one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_bytes_list(values: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert a string or binary array to a list of Python bytes. Nulls are treated as empty."""
    return values.cast(pa.large_binary()).fill_null(b"").to_pylist()


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size together with its classes, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def _value_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_integer(values.type):
        return values.to_numpy()
    if pa.types.is_struct(values.type):
        return sum(map(_value_sizes, values.flatten()))
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


class _PickledByValue:
    def __init__(self, model: Any):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
