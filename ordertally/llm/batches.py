"""Run array code inside tasks, on slices whose size doesn't depend on the partition's."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ordertally.workspace import unique_name

# Bytes of text, or elements of lists, that array code sees at once. A longer row comes whole.
SLICE_SIZE = 2 << 20


def with_arrow_columns(
    rows: DataFrame,
    inputs: Sequence[Column | str],
    fields: str,
    compute: Callable[..., Sequence],
) -> DataFrame:
    """Add the columns ``fields`` (DDL), for which ``compute`` returns one array each.

    It is called with one Arrow array per input, sliced by the size of the first. All other
    columns stay in the JVM.
    """
    schema = StructType.fromDDL(fields)
    layout = to_arrow_type(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(map(pa.RecordBatch.from_struct_array, batches)):
            yield _to_struct_array(compute(*batch.columns), layout)

    # The mark keeps the optimizer from running the function again for a filter on its result.
    function = arrow_udf(run, schema).asNondeterministic()
    name = unique_name("computed")
    computed = rows.withColumn(name, function(struct(*inputs)))
    return computed.withColumns(
        {field: col(name)[field] for field in schema.names}
    ).drop(name)


def map_arrays(
    rows: DataFrame,
    fields: str,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """``mapInArrow`` for a function that yields one array per column of ``fields`` (DDL)."""
    layout = to_arrow_type(StructType.fromDDL(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.RecordBatch.from_struct_array(_to_struct_array(columns, layout))

    return rows.mapInArrow(run, fields)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches after about `SLICE_SIZE` of their first column, a text, binary or list."""
    for batch in batches:
        first = batch.column(0)
        measure = (
            pc.list_value_length if pa.types.is_nested(first.type) else pc.binary_length
        )
        begins = lengths_to_offsets(measure(first).fill_null(0).to_numpy())[:-1]
        for start, stop in pairwise(run_bounds(begins // SLICE_SIZE)):
            yield batch.slice(start, stop - start)


def deduplicate_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """The batches without the rows whose ``keys`` an earlier row had."""
    seen = set()
    for batch in batches:
        is_new = []
        for key in zip(*(batch[column].to_pylist() for column in keys), strict=True):
            is_new.append(key not in seen)
            seen.add(key)
        yield batch.filter(is_new)


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Move the borders of batches so that they never part neighbouring rows of equal ``key``."""
    rest = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*rest, batch])
        last_run = run_bounds(batch[key].to_numpy())[-2]
        rest = [batch.slice(last_run)]
        if last_run:
            yield batch.slice(0, last_run)
    yield from rest


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, followed by the length of the arrays."""
    is_bound = np.ones(len(keys[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_bound)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of pieces of these lengths: its piece, and its place within that."""
    piece = np.repeat(np.arange(len(lengths)), lengths)
    return piece, np.arange(len(piece)) - lengths_to_offsets(lengths)[piece]


def _to_struct_array(columns: Sequence, layout: pa.StructType) -> pa.StructArray:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, layout, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(layout))
