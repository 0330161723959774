"""Split Arrow batches by data size so that task memory usage does not depend on row length."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 1024 * 1024
SLICE_ROWS = 512


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``limit`` bytes or list items in ``column``, not counting each slice's first row."""
    for batch in filter(len, batches):
        values = batch[column]
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        boundaries = (
            np.flatnonzero(
                np.diff(
                    np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // limit
                )
            )
            + 1
        )
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, end - start)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting at most ``SLICE_ROWS`` rows to Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, SLICE_ROWS).columns
                )
            )


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator, streaming the results in small Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [
                pa.array(column, field.type)
                for column, field in zip(zip(*rows), arrow_schema)
            ],
            arrow_schema,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row if isinstance(value, (str, bytes))
            )
            if len(buffer) == SLICE_ROWS or buffer_size >= SLICE_BYTES:
                yield to_record_batch(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return df.mapInArrow(process_partition, schema)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values as positional arguments and flatten the results."""
    return map_partitions(
        df, lambda rows: chain.from_iterable(starmap(func, rows)), schema
    )
