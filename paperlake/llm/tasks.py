"""Running NumPy code in Spark tasks, on pieces small enough to stay in the processor's cache.

The code travels with the plan, so executors need not have this package. It may therefore use
this subpackage and installed libraries, but nothing else of `paperlake`.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from paperlake.llm.arrays import numbers, run_starts, to_signed

Columns = Mapping[str, np.ndarray | pa.Array | list]

# A piece holds about this many bytes or list elements, or else a single longer row.
_SLICE_SIZE = 2**17
# What a row counts for at least, since work per row doesn't shrink with its text.
_MIN_ROW_SIZE = 2**8


def map_pieces(
    rows: DataFrame,
    schema: str,
    work: Callable[..., Columns],
    *arguments: object,
    grouped_by: str | None = None,
) -> DataFrame:
    """Replace each piece of rows by the columns that `work(piece, *arguments)` returns.

    With `grouped_by`, a bigint column, the rows of each of its values are brought into one piece.
    The caller must have made sure that there are few.
    """
    fields = _ddl_to_arrow_type(schema)
    if grouped_by:
        rows = rows.repartition(grouped_by).sortWithinPartitions(grouped_by)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, grouped_by) if grouped_by else batches:
            allowed = run_starts(numbers(batch[grouped_by])) if grouped_by else None
            for piece in _iter_slices(batch.columns, allowed):
                result = _to_arrow_array(work(batch[piece], *arguments), fields)
                yield pa.RecordBatch.from_struct_array(result)

    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def apply_arrow_udf(
    result_type: str,
    work: Callable[..., object],
    columns: list[Column | str],
    *arguments: object,
) -> Column:
    """The column `work(*columns, *arguments)`, with one value or one struct for each row."""
    arrow_type = _ddl_to_arrow_type(result_type)

    def run(*arrays: pa.Array) -> pa.Array:
        results = (
            work(*(a[piece] for a in arrays), *arguments)
            for piece in _iter_slices(arrays)
        )
        return pa.concat_arrays(
            [_to_arrow_array(result, arrow_type) for result in results]
        )

    run.__name__ = work.__name__
    return arrow_udf(run, result_type)(*columns)


def _ddl_to_arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def _to_arrow_array(values: object, wanted: pa.DataType) -> pa.Array:
    if isinstance(values, Mapping):
        children = [_to_arrow_array(values[field.name], field.type) for field in wanted]
        return pa.StructArray.from_arrays(children, fields=list(wanted))
    if isinstance(values, pa.Array):
        return values.cast(wanted)
    return pa.array(
        to_signed(values) if isinstance(values, np.ndarray) else values, wanted
    )


def _iter_slices(
    columns: list[pa.Array], allowed_starts: np.ndarray | None = None
) -> Iterator[slice]:
    sizes = np.maximum(sum(map(_sizes, columns)), _MIN_ROW_SIZE)
    starts = np.arange(len(sizes)) if allowed_starts is None else allowed_starts
    piece_numbers = (np.cumsum(sizes) - sizes)[starts] // _SLICE_SIZE
    cuts = [*starts[run_starts(piece_numbers)].tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(cuts))


def _sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return np.zeros(len(column), np.int64)
    measure = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return numbers(measure(column).fill_null(0)).astype(np.int64)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Move the last group of each batch to the next, in which it may go on."""
    waiting = []
    for batch in filter(len, batches):
        joined = pa.concat_batches([*waiting, batch])
        last_start = int(run_starts(numbers(joined[key]))[-1])
        yield joined[:last_start]
        waiting = [joined[last_start:]]
    yield from waiting
