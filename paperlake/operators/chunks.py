"""Run NumPy code on executors over Arrow chunks of bounded size."""

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def map_chunks(
    rows: DataFrame,
    chunk_size: int,
    schema: StructType | str,
    func: Callable[..., pa.Table],
    *args: object,
) -> DataFrame:
    """Call `func(chunk, *args)` on each chunk of up to `chunk_size` consecutive rows of a partition.

    The module defining `func` is pickled by value, so executors do not need this package installed.
    As a result, `func` must not call into other modules of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffered_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered_batches, batch])
            while len(table) >= chunk_size:
                yield table[:chunk_size]
                table = table[chunk_size:]
            buffered_batches = [
                remainder for remainder in table.to_batches() if len(remainder)
            ]
        if buffered_batches:
            yield pa.Table.from_batches(buffered_batches)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield from func(chunk.combine_chunks(), *args).to_batches()

    return rows.mapInArrow(process_partition, schema)
