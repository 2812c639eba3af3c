"""Rows from Python generators as Arrow batches, for operators that stream over their partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 4096


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of a partition, one at a time."""
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def map_rows(df: DataFrame, walk: Callable[[Iterator[tuple]], Iterator[tuple]], schema: StructType) -> DataFrame:
    """`walk` over each partition's rows, in their order and without holding them."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in batched(walk(rows_of(batches)), BATCH_ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow, strict=True)], schema=arrow)

    return df.mapInArrow(run, schema)
