"""Sums of large numeric tables that many tasks add to."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "block int, sums binary"
ARROW = pa.schema([("block", pa.int32()), ("sums", pa.binary())])
BLOCKS = 64


def _blocks(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if sums:
        values = [v.astype(np.float64).tobytes() for v in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(values)], schema=ARROW)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            part = np.frombuffer(values)
            sums[block] = sums[block] + part if block in sums else part
    yield from _blocks(sums)


def summed_table(
    source: DataFrame, shape: tuple[int, int], add: Callable[[np.ndarray, pa.RecordBatch], None]
) -> np.ndarray:
    """The sum over all batches of ``source`` of what ``add`` adds to a table of this shape.

    Each task keeps one table of fixed size. The tables are cut into blocks, and the
    blocks of one number are added up as they stream in, so nothing grows with the
    input but their count. The result, of the same fixed size, comes to the driver.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(shape)
        for batch in batches:
            add(table, batch)
        yield from _blocks(dict(enumerate(np.array_split(table.ravel(), BLOCKS))))

    blocks = source.mapInArrow(partial, SCHEMA).repartition("block").mapInArrow(_added, SCHEMA).collect()
    parts = [np.frombuffer(r.sums) for r in sorted(blocks, key=lambda r: r.block)]
    return np.concatenate(parts).reshape(shape) if parts else np.zeros(shape)
