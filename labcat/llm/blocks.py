"""Text columns handed to Python in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold about ``size`` bytes of ``column`` each, and one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset + 1:texts.offset + len(texts) + 1]
        ends = ends.astype(np.int64) - np.frombuffer(texts.buffers()[1], np.int32)[texts.offset]
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(df: DataFrame, keep: list[str], each: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
              column: str = "text") -> DataFrame:
    """Runs ``each`` over blocks of ``keep`` and ``column`` (null read as an empty text), without a shuffle."""
    def run(batches):
        for block in text_blocks(batches, column):
            yield each(block)

    return df.select(*keep, F.coalesce(F.col(column), F.lit("")).alias(column)).mapInArrow(run, schema)


def lists_of(values: np.ndarray, lengths: list[int] | np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from its concatenated values and the length of each list."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
