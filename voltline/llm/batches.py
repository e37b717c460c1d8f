"""Running a function over Arrow batches of a DataFrame in slices of bounded size."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from voltline.session import checkpoint_dir, ship_package

SLICE_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each slice holds at most ``most`` bytes of text, or a single row."""
    lengths = np.asarray(pc.binary_length(batch[column]).fill_null(0)).astype(np.int64)
    if not len(lengths):
        return
    ends = np.cumsum(lengths)
    begin = 0
    while begin < len(lengths):
        before = ends[begin - 1] if begin else 0
        end = max(int(np.searchsorted(ends, before + most, "right")), begin + 1)
        yield batch.slice(begin, end - begin)
        begin = end


def map_slices(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str, text_column: str = "text", most: int = SLICE_BYTES) -> DataFrame:
    """Apply ``function`` to bounded slices of ``df``; it returns a batch with ``schema``, or None for no rows."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_column, most):
                out = function(part)
                if out is not None and out.num_rows:
                    yield out

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared checkpoint folder and read it back.

    A lost executor then costs a reread, not the work that made the table.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
