"""What the text operators share: intermediate tables, and batches cut to size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sparkcluster.session import fresh_dir

TEXT_BYTES = 1 << 22
"""Text that a task works on at once; a longer one is taken alone."""


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back.

    Later reads start from the files, so a lost executor costs a re-read of
    its share and no plan grows from one iteration to the next.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: int, most: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with at most ``most`` bytes in ``column``, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(at, to - at)
        at = to
