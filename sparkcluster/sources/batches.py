"""A table that grows by whole batches, each with all of its parts or none.

A batch writes its parts (points, rejected lines, finished files) into folders of
its own, ``<part>/batch=<number>+<attempt>``, and then creates a file of that name
under ``committed``. Readers take only committed folders, so a batch that stopped
half-way is never seen, and one that is offered again is skipped.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMITTED = "committed"


class BatchTable:
    """The committed batches under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def _path(self, *names: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, *names))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def committed(self) -> dict[int, str]:
        """The folder name of each committed batch, by number, oldest first."""
        fs, marks = self._path(COMMITTED)
        names = sorted(status.getPath().getName() for status in fs.listStatus(marks)) if fs.exists(marks) else []
        return {int(name.removeprefix("batch=").split("+")[0]): name for name in names}

    def commit(self, number: int, parts: Mapping[str, DataFrame], folders_by: Mapping[str, str] | None = None) -> None:
        """Write all ``parts`` of a batch and make them visible together.

        ``folders_by`` names a column to split a part into folders by.
        """
        name = f"batch={number:012d}+{uuid.uuid4().hex}"
        for part, rows in parts.items():
            column = (folders_by or {}).get(part)
            writer = rows.write.partitionBy(column) if column else rows.write
            writer.parquet(os.path.join(self.root, part, name))
        fs, mark = self._path(COMMITTED, name)
        fs.create(mark, False).close()

    def read(self, part: str, schema: str) -> DataFrame:
        """The rows of one part over all committed batches."""
        names = self.committed().values()
        if not names:
            return self.spark.createDataFrame([], schema)
        base = os.path.join(self.root, part)
        rows = self.spark.read.schema(schema).option("basePath", base).parquet(*[os.path.join(base, name) for name in names])
        return rows.select(*T.StructType.fromDDL(schema).names)

    def read_last(self, part: str) -> DataFrame | None:
        """One part of the newest batch, or None before the first."""
        names = list(self.committed().values())
        return self.spark.read.parquet(os.path.join(self.root, part, names[-1])) if names else None
