"""Readers for the Parquet tables a clustering job works on.

Every reader takes the folder that holds the tables; nothing names a fixed
location. Column lists are explicit so that the scan reads only what the job
needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, *cols: str) -> DataFrame:
    """Read one table, optionally pruned to ``cols``."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*cols) if cols else df


STAT_FIELDS = (
    "reputation",
    "views",
    "up_votes",
    "down_votes",
    "questions",
    "answers",
    "comments",
    "badges",
)
"""The eight counters of an export line, in field order."""
