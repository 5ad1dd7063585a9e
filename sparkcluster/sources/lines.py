"""Ingest of exported counter lines.

An export file is headed by a line that starts with ``reputation`` and holds
one user per line: eight comma-separated counters with no id and no quoting.
Exports are dirty, so every line is classified once, in one pass:

* header lines start with the prefix at the first character (case-sensitive,
  untrimmed) and are dropped wherever they appear;
* a valid line splits into exactly ``dim`` fields, each a plain decimal after
  trimming spaces and tabs, with a finite double value;
* every other line is invalid and gets the first reason that applies:
  ``empty``, ``field_count``, ``not_a_number`` or ``not_finite``.

The rules are unrolled per field, so the whole classification is plain
expressions inside one generated stage.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkcluster.functions.numbers import PLAIN_DECIMAL, is_finite, trim_field
from sparkcluster.sources.tables import read_table

HEADER_PREFIX = "reputation"
STAT_DIM = 8

REASONS = ("empty", "field_count", "not_a_number", "not_finite")
"""Reasons for an invalid line, in the order they are tested."""

LINE_COLUMNS = ("line_id", "file_name", "line_no", "value")


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files as they are: ``value``, and the ``file_name`` of each."""
    return spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file_name"))


def scan_stat_lines(spark: SparkSession, base: str) -> DataFrame:
    """The export lines table as it is: line_id, file_name, line_no, value."""
    return read_table(spark, base, "stat_lines", *LINE_COLUMNS)


def is_header(prefix: str = HEADER_PREFIX) -> Column:
    """Case-sensitive prefix test at the first character, without trimming."""
    return F.col("value").startswith(prefix)


def drop_header_lines(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Every line that is not a header, unchanged."""
    return lines.where(~is_header(prefix))


def _with_rules(lines: DataFrame, prefix: str, dim: int, sep: str) -> DataFrame:
    """Add ``header``, ``reason`` (null when valid or header) and ``features``.

    The work is staged over three projections: the split fields, then their
    trimmed text and value, then the verdict. Each stage references the one
    before it several times, so Catalyst keeps the stages apart and every
    field is trimmed and parsed once, instead of being inlined into each use
    of ``features[i]`` downstream.
    """
    value = F.col("value")
    fields = F.split(value, re.escape(sep), -1)
    texts = [f"_t{i}" for i in range(dim)]
    nums = [f"_x{i}" for i in range(dim)]
    staged = lines.select(
        "*",
        F.size(fields).alias("_nf"),
        *[trim_field(F.try_element_at(fields, F.lit(i + 1))).alias(t) for i, t in enumerate(texts)],
    ).select("*", *[F.col(t).try_cast("double").alias(x) for t, x in zip(texts, nums)])
    all_plain = F.lit(True)
    all_finite = F.lit(True)
    for t, x in zip(texts, nums):
        all_plain = all_plain & F.coalesce(F.col(t).rlike(PLAIN_DECIMAL), F.lit(False))
        all_finite = all_finite & is_finite(F.col(x))
    head = value.startswith(prefix)
    reason = (
        F.when(head, F.lit(None).cast("string"))
        .when(value.rlike(r"^[ \t]*\z"), F.lit("empty"))
        .when(F.col("_nf") != dim, F.lit("field_count"))
        .when(~all_plain, F.lit("not_a_number"))
        .when(~all_finite, F.lit("not_finite"))
    )
    judged = staged.select("*", head.alias("header"), reason.alias("reason"))
    valid = ~F.col("header") & F.col("reason").isNull()
    out = judged.withColumn("features", F.when(valid, F.array(*[F.col(x) for x in nums])))
    return out.drop("_nf", *texts, *nums)


def classify_lines(
    lines: DataFrame,
    prefix: str = HEADER_PREFIX,
    dim: int = STAT_DIM,
    sep: str = ",",
) -> DataFrame:
    """Add ``header BOOLEAN``, ``reason STRING`` and ``features ARRAY<DOUBLE>``.

    ``reason`` is null for header and valid lines; ``features`` is set only
    on valid lines.
    """
    return _with_rules(lines, prefix, dim, sep)


def _rows_where(judged: DataFrame, keep: Column, cols: list[str]) -> DataFrame:
    """``cols`` of the rows where ``keep`` holds, as a generator rather than a filter.

    A filter on the verdict would be pushed below the parsing projections
    with every field expression inlined into it, parsing each line again;
    ``inline`` over a zero- or one-element array keeps the verdict where it
    was computed, and the kept columns stay plain columns downstream.
    """
    row = F.struct(*[F.col(c) for c in cols])
    kind = T.ArrayType(judged.select(row.alias("r")).schema["r"].dataType)
    one_or_none = F.when(keep, F.array(row)).otherwise(F.array().cast(kind))
    return judged.select(F.inline(one_or_none))


def parse_lines(
    lines: DataFrame,
    prefix: str = HEADER_PREFIX,
    dim: int = STAT_DIM,
    sep: str = ",",
) -> DataFrame:
    """Valid lines only, with their ``features``; header and invalid lines go."""
    judged = _with_rules(lines.where(~is_header(prefix)), prefix, dim, sep)
    keep = [c for c in judged.columns if c not in ("header", "reason", "features")]
    return _rows_where(judged, F.col("reason").isNull(), keep + ["features"])


def parse_stat_lines(spark: SparkSession, base: str) -> DataFrame:
    """Valid export lines as points: point_id (the line id) and features."""
    lines = scan_stat_lines(spark, base).select("line_id", "value")
    return parse_lines(lines).select(F.col("line_id").alias("point_id"), "features")


def parse_lines_strict(
    lines: DataFrame,
    prefix: str = HEADER_PREFIX,
    dim: int = STAT_DIM,
    sep: str = ",",
) -> DataFrame:
    """Like ``parse_lines`` but any invalid non-header line fails the job.

    The check sits in a filter, so no projection or pruning can drop it; the
    error names the file of an offending line, and its number where ``lines`` has one.
    """
    judged = _with_rules(lines.where(~is_header(prefix)), prefix, dim, sep)
    message = F.concat(
        F.lit("invalid export line "),
        F.coalesce(F.col("file_name"), F.lit("?")),
        F.concat(F.lit(":"), F.coalesce(F.col("line_no").cast("string"), F.lit("?"))) if "line_no" in lines.columns else F.lit(""),
        F.lit(" ("),
        F.col("reason"),
        F.lit(")"),
    )
    guard = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return judged.where(guard).drop("header", "reason")


def parse_stat_lines_strict(spark: SparkSession, base: str) -> DataFrame:
    """Points of the export lines, failing on the first invalid line."""
    lines = scan_stat_lines(spark, base).select("line_id", "file_name", "line_no", "value")
    return parse_lines_strict(lines).select(F.col("line_id").alias("point_id"), "features")


def quarantine_lines(
    lines: DataFrame,
    prefix: str = HEADER_PREFIX,
    dim: int = STAT_DIM,
    sep: str = ",",
) -> DataFrame:
    """Invalid non-header lines with the first rule each breaks."""
    judged = _with_rules(lines.where(~is_header(prefix)), prefix, dim, sep)
    keep = [c for c in judged.columns if c not in ("header", "features")]
    return _rows_where(judged, F.col("reason").isNotNull(), keep)


def quarantine_invalid_lines(spark: SparkSession, base: str) -> DataFrame:
    """Invalid export lines: line_id, file_name, line_no, value, reason."""
    return quarantine_lines(scan_stat_lines(spark, base)).select(*LINE_COLUMNS, "reason")


def invalid_line_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Invalid export lines counted by reason."""
    return (
        quarantine_lines(scan_stat_lines(spark, base).select("value"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def count_points(spark: SparkSession, base: str) -> DataFrame:
    """Number of valid export lines, the denominator of every mean cost."""
    points = parse_lines(scan_stat_lines(spark, base).select("value"))
    return points.agg(F.count(F.lit(1)).alias("points"))


def stat_file_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per export file: header, valid and invalid line counts and distinct vectors.

    One pass: lines are classified, then counted per file. Distinct vectors
    are counted by grouping on (file, vector) first, so a file with a hot
    vector is collapsed by the partial aggregate before any shuffle.
    """
    lines = classify_lines(read_table(spark, base, "stat_lines", "file_name", "value", "arrived_at"))
    per_vector = lines.groupBy("file_name", "features").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("header").cast("long")).alias("header_lines"),
        F.sum(F.col("reason").isNotNull().cast("long")).alias("invalid_lines"),
        F.min("arrived_at").alias("arrived_at"),
    )
    return per_vector.groupBy("file_name").agg(
        F.sum("lines").alias("lines"),
        F.sum("header_lines").alias("header_lines"),
        (F.sum("lines") - F.sum("header_lines") - F.sum("invalid_lines")).alias("valid_lines"),
        F.sum("invalid_lines").alias("invalid_lines"),
        F.count("features").alias("distinct_vectors"),
        F.min("arrived_at").alias("arrived_at"),
    )


def ingest_lines(spark: SparkSession, lines: DataFrame, out_dir: str, prefix: str = HEADER_PREFIX, dim: int = STAT_DIM) -> tuple[str, str]:
    """Write the point table and the quarantine of one batch of raw lines.

    ``out_dir`` must not exist yet: an existing output is never overwritten.
    The lines are classified once and kept (memory and disk) for the two
    writes: valid lines to ``points`` (line_id, file_name, line_no,
    features), invalid ones to ``quarantine`` with their text and reason.
    Header lines are dropped; valid, header and quarantined lines add up to
    the input.
    """
    from pyspark import StorageLevel

    from sparkcluster.session import path_exists

    if path_exists(spark, out_dir):
        raise FileExistsError(f"output {out_dir} already exists")
    judged = classify_lines(lines, prefix, dim).where(~F.col("header")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        points_path = f"{out_dir.rstrip('/')}/points"
        bad_path = f"{out_dir.rstrip('/')}/quarantine"
        judged.where(F.col("reason").isNull()).select("line_id", "file_name", "line_no", "features").write.mode(
            "errorifexists"
        ).parquet(points_path)
        judged.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason").write.mode(
            "errorifexists"
        ).parquet(bad_path)
    finally:
        judged.unpersist()
    return points_path, bad_path
