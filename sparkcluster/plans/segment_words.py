"""Segments in words: what their users write about themselves more often than others do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcluster.plans.users import current_user_segments, latest_snapshots
from sparkcluster.sources.tables import read_table

WORD = r"[\p{L}\p{M}\p{N}]+"
BEST = 20


def typical_words(profiles: DataFrame, best: int = BEST) -> DataFrame:
    """(segment, rank, word, users, other_users, z) from one (segment, text) per user.

    ``z`` compares the share of a segment's users who use a word with the share
    of all other users. Only words that the segment uses more often are listed,
    at most ``best``; a lone segment has none. Users whose text is null don't
    count, those with an empty text do.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    # null stands for no word: it counts the users themselves in the same pass
    each = profiles.where("text IS NOT NULL").select("segment", F.explode(F.array_append(words, F.lit(None).cast("string"))).alias("word"))
    counts = each.groupBy("segment", "word").agg(F.count("*").alias("users"))
    counts = counts.withColumn("other_users", F.sum("users").over(Window.partitionBy("word")) - F.col("users"))
    sizes = counts.where("word IS NULL").select("segment", F.col("users").alias("n"), F.col("other_users").alias("m"))
    both = counts.where("word IS NOT NULL").join(sizes.where("m > 0"), "segment").where("users / n > other_users / m")
    q = (F.col("users") + F.col("other_users")) / (F.col("n") + F.col("m"))
    z = (F.col("users") / F.col("n") - F.col("other_users") / F.col("m")) / F.sqrt(q * (1 - q) * (1 / F.col("n") + 1 / F.col("m")))
    rank = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("z"), "word"))
    ranked = both.withColumn("z", z).withColumn("rank", rank).where(F.col("rank") <= best)
    return ranked.select("segment", "rank", "word", "users", "other_users", "z")


def segment_profile_words(spark: SparkSession, base: str) -> DataFrame:
    """The 20 most typical profile words of each current segment."""
    latest = latest_snapshots(read_table(spark, base, "user_stats", "user_id", "snapshot_date", "loaded_at", "about_me"))
    profiles = latest.select("user_id", F.col("about_me").alias("text"))
    return typical_words(current_user_segments(spark, base).select("user_id", "segment").join(profiles, "user_id"))
