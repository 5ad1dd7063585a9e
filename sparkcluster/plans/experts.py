"""Expertise of users, from who answers whose questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcluster.operators.ranking import rank_nodes
from sparkcluster.plans.users import action_kind
from sparkcluster.session import materialize
from sparkcluster.sources.tables import read_table


def answered_askers(actions: DataFrame) -> DataFrame:
    """(source, target, weight): on how many posts of user ``source`` user ``target`` answered.

    A post belongs to the user of its first question event. Answers to posts
    without one, or to one's own, don't count. Repeated events and several
    answers to a post change nothing.
    """
    events = actions.select("post_id", "user_id", "action_id", "action_at", action_kind().alias("kind")).where("post_id IS NOT NULL AND user_id IS NOT NULL")
    askers = events.where("kind = 'question'").groupBy("post_id").agg(F.min(F.struct("action_at", "action_id", "user_id"))["user_id"].alias("source"))
    answers = events.where("kind = 'answer'").select("post_id", F.col("user_id").alias("target")).distinct()
    pairs = answers.join(askers, "post_id").where("source <> target")
    return pairs.groupBy("source", "target").agg(F.count("*").alias("weight"))


def rank_experts(spark: SparkSession, base: str) -> DataFrame:
    """(user_id, score, answered): an answer weighs more if the asker is an expert too."""
    actions = read_table(spark, base, "user_actions", "action_id", "user_id", "action_type", "post_id", "action_at")
    links = materialize(answered_askers(actions), durable=True)
    answered = links.groupBy(F.col("target").alias("node")).agg(F.sum("weight").alias("answered"))
    return rank_nodes(links).join(answered, "node", "left").select(F.col("node").alias("user_id"), "score", F.coalesce("answered", F.lit(0)).alias("answered"))
