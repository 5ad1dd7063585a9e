"""Which active users will do nothing next month.

Users differ mostly in how often they act at all. A logistic regression learns
from the last finished month who fell silent in it, given the months before, and
is then applied one month later.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcluster.plans.users import ACTION_TYPES, action_kind, dedupe_actions
from sparkcluster.session import materialize
from sparkcluster.sources.tables import read_table

CUTOFF = datetime.date(2026, 12, 1)
HISTORY = 10
"""Months before a forecast that it rests on."""

MEASURES = ("events", "active_months", "last_month")


def activity_before(actions: DataFrame, cutoff: datetime.date) -> DataFrame:
    """(user_id, forecast, silent, and the measures) of users active in the month before a forecast.

    ``forecast`` is true for the month that begins at ``cutoff``, whose ``silent``
    isn't known yet, and false for the month before. Only events that had been
    loaded when a forecast was due count for its measures.
    """
    due = F.lit(cutoff).cast("timestamp_ntz")
    at, loaded = (F.col(c).cast("timestamp_ntz") for c in ("action_at", "loaded_at"))
    known = actions.select("action_id", "user_id", action_kind().alias("kind"), at.alias("at"), loaded.alias("loaded"))
    known = known.where(F.col("user_id").isNotNull() & F.col("kind").isin(*ACTION_TYPES) & (F.col("at") < due) & (F.col("loaded") < due))
    month = F.trunc("at", "month")
    events = dedupe_actions(known)
    samples = []
    for forecast, start in ((True, F.lit(cutoff)), (False, F.add_months(F.lit(cutoff), -1))):
        ago = F.months_between(start, month).cast("int")
        seen = (F.col("loaded") < start.cast("timestamp_ntz")) & ago.between(1, HISTORY)
        samples.append(F.struct(F.lit(forecast).alias("forecast"), F.when(seen, ago).alias("ago"), (ago == 0).alias("in_month")))
    rows = events.select("user_id", F.inline(F.array(*samples)))
    # one bit for each month with an event
    months = F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("ago"))))
    found = rows.groupBy("user_id", "forecast").agg(
        F.log1p(F.count("ago")).alias("events"),
        months.cast("double").alias("active_months"),
        F.log1p(F.count_if(F.col("ago") == 1)).alias("last_month"),
        (~F.bool_or("in_month")).cast("double").alias("silent"),
    )
    return found.where("last_month > 0")


def silent_probabilities(actions: DataFrame, cutoff: datetime.date = CUTOFF) -> DataFrame:
    """(user_id, p_silent) of every user active in the month before ``cutoff``.

    Events that happened or were loaded later have no influence. Without a month
    to learn from, each forecast is 0.5.
    """
    samples = materialize(activity_before(actions, cutoff), durable=True)
    vectors = VectorAssembler(inputCols=list(MEASURES), outputCol="measures").transform(samples)
    past, due = vectors.where("NOT forecast"), vectors.where("forecast")
    if past.isEmpty():
        return due.select("user_id", F.lit(0.5).alias("p_silent"))
    model = LogisticRegression(featuresCol="measures", labelCol="silent", regParam=1e-4, tol=1e-10, maxIter=200).fit(past)
    return model.transform(due).select("user_id", vector_to_array("probability")[1].alias("p_silent"))


def predict_silent_users(spark: SparkSession, base: str) -> DataFrame:
    """The chance that each user active in November 2026 does nothing in December."""
    return silent_probabilities(read_table(spark, base, "user_actions", "action_id", "user_id", "action_type", "action_at", "loaded_at"))
