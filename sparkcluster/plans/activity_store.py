"""Per-user activity vectors kept current by the events of each loaded day.

Every loaded day is a batch of its own: it counts the events that no earlier day
brought. All pending days are taken by one job, whether that is yesterday or the
year after an outage, and committed together:

* ``counted``: the ids of the counted events, in folders by the month of the event;
* ``deltas``: what each loaded day adds to each user, in folders by day;
* ``features``: the vectors of all users after these days.

A redelivered event repeats its whole row, event time included, so an earlier copy
can only sit in the same month. Looking for it reads the recorded ids of the months
that the new days touch, not the whole history. A day that is already covered
changes nothing, and days that were not committed are simply taken again.
"""

from __future__ import annotations

import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcluster.plans.users import ACTION_TYPES, count_actions
from sparkcluster.session import fresh_dir
from sparkcluster.sources.batches import BatchTable
from sparkcluster.sources.tables import read_table

NO_ACTION_MONTH = datetime.date(1970, 1, 1)
"""Stands in for the month of an event without a time."""

COUNTED = "action_id long, action_month date"
DELTAS = "user_id long, features array<double>, loaded_day date"
FEATURES = "user_id long, features array<double>"


def added(vectors: DataFrame) -> DataFrame:
    """(user_id, features): all vectors of a user added up."""
    sums = [F.sum(F.col("features")[i]) for i in range(len(ACTION_TYPES))]
    return vectors.groupBy("user_id").agg(F.array(*sums).alias("features"))


class ActivityFeatureStore:
    """The activity vectors under ``root``, and the events that they count."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.table = BatchTable(spark, root)

    def applied_through(self) -> datetime.date | None:
        """The last loaded day that is covered."""
        return max((datetime.date.fromordinal(n) for n in self.table.committed()), default=None)

    def current(self) -> DataFrame:
        """The current (user_id, features) table."""
        last = self.table.read_last("features")
        return self.spark.createDataFrame([], FEATURES) if last is None else last

    def daily(self) -> DataFrame:
        """(user_id, features, loaded_day): what each loaded day added."""
        return self.table.read("deltas", DELTAS)

    def apply(self, actions: DataFrame, through_day: datetime.date) -> bool:
        """Count every loaded day after the last covered one, up to ``through_day``.

        Returns False when those days are already covered (nothing changes).
        """
        last = self.applied_through()
        if last is not None and through_day <= last:
            return False
        day = F.to_date("loaded_at")
        pending = actions.where(day <= F.lit(through_day))
        if last is not None:
            pending = pending.where(day > F.lit(last))
        month = F.coalesce(F.trunc(F.to_date("action_at"), "month"), F.lit(NO_ACTION_MONTH))
        events = pending.select("action_id", "user_id", "action_type", month.alias("action_month"), day.alias("loaded_day"))
        # an event belongs to the first day that brought it
        same = [F.any_value(c).alias(c) for c in ("user_id", "action_type")]
        new = events.groupBy("action_id", "action_month").agg(F.min("loaded_day").alias("loaded_day"), *same)
        if last is not None:
            months = [r["action_month"] for r in events.select("action_month").distinct().collect()]
            earlier = self.table.read("counted", COUNTED).where(F.col("action_month").isin(*months))
            new = new.join(earlier, ["action_month", "action_id"], "left_anti")
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        deltas = count_actions(new, "loaded_day").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # ranges put one or two folders into each task, and spread a large one over many
            self.table.commit(
                through_day.toordinal(),
                {
                    "counted": new.select("action_id", "action_month").repartitionByRange("action_month", "action_id"),
                    "deltas": deltas.repartitionByRange("loaded_day", "user_id"),
                    "features": added(self.current().unionByName(deltas.select("user_id", "features"))),
                },
                {"counted": "action_month", "deltas": "loaded_day"},
            )
        finally:
            deltas.unpersist()
            new.unpersist()
        return True


def upsert_user_activity_features(spark: SparkSession, base: str) -> DataFrame:
    """Count all loaded days of the event log in a fresh store; return the final vectors.

    The last day is offered once more, which must change nothing.
    """
    actions = read_table(spark, base, "user_actions", "action_id", "user_id", "action_type", "action_at", "loaded_at")
    store = ActivityFeatureStore(spark, fresh_dir(spark, "activity_features"))
    last = actions.agg(F.max(F.to_date("loaded_at"))).first()[0]
    if last is not None:
        store.apply(actions, last)
        store.apply(actions, last)
    return store.current()
