"""Point sets built from other tables, and their three-segment fits.

* ``event_user_points``: per user, counts of five event types and the sum of
  finite values (6 dimensions).
* ``customer_value_points``: per customer, balance, order count and order
  total (3 dimensions; money summed exactly in cents).
* ``embedding_points``: 64-dimensional embedding vectors.
* ``line_measure_points``: the four order-line measures, no id, repeats kept.

Each fit seeds deterministically (first distinct vectors in id order, or the
smallest distinct vectors when there is no id) and uses ε = 10, at most 100
iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkcluster.functions.numbers import is_finite
from sparkcluster.operators import sampling
from sparkcluster.operators.fit import PointSet
from sparkcluster.sources.tables import read_table

EVENT_TYPES = ("click", "error", "purchase", "signup", "view")
"""Counted event types, in feature order."""

EPSILON = 10.0
MAX_ITER = 100


def event_user_points(spark: SparkSession, base: str) -> DataFrame:
    """(user_id, features) for every user of the event log.

    Rows are counted as they are, repeats included; a per-user partial
    aggregate absorbs hot users before the shuffle.
    """
    events = read_table(spark, base, "events", "user_id", "event_type", "value").where(F.col("user_id").isNotNull())
    counts = [F.sum(F.when(F.col("event_type") == t, 1.0).otherwise(0.0)) for t in EVENT_TYPES]
    value = F.sum(F.when(is_finite(F.col("value")), F.col("value")).otherwise(0.0))
    return events.groupBy("user_id").agg(F.array(*counts, value).alias("features"))


def customer_value_points(spark: SparkSession, base: str) -> DataFrame:
    """(c_custkey, features): balance, order count, order total.

    Orders are reduced to one row per customer before the join, so the join
    is customer-to-customer with no hot key; totals are rounded to the cent
    and summed as decimals, then turned into doubles.
    """
    cents = T.DecimalType(38, 2)
    orders = read_table(spark, base, "orders", "o_custkey", "o_totalprice")
    per_customer = orders.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.round(F.col("o_totalprice").cast(T.DecimalType(38, 10)), 2).cast(cents)).alias("total"),
    )
    customers = read_table(spark, base, "customer", "c_custkey", "c_acctbal").where(is_finite(F.col("c_acctbal")))
    joined = customers.join(per_customer, customers.c_custkey == per_customer.o_custkey, "left")
    features = F.array(
        F.col("c_acctbal").cast("double"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("double"),
        F.coalesce(F.col("total"), F.lit(0).cast(cents)).cast("double"),
    )
    return joined.select("c_custkey", features.alias("features"))


def embedding_points(spark: SparkSession, base: str, dim: int = 64) -> DataFrame:
    """(vec_id, features) for embeddings of exactly ``dim`` finite values."""
    emb = read_table(spark, base, "embeddings", "vec_id", "embedding")
    arr = F.col("embedding").cast(T.ArrayType(T.DoubleType()))
    ok = (F.size(arr) == dim) & F.forall(arr, lambda x: is_finite(x))
    return emb.where(F.coalesce(ok, F.lit(False))).select("vec_id", arr.alias("features"))


LINE_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def line_measure_points(spark: SparkSession, base: str) -> DataFrame:
    """(features) per order line with all four measures finite; no id."""
    lines = read_table(spark, base, "lineitem", *LINE_MEASURES)
    ok = F.lit(True)
    for c in LINE_MEASURES:
        ok = ok & is_finite(F.col(c).cast("double"))
    return lines.where(ok).select(F.array(*[F.col(c).cast("double") for c in LINE_MEASURES]).alias("features"))


def _fit_by_first_vectors(points: DataFrame, d: int, id_col: str, durable: bool) -> DataFrame:
    pts = PointSet(points, d, id_col=id_col, durable=durable)
    init = sampling.first_distinct_vectors(pts.with_features(), 3, id_col)
    if len(init) < 3:
        raise ValueError("fewer than 3 distinct vectors")
    return pts.fit(init, EPSILON, MAX_ITER).release().summary_df()


def segment_event_users(spark: SparkSession, base: str) -> DataFrame:
    """Three activity segments of the event log's users."""
    return _fit_by_first_vectors(event_user_points(spark, base), 6, "user_id", durable=True)


def segment_customers_by_value(spark: SparkSession, base: str) -> DataFrame:
    """Three value segments of customers."""
    return _fit_by_first_vectors(customer_value_points(spark, base), 3, "c_custkey", durable=True)


def segment_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Three groups of 64-dimensional embeddings."""
    return _fit_by_first_vectors(embedding_points(spark, base), 64, "vec_id", durable=False)


def segment_line_measures(spark: SparkSession, base: str) -> DataFrame:
    """Three groups of order lines, seeded by the three smallest distinct vectors."""
    pts = PointSet(line_measure_points(spark, base), len(LINE_MEASURES))
    init = sampling.smallest_distinct_vectors(pts.with_features(), 3)
    if len(init) < 3:
        raise ValueError("fewer than 3 distinct vectors")
    return pts.fit(init, EPSILON, MAX_ITER).release().summary_df()
