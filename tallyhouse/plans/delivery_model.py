"""Learning from past deliveries how many days a new order will take.

Delivery times are skewed: a few take very long, and what slows a seller down
slows it down by a share rather than by days.  So the model adds up effects on the
logarithm of the days: of buyer and seller being in the same state, of the seller,
and of the route between their states.  An effect is the mean of what the ones
before it leave unexplained, drawn towards 0 where few orders speak for it, and 0
for a seller or route never seen.  Turned back into days, the sum is close to the
median, which a promise should go by.

The model is a handful of tables, made by grouping and read by joining, so it
learns from any number of orders and sellers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.relations import dated_orders, distinct_shoppers
from tallyhouse.sources.readers import tables
from tallyhouse.sources.store import latest, new_version, publish, source_tag, work_root

#: The days at the end that the model is tested on.
TEST_DAYS = 90

#: Orders without any effect that every seller and route is taken to have besides its own.
PRIOR_ORDERS = 20

#: What effects there are: table name and the columns that an effect belongs to.
EFFECTS = {"nearness": ("same_state",), "sellers": ("seller_id",), "routes": ("seller_state", "customer_state")}


def order_facts(spark: SparkSession, source) -> DataFrame:
    """Dated delivered orders with lines: what is known of them at purchase, and their days to receipt.

    An order of several sellers is taken as that of the smallest seller id.
    """
    t = tables(spark, source)
    sellers = t.order_lines.groupBy("order_id").agg(F.min("seller_id").alias("seller_id"))
    states = t.dedup(t.merchants.select("seller_id", "seller_state"))
    facts = (dated_orders(t, "customer_id").join(sellers, "order_id").join(states, "seller_id", "left")
             .join(distinct_shoppers(t, "customer_state"), "customer_id", "left"))
    # Missing states are a value of their own, so that joins find them.
    known = {c: F.coalesce(c, F.lit("")) for c in ("seller_state", "customer_state")}
    return facts.withColumns(known).select(
        "order_id", "seller_id", "seller_state", "customer_state",
        (F.col("seller_state") == F.col("customer_state")).alias("same_state"),
        F.to_date("order_purchase_timestamp").alias("purchased"),
        F.to_date("order_delivered_customer_date").alias("received"), F.col("days").alias("actual_days"))


def learn_effects(orders: DataFrame, folder: str) -> None:
    """Store the effects that ``orders`` show, one table for each kind, and the median days."""
    rest = orders.withColumn("rest", F.log1p(F.greatest("actual_days", F.lit(0)).cast("double")))
    orders.agg(F.median("actual_days").alias("median_days")).write.parquet(f"{folder}/median")
    for name, keys in EFFECTS.items():
        # The first effect has few values and takes up the overall mean, so it isn't drawn anywhere.
        prior = PRIOR_ORDERS if name != "nearness" else 0
        (rest.groupBy(*keys).agg((F.sum("rest") / (F.count(F.lit(1)) + prior)).alias("effect"))
         .write.parquet(f"{folder}/{name}"))
        rest = _with_effect(rest, folder, name).withColumn("rest", F.col("rest") - F.col("effect")).drop("effect")


def _with_effect(orders: DataFrame, folder: str, name: str) -> DataFrame:
    effects = orders.sparkSession.read.parquet(f"{folder}/{name}")
    return orders.join(effects, list(EFFECTS[name]), "left").withColumn("effect", F.coalesce("effect", F.lit(0.0)))


@dataclass(frozen=True)
class DeliveryModel:
    """A stored model; it predicts the days of any orders that have the columns of its effects."""

    folder: str

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_days``, never NULL or negative."""
        kept, total = orders.columns, F.lit(0.0)
        for name in EFFECTS:
            orders = _with_effect(orders, self.folder, name).withColumnRenamed("effect", f"effect_of_{name}")
            total = total + F.col(f"effect_of_{name}")
        return orders.select(*kept, F.greatest(F.expm1(total), F.lit(0.0)).alias("predicted_days"))

    def errors(self, spark: SparkSession) -> DataFrame:
        """One row: orders learned from and tested, and the mean absolute errors of the model and of the median."""
        return spark.read.parquet(f"{self.folder}/errors")


def _model_root(spark: SparkSession, source, root: str | None) -> str:
    return root or work_root(spark, "delivery-model", source_tag(source))


def saved_delivery_model(spark: SparkSession, source, root: str | None = None) -> DeliveryModel:
    """The model that ``predict_delivery_days`` last saved."""
    return DeliveryModel(latest(spark, _model_root(spark, source, root)))


def predict_delivery_days(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """Learn a model from orders received before the last 90 days and predict those purchased since.

    Returns order_id, actual_days and predicted_days.  The model is saved for later
    orders, with its error on these beside that of predicting the median.  Without
    orders to learn from nothing is predicted.
    """
    folder = new_version(_model_root(spark, source, root))
    order_facts(spark, source).write.parquet(f"{folder}/orders")
    facts = spark.read.parquet(f"{folder}/orders")
    start = F.date_sub(facts.agg(F.max("purchased")).scalar(), TEST_DAYS - 1)
    known = facts.where((F.col("purchased") < start) & (F.col("received") < start))
    learn_effects(known, folder)
    model = DeliveryModel(folder)
    learned = known.agg(F.count(F.lit(1))).scalar()
    tested = facts.where((F.col("purchased") >= start) & (learned > 0))
    model.predict(tested).select("order_id", "actual_days", "predicted_days").write.parquet(f"{folder}/predictions")
    predictions = spark.read.parquet(f"{folder}/predictions")
    median = spark.read.parquet(f"{folder}/median").scalar()
    (predictions.withColumn("median_days", median)
     .agg(F.count(F.lit(1)).alias("tested_orders"),
          F.avg(F.abs(F.col("predicted_days") - F.col("actual_days"))).alias("mean_error"),
          F.avg(F.abs(F.col("median_days") - F.col("actual_days"))).alias("median_error"))
     .withColumn("learned_orders", learned).write.parquet(f"{folder}/errors"))
    publish(spark, folder)
    return predictions
