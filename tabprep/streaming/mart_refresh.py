"""Keep the customer feature mart current while the five input tables grow.

The five tables are read as Structured Streaming file sources and unioned into one
stream, so one micro-batch carries the new rows of every table and one
checkpoint tracks all source offsets. The state is three ordinary Parquet tables,
partitioned by micro-batch:

* ``accounts``: the buyer accounts that arrived;
* ``order_parts``: what the batch's rows say about each order, whichever table they come from;
* ``user_changes``: how the batch changed the totals of each user and region.

A micro-batch writes its accounts and order parts, finds the orders they touch, and compares
these orders with and without the batch's rows. An order counts once its own row and its
buyer's account are both there, in whatever order they arrive. The mart adds up
the changes per user and region and keeps the busiest regions, so rows of a region enter or
leave it by themselves.

A batch that is repeated after a failure writes its own partitions again and reads
only older ones, so no row is lost or counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.dates import date_span
from tabprep.functions.numeric import rescale_score
from tabprep.plans import marketplace as mkt
from tabprep.session import new_location
from tabprep.sources.tables import table_path

TABLES = ("ecom_users", "ecom_orders", "order_items", "order_payments", "order_reviews")
TABLE_TAG = "__table"
#: How facts about one order from several batches combine.
ORDER_FACTS = {"buyer_id": F.max, "order_status": F.max, "order_purchase_ts": F.max, "cost": F.sum, "scores": F.sum,
               "reviews": F.sum, "installments": F.max, "promo": F.max, "transfer": F.max}
#: How changes to one user's totals combine.
USER_TOTALS = {"first_order_ts": F.min, "last_order_ts": F.max, "total_orders": F.sum, "ratings": F.sum,
               "num_orders_with_rating": F.sum, "num_canceled_orders": F.sum, "costs": F.sum, "priced_orders": F.sum,
               "num_installment_orders": F.sum, "num_orders_with_promo": F.sum, "used_money_transfer": F.max,
               "used_installments": F.max}


def combined(df: DataFrame, keys: list[str], rules: Mapping) -> DataFrame:
    return df.groupBy(*keys).agg(*[rule(c).alias(c) for c, rule in rules.items()])


def order_parts(batch: DataFrame) -> DataFrame:
    """The facts about each order in rows of any of its four tables; columns of other tables are null."""
    early_transfer = (F.col("payment_type") == mkt.MONEY_TRANSFER) & F.col("payment_sequential").isin(1, 2)
    facts = batch.select(
        "order_id", "buyer_id", "order_status", "order_purchase_ts", (F.col("price") + F.col("delivery_cost")).alias("cost"),
        rescale_score(F.col("review_score")).cast("double").alias("scores"),
        F.col("review_score").isNotNull().cast("long").alias("reviews"), F.col("payment_installments").alias("installments"),
        (F.col("payment_type") == mkt.PROMO_CODE).cast("int").alias("promo"), early_transfer.cast("int").alias("transfer"))
    return combined(facts, ["order_id"], ORDER_FACTS)


def counted(parts: DataFrame, accounts: DataFrame, sign: int) -> DataFrame:
    """What each closed order with a known buyer adds to its user's totals, or takes away if ``sign`` is -1.

    Times and flags only ever grow towards their final value, so taking an order away leaves them.
    """
    orders = mkt.closed_orders(combined(parts, ["order_id"], ORDER_FACTS)).join(
        accounts.select("buyer_id", "user_id", "region"), "buyer_id")

    def number(condition: Column) -> Column:
        return sign * F.coalesce(condition, F.lit(False)).cast("long")

    paid = F.when(F.col("order_status") == mkt.DELIVERED, F.col("cost"))
    many = F.col("installments") > 1
    return orders.select(
        "user_id", "region", F.col("order_purchase_ts").alias("first_order_ts"), F.col("order_purchase_ts").alias("last_order_ts"),
        F.lit(sign).cast("long").alias("total_orders"), (sign * F.try_divide("scores", "reviews")).alias("ratings"),
        number(F.col("reviews") > 0).alias("num_orders_with_rating"),
        number(F.col("order_status") == mkt.CANCELLED).alias("num_canceled_orders"), (sign * paid).cast("decimal(38,2)").alias("costs"),
        number(paid.isNotNull()).alias("priced_orders"), number(many).alias("num_installment_orders"),
        number(F.col("promo") == 1).alias("num_orders_with_promo"), F.col("transfer").alias("used_money_transfer"),
        many.cast("int").alias("used_installments"))


class MartRefresh:
    """The state tables under ``state_dir``, which must be shared storage on a cluster, and the work of one micro-batch."""

    def __init__(self, spark: SparkSession, state_dir: str, k_regions: int = 3):
        self.spark = spark
        self.state_dir = state_dir
        self.k = k_regions

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.state_dir, name, f"batch={batch_id}"))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.state_dir, name))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Add the rows of one micro-batch to the state."""
        new, past = F.col("batch") == batch_id, F.col("batch") < batch_id
        self.write(batch.where(F.col(TABLE_TAG) == "ecom_users").select("buyer_id", "user_id", "region"), "accounts", batch_id)
        self.write(order_parts(batch.where(F.col(TABLE_TAG) != "ecom_users")), "order_parts", batch_id)
        accounts, parts = self.read("accounts").where(new | past), self.read("order_parts").where(new | past)
        # Orders with new rows, and earlier orders of new accounts.
        ids = parts.where(new).select("order_id").unionByName(
            parts.join(accounts.where(new).select("buyer_id"), "buyer_id", "left_semi").select("order_id")).distinct()
        touched = parts.join(ids, "order_id", "left_semi")
        changes = counted(touched, accounts, 1).unionByName(counted(touched.where(past), accounts.where(past), -1))
        self.write(combined(changes, ["user_id", "region"], USER_TOTALS), "user_changes", batch_id)

    def current_mart(self) -> DataFrame:
        """One row per user and region of the busiest regions, over all rows that have arrived."""
        totals = combined(self.read("user_changes"), ["user_id", "region"], USER_TOTALS).where("total_orders > 0")
        regions = totals.groupBy("region").agg(F.sum("total_orders").alias("__orders")).orderBy(
            F.col("__orders").desc(), F.col("region").asc_nulls_last()).limit(self.k)
        rows = totals.where(F.col("user_id").isNotNull()).join(F.broadcast(regions.select("region")), "region", "left_semi")
        return rows.withColumns({
            "lifetime": date_span(F.col("first_order_ts"), F.col("last_order_ts")),
            "avg_order_rating": F.try_divide("ratings", "num_orders_with_rating"),
            "canceled_orders_ratio": F.col("num_canceled_orders") / F.col("total_orders"),
            "total_order_costs": F.when(F.col("priced_orders") > 0, F.col("costs")).cast("decimal(38,2)"),
            "avg_order_cost": F.try_divide(F.col("costs").cast("double"), F.col("priced_orders")),
            "used_cancel": (F.col("num_canceled_orders") > 0).cast("int")}).select(*mkt.MART_COLUMNS)


def input_streams(spark: SparkSession, sources: Mapping[str, tuple[str, str]],
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The five tables as one tagged stream.

    ``sources`` maps each table to (folder, file-name glob) where its Parquet
    files land; new files are picked up as they appear.
    """
    streams = []
    for table in TABLES:
        folder, glob = sources[table]
        reader = spark.readStream.schema(mkt.INPUT_SCHEMAS[table]).option("pathGlobFilter", glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(reader.parquet(folder).withColumn(TABLE_TAG, F.lit(table)))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def run_refresh(spark: SparkSession, sources: Mapping[str, tuple[str, str]], state_dir: str,
                available_now: bool = True, max_files_per_trigger: int | None = None,
                processing_time: str | None = None):
    """Start (or resume) the refresh; with ``available_now`` it stops once caught up.

    Resuming with the same ``state_dir`` continues from the checkpointed
    source offsets.
    """
    refresh = MartRefresh(spark, state_dir)
    stream = input_streams(spark, sources, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(refresh.process)
              .option("checkpointLocation", os.path.join(state_dir, "checkpoint")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(), refresh


def table_files(spark: SparkSession, base_dir: str, table: str) -> tuple[str, str]:
    """Folder and file pattern of a stored table, which is one file or a folder of part files."""
    path = table_path(base_dir, table)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder = place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()
    return (path, "*.parquet") if folder else (base_dir, f"{table}.parquet")


def user_features_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the five tables under ``base_dir`` into a fresh incremental mart and return it."""
    sources = {t: table_files(spark, base_dir, t) for t in TABLES}
    state_dir = new_location(spark, "user_features_refresh")
    query, refresh = run_refresh(spark, sources, state_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return refresh.current_mart()
