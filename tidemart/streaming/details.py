"""Stored order tables that follow both order feeds without being rebuilt."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.functions.time import business_date
from tidemart.operators.merge import upsert
from tidemart.plans import details, ingest
from tidemart.sources.schemas import BROKER_FEED, ORDER_FEED
from tidemart.streaming.orders import run_available
from tidemart.streaming.partitions import BUCKETS, PartitionedTable, key_bucket
from tidemart.streaming.store import list_versions, write_version

FEEDS = {"sellers": (ORDER_FEED, ingest.flatten_seller_orders), "brokers": (BROKER_FEED, ingest.flatten_broker_orders)}
CLIP_FACTS = {"remix_order_fact": details.remix_order_fact, "commission_split_fact": details.commission_split_fact,
              "network_order_fact": details.network_order_fact}


class OrderTables:
    """Current seller and broker orders, and on request the detail tables made from them.

    All tables are partitioned by a hash of the order id. A batch reads and
    replaces only the partitions that hold its orders, and in the detail tables
    only the rows of orders that changed on either side.
    """

    def __init__(self, spark: SparkSession, root: str, exports: DataFrame | None = None, buckets: int = BUCKETS):
        """``exports`` are the conformed clip exports; without them only the current orders are kept."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.exports = exports
        self.buckets = buckets
        empty = {name: flatten(spark.createDataFrame([], schema)) for name, (schema, flatten) in FEEDS.items()}
        if exports is not None:
            detail = details.order_detail(empty["sellers"], empty["brokers"])
            empty["order_detail"] = detail
            empty |= {name: build(exports, detail) for name, build in CLIP_FACTS.items()}
        bucket = T.StructField("bucket", T.IntegerType())
        self.tables = {name: PartitionedTable(spark, f"{self.root}/{name}", T.StructType([*frame.schema.fields, bucket]), "bucket")
                       for name, frame in empty.items()}

    def read(self, name: str) -> DataFrame:
        """A stored table by its name."""
        return self.tables[name].read().drop("bucket")

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", key_bucket("o_id", self.buckets))

    def _stage(self, batch: int, changes: dict[str, DataFrame]) -> None:
        keys = self._bucketed(changes["sellers"].select("o_id").union(changes["brokers"].select("o_id")).distinct()).persist()
        try:
            touched = [r.bucket for r in keys.select("bucket").distinct().collect()]  # at most ``buckets`` numbers
            before, after = {}, {}
            for name, rows in changes.items():
                stored = self.tables[name].read(touched).drop("bucket")
                before[name] = stored.join(keys, "o_id", "left_semi")
                merged = self.tables[name].stage(batch, self._bucketed(ingest.merge_orders(stored, rows)))
                after[name] = merged.drop("bucket").join(keys, "o_id", "left_semi")
            times = [x.select("order_create_time") for x in (*before.values(), *after.values())]
            first = times[0].union(times[1]).union(times[2]).union(times[3]).agg(
                business_date(F.min("order_create_time")).alias("day"))
            if self.exports is not None:
                changed = details.order_detail(after["sellers"], after["brokers"])
                self._upsert("order_detail", batch, touched, changed)
                detail = self.tables["order_detail"].staged(batch).drop("bucket").join(keys, "o_id", "left_semi")
                for name, build in CLIP_FACTS.items():
                    self._upsert(name, batch, touched, build(self.exports, detail))
            write_version(first, f"{self.root}/days", "batch", batch)
        finally:
            keys.unpersist()

    def _upsert(self, name: str, batch: int, touched: list[int], rows: DataFrame) -> None:
        table = self.tables[name]
        table.stage(batch, upsert(table.read(touched), self._bucketed(rows), ["o_id"]))

    def merge(self, batch: int, sellers: DataFrame, brokers: DataFrame) -> dt.date | None:
        """Merge a batch of flattened order versions into all tables.

        Returns the earliest business day that its orders have or had before, None
        if they never had one. A batch may be repeated after a stop at any point.
        """
        if batch not in list_versions(self.spark, f"{self.root}/days", "batch"):
            self._stage(batch, {"sellers": sellers, "brokers": brokers})
        for table in self.tables.values():
            table.publish(batch)
        return self.spark.read.parquet(f"{self.root}/days/batch={batch}").first().day


def follow_orders(tables: OrderTables, order_stream: DataFrame, broker_stream: DataFrame, checkpoint: str,
                  after_batch=None) -> None:
    """Merge what both feeds hold now, a micro-batch at a time, then stop.

    ``after_batch(batch, day)`` runs once a batch is merged, with the day that
    :meth:`OrderTables.merge` returned.
    """
    columns = {"sellers": order_stream.columns, "brokers": broker_stream.columns}
    stream = (order_stream.withColumn("feed", F.lit("sellers"))
              .unionByName(broker_stream.withColumn("feed", F.lit("brokers")), allowMissingColumns=True))

    def per_batch(rows: DataFrame, batch: int) -> None:
        rows = rows.persist()
        try:
            if rows.isEmpty():
                return
            changes = {name: FEEDS[name][1](rows.where(F.col("feed") == name).select(*columns[name])) for name in FEEDS}
            day = tables.merge(batch, **changes)
        finally:
            rows.unpersist()
        if after_batch:
            after_batch(batch, day)
    run_available(stream, per_batch, checkpoint).awaitTermination()
