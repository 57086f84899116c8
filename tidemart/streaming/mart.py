"""Keeping daily marts right as old orders change: merge, restate from the earliest touched day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.plans.warehouse import Warehouse
from tidemart.sources.tables import Tables
from tidemart.streaming.details import CLIP_FACTS, OrderTables, follow_orders
from tidemart.streaming.partitions import BUCKETS
from tidemart.streaming.store import list_versions, write_version


class DailyMartStore:
    """A daily mart as ``order_date`` partitions plus a versioned list of live days.

    Restating days from D overwrites the partitions of the rebuilt days; a
    day that lost all its rows is dropped from the live-day list, so readers
    never see it although its old files remain. The live-day list is one row
    per day, small enough to broadcast whatever the order volume.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data = f"{self.root}/data"
        self.days = f"{self.root}/days"

    def live_days(self, before_version: int | None = None) -> DataFrame | None:
        versions = list_versions(self.spark, self.days, "v")
        if before_version is not None:
            versions = [v for v in versions if v < before_version]
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.days}/v={versions[-1]}")

    def restate(self, full: DataFrame, from_day: dt.date | None, version: int) -> None:
        """Replace every day from ``from_day`` on, and undated rows, by those of ``full``; without a day only the latter."""
        from_day = from_day or dt.date.max
        rebuilt = full.where((F.col("order_date") >= F.lit(from_day)) | F.col("order_date").isNull()).persist()
        try:
            # Rows of a day meet in one task first: else every task writes a small file for every day.
            (rebuilt.hint("rebalance", "order_date").write.option("partitionOverwriteMode", "dynamic")
             .partitionBy("order_date").mode("overwrite").parquet(self.data))
            new_days = rebuilt.select("order_date").distinct()
            prev = self.live_days(before_version=version)
            if prev is not None:
                kept = prev.where(F.col("order_date") < F.lit(from_day))
                new_days = kept.unionByName(new_days).distinct()
            write_version(new_days.coalesce(1), self.days, "v", version)
        finally:
            rebuilt.unpersist()

    def read(self, schema: T.StructType) -> DataFrame:
        days = self.live_days()
        if days is None:
            return self.spark.createDataFrame([], schema)
        data = self.spark.read.schema(schema).parquet(self.data)
        cond = data["order_date"].eqNullSafe(days["order_date"])
        return data.join(F.broadcast(days), cond, "left_semi").select(*schema.names)


# What the daily mart joins to the orders; a run computes it once, for all its batches.
MART_INPUTS = ("account_dim", "rate_overrides", "item_ownership", "clip_order_ids")


def refresh_daily_mart(spark: SparkSession, root: str, order_stream: DataFrame, broker_stream: DataFrame,
                       state: str, checkpoint: str, as_of: dt.date, buckets: int = BUCKETS) -> DailyMartStore:
    """Merge both order feeds per micro-batch and restate the mart from the earliest business day concerned.

    That is the earliest day of the batch's orders as they are now or as they
    were before, so an order that moves leaves its old day.

    ``root`` holds the other (batch) inputs: accounts, users, links, products,
    suppliers, handovers, campaign items and sheet grids.
    """
    orders = OrderTables(spark, f"{state}/orders", buckets=buckets)
    mart = DailyMartStore(spark, f"{state}/mart")
    tables = Tables(spark, root)
    others = Warehouse(spark, root, as_of, tables=tables, materialize=frozenset(MART_INPUTS))

    def restate(batch: int, day: dt.date | None) -> None:
        w = Warehouse(spark, root, as_of, tables=tables, overrides={
            "seller_snapshot": orders.read("sellers"), "broker_snapshot": orders.read("brokers"),
            **{name: getattr(others, name) for name in MART_INPUTS}})
        mart.restate(w.daily_sales, day, batch)
    follow_orders(orders, order_stream, broker_stream, checkpoint, restate)
    return mart


CLIP_MARTS = ("clip_editor_daily", "clip_remix_daily", "clip_network_daily")


def refresh_clip_marts(spark: SparkSession, root: str, order_stream: DataFrame, broker_stream: DataFrame,
                       state: str, checkpoint: str, as_of: dt.date, buckets: int = BUCKETS) -> dict[str, DailyMartStore]:
    """As :func:`refresh_daily_mart`, for the three clip marts, which start from stored order details.

    ``root`` holds the sheet grids and clip exports.
    """
    tables = Tables(spark, root)
    sheets = Warehouse(spark, root, as_of, tables=tables, materialize=frozenset({"exports", "sheet_rows"}))
    orders = OrderTables(spark, f"{state}/orders", sheets.exports, buckets)
    marts = {name: DailyMartStore(spark, f"{state}/{name}") for name in CLIP_MARTS}

    def restate(batch: int, day: dt.date | None) -> None:
        stored = {name: orders.read(name) for name in ("order_detail", *CLIP_FACTS)}
        w = Warehouse(spark, root, as_of, tables=tables, overrides={
            **stored, "broker_snapshot": orders.read("brokers"), "sheet_rows": sheets.sheet_rows})
        for name, mart in marts.items():
            mart.restate(getattr(w, name), day, batch)
    follow_orders(orders, order_stream, broker_stream, checkpoint, restate)
    return marts


def daily_schema(spark: SparkSession, root: str, as_of: dt.date) -> T.StructType:
    return Warehouse(spark, root, as_of).daily_sales.schema
