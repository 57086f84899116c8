"""Warehouse copies of the platform's operational tables, kept current window by window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.functions.time import in_period
from tidemart.operators.merge import upsert
from tidemart.operators.relational import normalize_nulls
from tidemart.sources.tables import Tables
from tidemart.streaming.partitions import PartitionedTable, key_bucket
from tidemart.streaming.store import list_versions, write_version

PLATFORM_TABLES = ("accounts", "users", "suppliers", "supplier_classes", "handovers", "products", "product_edits", "links",
                   "reviews")


def change_time(table: DataFrame) -> str:
    """Column that tells when a row last changed; rows that are never edited only have a creation time."""
    return "updated_at" if "updated_at" in table.columns else "created_at"


def extract_changed(table: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows changed from ``start`` to ``end``, both included; the test reaches the scan. Rows without a time never match."""
    return table.where(in_period(change_time(table), start, end))


class PlatformCopies:
    """Copies keyed by each table's first column, with the raw extracts and the windows they came from.

    A window may be repeated at any time. A stopped run leaves its window open, so
    the next run starts from the same mark.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def _copy(self, name: str, schema: T.StructType) -> PartitionedTable:
        bucket = T.StructField("bucket", T.IntegerType())
        return PartitionedTable(self.spark, f"{self.root}/{name}/copy", T.StructType([*schema.fields, bucket]), "bucket")

    def mark(self, name: str) -> dt.datetime | None:
        """End of the latest window that was taken over from a table."""
        runs = list_versions(self.spark, f"{self.root}/{name}/windows", "run")
        if not runs:
            return None
        return self.spark.read.parquet(*[f"{self.root}/{name}/windows/run={r}" for r in runs]).agg(F.max("end")).first()[0]

    def sync(self, name: str, table: DataFrame, end: dt.datetime, start: dt.datetime | None = None) -> DataFrame:
        """Take over a table's changes up to ``end``, from ``start`` or else from the mark; returns the extracted rows.

        The extract is landed as it is. In the copy, an extracted row replaces the
        one with the same id as a whole, and empty text becomes NULL.
        """
        start = start or self.mark(name) or dt.datetime(1970, 1, 1)
        windows = f"{self.root}/{name}/windows"
        run = max(list_versions(self.spark, windows, "run"), default=0) + 1
        path = f"{self.root}/{name}/landed/window={start:%Y%m%dT%H%M%S%f}-{end:%Y%m%dT%H%M%S%f}"
        extract_changed(table, start, end).write.mode("overwrite").parquet(path)
        landed = self.spark.read.schema(table.schema).parquet(path)

        copy, key = self._copy(name, table.schema), table.columns[0]
        if copy.staged(run) is not None:  # a run stopped here: its partitions may be half replaced
            copy.publish(run)
        changes = normalize_nulls(landed, sentinels=("",)).withColumn("bucket", key_bucket(key, self.buckets))
        touched = [r.bucket for r in changes.select("bucket").distinct().collect()]
        latest = [F.col(change_time(table)).desc_nulls_last(), F.xxhash64(*table.columns)]
        copy.stage(run, upsert(copy.read(touched), changes, [key], latest))
        copy.publish(run)
        write_version(self.spark.createDataFrame([(start, end)], "start timestamp_ntz, end timestamp_ntz"), windows, "run", run)
        return landed

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The copy of a table."""
        return self._copy(name, schema).read().drop("bucket")

    def tables(self, root: str) -> Tables:
        """The raw tables of a folder with the copies in place of the operational ones, to build dimensions and reports on."""
        raw = Tables(self.spark, root)
        return Tables(self.spark, root, {name: self.read(name, raw[name].schema) for name in PLATFORM_TABLES})


def sync_platform(copies: PlatformCopies, source: Tables, end: dt.datetime, start: dt.datetime | None = None) -> DataFrame:
    """Sync all operational tables; one row per extracted row: its table, id and change time."""
    out = None
    for name in PLATFORM_TABLES:
        table = source[name]
        rows = copies.sync(name, table, end, start).select(
            F.lit(name).alias("table_name"), F.col(table.columns[0]).cast("string").alias("row_id"),
            F.col(change_time(table)).alias("changed_at"))
        out = rows if out is None else out.unionByName(rows)
    return out
