"""Stored tables of which a batch replaces only the partitions it concerns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.operators.merge import update_where
from tidemart.streaming.store import exists, list_versions, write_version

BUCKETS = 64


def key_bucket(key: str, buckets: int = BUCKETS) -> Column:
    """Partition of a key: rows with the same key always share one, and all partitions grow alike."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


class PartitionedTable:
    """A Parquet table partitioned by one column.

    A batch first writes its partitions aside and then overwrites those of the
    table with them. Spark replaces partitions one by one, so a stop can leave
    some old, some new and one missing: the batch that is run again finds its
    finished copy aside and only repeats the second step. Old copies are left
    for the storage's retention policy.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, by: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.by = by

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """The table, or only the files of some partitions."""
        if not exists(self.spark, f"{self.root}/table"):
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(f"{self.root}/table").select(*self.schema.names)
        return rows if partitions is None else rows.where(F.col(self.by).isin(list(partitions)))

    def stage(self, batch: int, rows: DataFrame) -> DataFrame:
        """Write the full new content of some partitions aside; returns it as read back."""
        path = write_version(rows.select(*self.schema.names), self.root, "staged", batch)
        return self.spark.read.schema(self.schema).parquet(path)

    def staged(self, batch: int) -> DataFrame | None:
        """What a batch wrote aside, if it finished doing so."""
        if batch not in list_versions(self.spark, self.root, "staged"):
            return None
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/staged={batch}")

    def publish(self, batch: int) -> None:
        """Overwrite the partitions of a batch; repeating it changes nothing.

        The copy is not shuffled again: a partition gets a file from each task that reads it.
        """
        (self.staged(batch).write.option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy(self.by).mode("overwrite").parquet(f"{self.root}/table"))

    def update_where(self, batch: int, predicate: Column, values: dict) -> list:
        """Set columns of the rows that match; partitions without such rows keep their files. Returns those changed."""
        if self.staged(batch) is None:
            rows = self.read()
            changed = [r[0] for r in rows.where(predicate).select(self.by).distinct().collect()]
            if not changed:
                return []
            self.stage(batch, update_where(self.read(changed), predicate, values))
        self.publish(batch)
        return sorted(r[0] for r in self.staged(batch).select(self.by).distinct().collect())
