"""Exactly-once ingest of export drops with a ledger of processed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.sources import grids
from tidemart.streaming.store import list_versions, write_version


class ExportIngest:
    """Conformed export table kept current from newly dropped files.

    Each run finds files not yet in the ledger, conforms only their rows and
    appends them to the table under the run's number; only then is the run
    recorded in the ledger. A run stopped before its ledger entry is simply
    redone and replaces its own rows, so no file is skipped or counted twice.
    Readers take each order's latest drop over the finished runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger = f"{self.root}/ledger"
        self.table = f"{self.root}/table"

    def last_run(self) -> int | None:
        v = list_versions(self.spark, self.ledger, "run")
        return v[-1] if v else None

    def processed_files(self) -> DataFrame | None:
        """Files of the finished runs; a run stopped while its ledger entry was written does not count."""
        runs = list_versions(self.spark, self.ledger, "run")
        if not runs:
            return None
        return self.spark.read.parquet(*[f"{self.ledger}/run={r}" for r in runs]).select("file_path")

    def stored(self) -> DataFrame | None:
        runs = list_versions(self.spark, self.ledger, "run")
        if not runs:
            return None
        return self.spark.read.parquet(*[f"{self.table}/run={r}" for r in runs])

    def run(self, grid: DataFrame, available: Column | None = None) -> int:
        """Process every export file of ``grid`` (matching ``available``) not yet loaded; returns new files."""
        drops = grids.drop_files(grid)
        if available is not None:
            drops = drops.where(available)
        files = drops.select("file_path").distinct()
        done = self.processed_files()
        if done is not None:
            files = files.join(done, "file_path", "left_anti")
        files = files.persist()
        try:
            n = files.count()
            if n == 0:
                return 0
            rows = grid.join(files, "file_path", "left_semi")
            typed = grids.typed_exports(rows)
            run = (self.last_run() or 0) + 1
            write_version(grids.latest_exports(typed, keep_order=True), self.table, "run", run)
            write_version(files.withColumn("run", F.lit(run)).drop("run"), self.ledger, "run", run)
            return n
        finally:
            files.unpersist()

    def read(self) -> DataFrame:
        table = self.stored()
        if table is None:
            return grids.latest_exports(grids.typed_exports(self.spark.createDataFrame([], grids.GRID_SCHEMA)))
        return grids.latest_exports(table)
