"""Reading the raw tables of one warehouse folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tidemart.sources.schemas import RAW


def scan_table(spark: SparkSession, path: str, schema=None, columns: list[str] | None = None,
               predicate: Column | str | None = None) -> DataFrame:
    """Parameterised table read: declared schema, then projection and filter.

    Both the projection and the predicate are plain DataFrame operations, so
    Catalyst prunes the Parquet columns and pushes the filter into the scan.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if predicate is not None:
        df = df.where(predicate)
    if columns:
        df = df.select(*columns)
    return df


class Tables:
    """Lazy accessor for the raw tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str, instead: dict[str, DataFrame] | None = None):
        """``instead`` gives tables that are kept elsewhere."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = dict(instead or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.path(name), RAW.get(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        return self[name]
