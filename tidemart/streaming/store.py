"""Keyed change logs and versioned folders on plain Parquet.

No table format with MERGE is assumed. A ``KeyedLog`` stores each
micro-batch's rows in its own folder (``delta/batch=<id>``) and an optional
compacted base; the current state is the newer-wins merge of the base and
every later delta. Writing a batch only touches that batch's folder, a
replayed batch overwrites its own folder with the same rows, and the merge
is order-independent, so a restart can never lose or double a row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    p, fs = _fs(spark, path)
    return fs.exists(p)


def list_versions(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Integer versions of the ``<prefix>=<n>`` folders below ``root`` that hold a finished write."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            done = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                try:
                    out.append(int(name.split("=", 1)[1]))
                except ValueError:
                    pass
    return sorted(out)


def write_version(df: DataFrame, root: str, prefix: str, version: int, fmt: str = "parquet") -> str:
    """Write ``df`` as version ``version`` (overwriting a partial or replayed write of that version)."""
    path = f"{root}/{prefix}={version}"
    df.write.mode("overwrite").option("compression", "zstd").format(fmt).save(path)
    return path


class KeyedLog:
    """A keyed table kept as a base plus per-batch deltas, merged newer-wins on read."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str],
                 merge: Callable[[DataFrame | None, DataFrame], DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.merge = merge

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Store one batch's rows (merged within the batch) under its batch id.

        A stream only ever replays its latest batch. An earlier id means that a
        new checkpoint was given to existing state, whose rows it would replace.
        """
        latest = max([*self.deltas(), -1 if self.base_version() is None else self.base_version()], default=-1)
        if batch_id < latest:
            raise ValueError(f"batch {batch_id} is older than stored batch {latest} in {self.root}: "
                             "use the stream's own checkpoint or a new state folder")
        write_version(self.merge(None, rows), f"{self.root}/delta", "batch", batch_id)

    def base_version(self, before: int | None = None) -> int | None:
        v = [x for x in list_versions(self.spark, f"{self.root}/base", "v") if before is None or x < before]
        return v[-1] if v else None

    def deltas(self) -> list[int]:
        return list_versions(self.spark, f"{self.root}/delta", "batch")

    def read(self, before: int | None = None) -> DataFrame:
        """State now, or before a batch: newer-wins merge of the latest base and every later delta."""
        base_v = self.base_version(before)
        parts = []
        if base_v is not None:
            parts.append(self.spark.read.schema(self.schema).parquet(f"{self.root}/base/v={base_v}"))
        for b in self.deltas():
            if (base_v is None or b > base_v) and (before is None or b < before):
                parts.append(self.spark.read.schema(self.schema).parquet(f"{self.root}/delta/batch={b}"))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return self.merge(None, rows)

    def compact(self) -> int | None:
        """Fold every delta into a new base named after the last delta; readers switch to it atomically."""
        d = self.deltas()
        if not d:
            return self.base_version()
        write_version(self.read(), f"{self.root}/base", "v", d[-1])
        return d[-1]

    def compact_if_due(self, every: int) -> None:
        """Compact when at least ``every`` deltas sit on top of the base."""
        base_v = self.base_version()
        pending = [d for d in self.deltas() if base_v is None or d > base_v]
        if every and len(pending) >= every:
            self.compact()
