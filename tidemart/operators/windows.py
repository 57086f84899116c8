"""Window operators: event numbering, previous events, running sums, rankings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.operators.merge import pick_per_key  # re-exported
from tidemart.session import scratch_path


def number_events(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  first: str = "n_from_start", last: str = "n_from_end") -> DataFrame:
    """Attempt number from the start and from the end of each key's events."""
    w = Window.partitionBy(*keys).orderBy(*order)
    wall = Window.partitionBy(*keys)
    return (df.withColumn(first, F.row_number().over(w))
            .withColumn(last, F.count(F.lit(1)).over(wall) - F.col(first) + 1))


def previous_event(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   cols: dict[str, str]) -> DataFrame:
    """Adds the previous event's value of each column (``lag``), NULL for the first."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({alias: F.lag(F.col(c)).over(w) for c, alias in cols.items()})


def running_sum(df: DataFrame, keys: Sequence[str], order: str, col: str, out: str) -> DataFrame:
    """Cumulative sum including peers (rows with an equal order value)."""
    w = (Window.partitionBy(*keys).orderBy(F.col(order))
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.sum(col).over(w))


def partition_total(df: DataFrame, keys: Sequence[str], measure: Column, out: str) -> DataFrame:
    """Whole-partition aggregate of ``measure`` on every row."""
    return df.withColumn(out, measure.over(Window.partitionBy(*keys)))


def rank_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], out: str = "position") -> DataFrame:
    """Position of every row under ``order``, from 1, per group of ``keys`` or overall.

    The rows are sorted over the whole cluster and written once with their place
    in their own part of the sort. Only the parts' sizes, one number each, then go
    to the driver: a row's number is its place plus the sizes of the parts before.
    No task ever holds all rows, nor all rows of a group.
    """
    path = scratch_path(df.sparkSession, "ranked")
    df.orderBy(*keys, *order).withColumn("__id", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    part, place = F.shiftright("__id", 33), F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = {r.part: r.n for r in rows.groupBy(part.cast("int").alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    before = [0, *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0)))]
    number = F.get(F.array(*map(F.lit, before)).cast("array<bigint>"), part.cast("int")) + place + 1
    rows = rows.withColumn("__n", number).drop("__id")
    if not keys:
        return rows.withColumnRenamed("__n", out)
    firsts = rows.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]).agg(F.min("__n").alias("__first"))
    same = [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)]
    return rows.join(firsts, reduce(Column.__and__, same)).select(*df.columns, (F.col("__n") - F.col("__first") + 1).alias(out))


def dominant_value(df: DataFrame, keys: Sequence[str], values: Sequence[str], weight: Column,
                   tie: Sequence[Column]) -> DataFrame:
    """The value combination with the largest summed weight per key.

    The weights are summed per (keys, values) first, so only one row per
    combination reaches the top-1 window.
    """
    sums = df.groupBy(*keys, *values).agg(F.sum(weight).alias("__w"))
    return pick_per_key(sums, keys, [F.col("__w").desc()] + list(tie)).drop("__w")


__all__ = ["pick_per_key", "number_events", "previous_event", "running_sum", "partition_total",
           "rank_rows", "dominant_value"]
