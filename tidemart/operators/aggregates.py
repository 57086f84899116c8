"""Aggregations: totals rows, ratio recomputation, ordered concatenation, bands, roll-ups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_all(df: DataFrame, measures: dict[str, Column], zero: dict | None = None) -> DataFrame:
    """One-row aggregate, even for empty input; ``zero`` replaces NULL sums."""
    out = df.agg(*[m.alias(n) for n, m in measures.items()])
    return out.fillna(zero) if zero else out


def with_total_row(detail: DataFrame, keys: Sequence[str], measures: dict[str, Column],
                   derived: dict[str, Column] | None = None, flag: str = "is_total",
                   combine: dict | None = None) -> DataFrame:
    """Detail rows per ``keys`` plus one grand-total row, ratios recomputed on both.

    The total re-aggregates the per-key rows (``combine`` gives each
    measure's rule, sum by default; use ``F.min`` for a minimum), so the
    detail is aggregated once and the total costs a pass over the small
    per-key result. It exists, with NULL sums, even when no detail row does.
    ``flag`` tells the total apart even when a key is NULL.
    """
    combine = combine or {}
    per_key = detail.groupBy(*keys).agg(*[m.alias(n) for n, m in measures.items()])
    total = per_key.agg(*[combine.get(n, F.sum)(F.col(n)).alias(n) for n in measures])
    for k in keys:
        total = total.withColumn(k, F.lit(None).cast(per_key.schema[k].dataType))
    out = (per_key.withColumn(flag, F.lit(False))
           .unionByName(total.withColumn(flag, F.lit(True)).select(*per_key.columns, flag)))
    if derived:
        out = out.withColumns(derived)
    return out


def concat_group(df: DataFrame, keys: Sequence[str], col: str, sep: str = ",",
                 distinct: bool = True, out: str | None = None) -> DataFrame:
    """GROUP_CONCAT with a sorted result; NULLs are skipped."""
    values = F.collect_set(col) if distinct else F.collect_list(col)
    return df.groupBy(*keys).agg(F.array_join(F.array_sort(values), sep).alias(out or col))


def band_counts(df: DataFrame, col: str, bands: Sequence[tuple[str, Column]]) -> DataFrame:
    """Counts per value band, one row per band, zero when empty."""
    counts = df.agg(*[F.count_if(cond).alias(f"__b{i}") for i, (_, cond) in enumerate(bands)])
    stack = ", ".join(f"'{name}', __b{i}" for i, (name, _) in enumerate(bands))
    return counts.selectExpr(f"stack({len(bands)}, {stack}) as (band, row_count)")


def align_measures(frames: Sequence[DataFrame], keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Stack frames that carry different measures, zero-pad and regroup per key."""
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])


def rollup_levels(df: DataFrame, levels: Sequence[str], measures: dict[str, Column],
                  names: Sequence[str]) -> DataFrame:
    """ROLLUP over ``levels`` with a ``level`` column naming each grouping.

    ``names`` gives the level name from the finest grouping to the grand total.
    """
    out = df.rollup(*levels).agg(*[m.alias(n) for n, m in measures.items()],
                                 F.grouping_id().alias("__gid"))
    n = len(levels)
    level = None
    for depth in range(n + 1):
        gid = (1 << depth) - 1
        expr = F.when(F.col("__gid") == gid, F.lit(names[depth]))
        level = expr if level is None else level.when(F.col("__gid") == gid, F.lit(names[depth]))
    return out.withColumn("level", level).drop("__gid")


def ratio_of_sums(df: DataFrame, keys: Sequence[str], sums: Sequence[str],
                  ratios: dict[str, tuple[str, str]]) -> DataFrame:
    """Sums to a coarser grain, then each ratio recomputed from the sums (NULL on a 0 divisor)."""
    from tidemart.functions.numeric import safe_ratio
    g = df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    return g.withColumns({name: safe_ratio(num, den) for name, (num, den) in ratios.items()})


def having(df: DataFrame, keys: Sequence[str], measures: dict[str, Column], predicate: Column) -> DataFrame:
    """Aggregate, then filter on the aggregate aliases."""
    return df.groupBy(*keys).agg(*[m.alias(n) for n, m in measures.items()]).where(predicate)


def period_and_lifetime(df: DataFrame, keys: Sequence[str], in_period: Column,
                        measures: dict[str, Column]) -> DataFrame:
    """Period and all-time versions of each measure in one scan (``period_<name>``, ``lifetime_<name>``)."""
    aggs = []
    for name, value in measures.items():
        aggs.append(F.sum(F.when(in_period, value)).alias(f"period_{name}"))
        aggs.append(F.sum(value).alias(f"lifetime_{name}"))
    return df.groupBy(*keys).agg(*aggs)


def join_totals(*one_row_frames: DataFrame) -> DataFrame:
    """Put several one-row aggregates side by side without a cross join.

    Each frame is stacked with NULLs for the other frames' columns and one
    final aggregate takes the single value of every column.
    """
    stacked = one_row_frames[0]
    for f in one_row_frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
