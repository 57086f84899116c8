"""Projection, cleaning, classification, ordering and set helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.operators.windows import rank_rows

# Column names that clash with SQL keywords get a suffix when conformed.
RESERVED = {"group": "group_s"}


def conform(df: DataFrame, renames: dict[str, str], schema: T.StructType) -> DataFrame:
    """Select, rename and type columns to ``schema``; text that does not parse becomes NULL."""
    renamed = df.withColumnsRenamed({**{k: v for k, v in RESERVED.items() if k in df.columns}, **renames})
    cols = []
    for f in schema.fields:
        if f.name in renamed.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return renamed.select(*cols)


def normalize_nulls(df: DataFrame, columns: Sequence[str] | None = None,
                    sentinels: Sequence[str] = ("", "-")) -> DataFrame:
    """Sentinel texts and floating NaN become NULL in the given (default: all) columns."""
    out = {}
    for f in df.schema.fields:
        if columns is not None and f.name not in columns:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            out[f.name] = F.when(~c.isin(*sentinels), c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out[f.name] = F.nanvl(c, F.lit(None).cast(f.dataType))
    return df.withColumns(out)


def classify(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """First matching rule wins; ``default`` when none matches."""
    out = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Row filter (comparison, BETWEEN, IN, IS NULL, LIKE, AND/OR); pushed down when it names raw columns."""
    return df.where(predicate)


def distinct_rows(df: DataFrame, keys: Sequence[str] | None = None, order: Sequence[Column] | None = None) -> DataFrame:
    """DISTINCT rows, or the first row per key under ``order`` (for example a row number)."""
    if keys is None:
        return df.distinct()
    from tidemart.operators.merge import pick_per_key
    return pick_per_key(df, keys, list(order or [F.lit(1)]))


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Multi-key sort with mixed directions."""
    return df.orderBy(*order)


def sort_pinned(df: DataFrame, col: str, first: Sequence[str] = (), last: Sequence[str] = (),
                then: Sequence[Column] = (), out: str = "position") -> DataFrame:
    """Named rows first (in the given order), named rows last, the rest by ``then``; adds a position."""
    prio = F.lit(len(first))
    for i, name in enumerate(first):
        prio = F.when(F.col(col) == name, F.lit(i)).otherwise(prio)
    for i, name in enumerate(last):
        prio = F.when(F.col(col) == name, F.lit(len(first) + 1 + i)).otherwise(prio)
    return rank_rows(df, [], [prio, *then, F.col(col)], out)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, padding absent columns with NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """Set union of frames."""
    return union_all(frames).distinct()
