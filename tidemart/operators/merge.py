"""Keyed merges: upserts, newer-wins merges, per-column merges and restatement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SRC = "__merge_src"
_RN = "__merge_rn"


def _cols(names: Sequence) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (add a unique tie-breaker for determinism).

    ``row_number() == 1`` lets Spark insert a window group limit before the
    shuffle, so each task sends at most one row per key it holds.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str],
           arrival: Sequence[Column] | None = None) -> DataFrame:
    """Insert or replace by key; the last arrival wins, NULL values included.

    ``changes`` may hold several rows per key; ``arrival`` orders them
    (latest first). Target rows whose key appears in the changes are dropped.
    """
    if arrival:
        changes = pick_per_key(changes, keys, list(arrival))
    else:
        changes = changes.dropDuplicates(list(keys))
    kept = target.join(changes.select(*keys), list(keys), "left_anti")
    return kept.unionByName(changes.select(*target.columns))


def upsert_if_newer(target: DataFrame | None, changes: DataFrame, keys: Sequence[str],
                    version: Sequence[Column], ties: str = "incoming") -> DataFrame:
    """Newer-wins merge: per key keep the row with the greatest version.

    ``version`` lists descending-priority columns (for example update time,
    then fetch time). A NULL version loses to any stored one. Rows tied on
    the whole version go to the incoming row (``ties="incoming"``), or, with
    ``ties="content"``, to the row greatest in its remaining columns, so the
    pick never depends on partitioning or on the order batches arrive in.
    Merging the same batch twice changes nothing.
    """
    incoming = changes.withColumn(_SRC, F.lit(1))
    if target is not None:
        incoming = target.select(*changes.columns).withColumn(_SRC, F.lit(0)).unionByName(incoming)
    named = {c for c in version if isinstance(c, str)}
    rest = [c for c in changes.columns if c not in keys and c not in named]
    order = [c.desc_nulls_last() if isinstance(c, Column) else F.col(c).desc_nulls_last() for c in version]
    by_content = [F.col(c).desc_nulls_last() for c in rest]
    order += by_content + [F.col(_SRC).desc()] if ties == "content" else [F.col(_SRC).desc()] + by_content
    return pick_per_key(incoming, keys, order).drop(_SRC)


def merge_columns(snapshots: DataFrame, keys: Sequence[str], seq: Column | str,
                  insert_only: Sequence[str]) -> DataFrame:
    """Collapse snapshots per key: ``insert_only`` columns keep the earliest value, the rest the latest.

    Both picks are aggregate functions (``min_by`` / ``max_by`` of a struct),
    so they combine map-side before the shuffle on the key. Earliest and
    latest are by ``seq``; the earliest value is kept even when it is NULL.
    """
    seq_col = F.col(seq) if isinstance(seq, str) else seq
    others = [c for c in snapshots.columns if c not in keys and c not in insert_only]
    agg = snapshots.groupBy(*keys).agg(
        F.min_by(F.struct(*insert_only), seq_col).alias("__first"),
        F.max_by(F.struct(*others), seq_col).alias("__last"),
    )
    return agg.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in insert_only],
                      *[F.col(f"__last.{c}").alias(c) for c in others])


def upsert_columns(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                   insert_only: Sequence[str], seq: str) -> DataFrame:
    """Merge changes into a stored table where ``insert_only`` columns are never overwritten."""
    stored = target.select(*changes.columns).withColumn("__rank", F.lit(0))
    new = changes.withColumn("__rank", F.lit(1))
    both = stored.unionByName(new)
    order = F.struct(F.col("__rank"), F.col(seq))
    return merge_columns(both, keys, order, insert_only).select(*changes.columns)


def replace_from(target: DataFrame, rebuilt: DataFrame, day: Column | str, day_col: str) -> DataFrame:
    """Restatement: keep stored rows before ``day``, take every row from ``day`` on from ``rebuilt``.

    A day that no longer has rows in ``rebuilt`` disappears.
    """
    d = F.lit(day) if not isinstance(day, Column) else day
    return target.where(F.col(day_col) < d).unionByName(rebuilt.where(F.col(day_col) >= d))


def update_where(df: DataFrame, predicate: Column, values: dict) -> DataFrame:
    """Conditional update of some columns on the rows matching ``predicate``."""
    return df.withColumns({
        c: F.when(predicate, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(c))
        for c, v in values.items()
    })
