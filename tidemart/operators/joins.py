"""Joins with validity intervals, NOT IN semantics, collation and rosters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_interval(facts: DataFrame, spans: DataFrame, key: tuple[str, str], ts: str,
                  start: str = "start_time", end: str = "end_time", how: str = "inner",
                  open_end: bool = True) -> DataFrame:
    """Facts joined to spans of the same key with ``start <= ts <= end``.

    The equality on the key drives a hash or sort-merge join; the range is a
    residual condition, never a nested loop. A fact inside two spans comes
    out twice. With ``open_end`` a NULL end is unbounded.
    """
    fk, sk = key
    end_ok = F.col(f"__s.{end}").isNull() | (F.col(f"__f.{ts}") <= F.col(f"__s.{end}")) if open_end \
        else (F.col(f"__f.{ts}") <= F.col(f"__s.{end}"))
    cond = (F.col(f"__f.{fk}") == F.col(f"__s.{sk}")) & (F.col(f"__f.{ts}") >= F.col(f"__s.{start}")) & end_ok
    return facts.alias("__f").join(spans.alias("__s"), cond, how)


def join_outside_intervals(facts: DataFrame, spans: DataFrame, key: tuple[str, str], ts: str,
                           start: str = "start_time", end: str = "end_time") -> DataFrame:
    """Facts inside no span of their key (a span with a NULL end is no span)."""
    fk, sk = key
    s = spans.where(F.col(end).isNotNull() & F.col(start).isNotNull()).select(
        F.col(sk).alias("__k"), F.col(start).alias("__s"), F.col(end).alias("__e"))
    cond = (F.col(fk) == F.col("__k")) & (F.col(ts) >= F.col("__s")) & (F.col(ts) <= F.col("__e"))
    return facts.join(s, cond, "left_anti")


def lookup_valid_at(facts: DataFrame, history: DataFrame, key: str, day: str,
                    start: str = "start_date", end: str = "end_date",
                    take: Sequence[str] = ()) -> DataFrame:
    """Left join to the history row whose [start, end] holds the fact's day; unmatched facts stay."""
    h = history.select(F.col(key).alias("__hk"), F.col(start).alias("__hs"),
                       F.col(end).alias("__he"), *take)
    cond = (F.col(key) == F.col("__hk")) & (F.col(day) >= F.col("__hs")) & (F.col(day) <= F.col("__he"))
    return facts.join(h, cond, "left").drop("__hk", "__hs", "__he")


def join_not_in(df: DataFrame, excluded: DataFrame, key: str, ex_key: str | None = None) -> DataFrame:
    """SQL ``key NOT IN (excluded)``: a NULL in the list empties the result, NULL keys drop.

    Written as a keyed anti join plus a scalar count of NULLs in the list, so
    it needs neither the null-aware broadcast plan nor a nested loop, and it
    scales with the list.
    """
    ex_key = ex_key or key
    ex = excluded.select(F.col(ex_key).alias("__x"))
    nulls = ex.where(F.col("__x").isNull()).select(F.count(F.lit(1))).scalar()
    kept = df.where(F.col(key).isNotNull()).join(ex, F.col(key) == F.col("__x"), "left_anti")
    return kept.where(nulls == 0)


def join_anti(df: DataFrame, excluded: DataFrame, key: str, ex_key: str | None = None) -> DataFrame:
    """LEFT JOIN ... IS NULL: rows whose key is not among the excluded keys (NULL keys stay)."""
    ex_key = ex_key or key
    ex = excluded.select(F.col(ex_key).alias("__x")).where(F.col("__x").isNotNull())
    return df.join(ex, F.col(key) == F.col("__x"), "left_anti")


def join_collated(left: DataFrame, right: DataFrame, lkey: str, rkey: str, how: str = "left",
                  collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Key match ignoring case and accents."""
    cond = F.collate(F.col(lkey), collation) == F.collate(F.col(rkey), collation)
    return left.join(right, cond, how)


def lookup_roles(df: DataFrame, dim: DataFrame, dim_key: str, value: str,
                 roles: dict[str, str]) -> DataFrame:
    """One left join per role column, each adding the dimension's ``value`` under a new name."""
    out = df
    for col, alias in roles.items():
        d = dim.select(F.col(dim_key).alias(f"__{alias}_k"), F.col(value).alias(alias))
        out = out.join(d, F.col(col) == F.col(f"__{alias}_k"), "left").drop(f"__{alias}_k")
    return out


def lookup_override(df: DataFrame, overrides: DataFrame, keys: Sequence[str], value: str,
                    default: Column, out: str) -> DataFrame:
    """A keyed override (for example a per-day rate) replaces a default value."""
    o = overrides.select(*[F.col(k).alias(f"__o_{k}") for k in keys], F.col(value).alias("__o_v"))
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"__o_{k}")
        cond = c if cond is None else cond & c
    return (df.join(o, cond, "left").withColumn(out, F.coalesce(F.col("__o_v"), default))
            .drop(*[f"__o_{k}" for k in keys], "__o_v"))


def densify_roster(roster: DataFrame, metrics: DataFrame, key: str, fill: dict) -> DataFrame:
    """Every roster member appears, with the fill values where it has no metrics."""
    return roster.join(metrics, key, "left").fillna(fill)
