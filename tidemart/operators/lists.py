"""Generators over delimited lists and date ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_list(df: DataFrame, col: str, sep: str = ",",
                 pos: str = "pos", token: str = "token") -> DataFrame:
    """One row per token of a separated list: '' gives one empty token, NULL gives none."""
    return df.select("*", F.posexplode(F.split(F.col(col), sep)).alias(pos, token))


def map_id_list(df: DataFrame, col: str, dim: DataFrame, dim_key: str, dim_value: str,
                row_key: str, out: str, sep: str = ",") -> DataFrame:
    """Separated id list to the names of those ids, in list order.

    Unknown ids are kept as their text; an empty or NULL list gives NULL.
    The list is exploded, joined to the dimension on the id, and rebuilt
    per row with the original positions.
    """
    tokens = (df.select(row_key, F.posexplode(F.split(F.col(col), sep)).alias("__p", "__t"))
              .withColumn("__t", F.trim("__t")).where(F.col("__t") != ""))
    d = dim.select(F.col(dim_key).cast("string").alias("__t"), F.col(dim_value).alias("__v"))
    named = tokens.join(d, "__t", "left").withColumn("__v", F.coalesce("__v", "__t"))
    rebuilt = named.groupBy(row_key).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("__p", "__v"))),
                                 lambda s: s["__v"]), sep).alias(out))
    return df.join(rebuilt, row_key, "left")


def date_spine(keys: DataFrame, begin, end) -> DataFrame:
    """One ``[day, day + 1)`` row per key row and day from ``begin`` to ``end`` exclusive."""
    days = F.explode(F.sequence(F.lit(begin).cast("date"), F.date_sub(F.lit(end).cast("date"), 1)))
    return keys.select("*", days.alias("day")).withColumn("next_day", F.date_add("day", 1))


def map_id_lists(df: DataFrame, cols: dict[str, str], dim: DataFrame, dim_key: str, dim_value: str,
                 row_key: str, sep: str = ",") -> DataFrame:
    """Several id-list columns to name lists in one pass: ``cols`` maps list column to output name.

    All lists are stacked, exploded and joined to the dimension once, then
    rebuilt per row and list; unknown ids keep their text, empty or NULL
    lists give NULL.
    """
    stacked = df.select(row_key, F.explode(F.array(*[
        F.struct(F.lit(out).alias("__role"), F.col(c).alias("__ids")) for c, out in cols.items()])).alias("__s"))
    tokens = (stacked.select(row_key, F.col("__s.__role").alias("__role"),
                             F.posexplode(F.split(F.col("__s.__ids"), sep)).alias("__p", "__t"))
              .withColumn("__t", F.trim("__t")).where(F.col("__t") != ""))
    d = dim.select(F.col(dim_key).cast("string").alias("__t"), F.col(dim_value).alias("__v"))
    named = tokens.join(d, "__t", "left").withColumn("__v", F.coalesce("__v", "__t"))
    per_list = named.groupBy(row_key, "__role").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("__p", "__v"))),
                                 lambda s: s["__v"]), sep).alias("__names"))
    wide = per_list.groupBy(row_key).agg(*[
        F.max(F.when(F.col("__role") == out, F.col("__names"))).alias(out) for out in cols.values()])
    return df.join(wide, row_key, "left")
