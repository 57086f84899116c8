"""Dated ownership: which BD owned each supplier, and so each sold item, on each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.operators.merge import pick_per_key

# Sentinel bounds of open validity periods.
OPEN_START = dt.date(2000, 1, 1)
OPEN_END = dt.date(2099, 12, 31)


def supplier_ownership(handovers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Type-2 history of supplier owners built from the handover log and the current owner.

    Handover k closes period k for its outgoing owner, from handover k-1's
    date to the day before handover k. The current owner's period starts on
    the latest handover's date, whoever received it, and stays open.
    """
    h = handovers.select(
        F.trim(F.col("content")).try_cast("bigint").cast("string").alias("supplier_id"),
        "id", "handoff_id", "created_at",
    ).where(F.col("supplier_id").isNotNull())
    w = Window.partitionBy("supplier_id").orderBy("created_at", "id")
    periods = h.select(
        "supplier_id",
        F.row_number().over(w).cast("int").alias("period_no"),
        F.col("handoff_id").cast("string").alias("bd_id"),
        F.coalesce(F.to_date(F.lag("created_at").over(w)), F.lit(OPEN_START)).alias("start_date"),
        F.date_sub(F.to_date("created_at"), 1).alias("end_date"),
    )
    last = h.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("__n"),
                                        F.max("created_at").alias("__last"))
    current = (suppliers.where(F.col("commerce").isNotNull())
               .select(F.col("id").cast("string").alias("supplier_id"),
                       F.col("commerce").cast("string").alias("bd_id"))
               .join(last, "supplier_id", "left")
               .select("supplier_id",
                       (F.coalesce("__n", F.lit(0)) + 1).cast("int").alias("period_no"), "bd_id",
                       F.coalesce(F.to_date("__last"), F.lit(OPEN_START)).alias("start_date"),
                       F.lit(OPEN_END).alias("end_date")))
    return periods.unionByName(current)


def item_category_from_campaigns(campaign_items: DataFrame) -> DataFrame:
    """Category path of each item's latest campaign entry (latest start, then greatest campaign)."""
    c = campaign_items.select("item_id", "activity_id", "activity_begin_time", "category_path")
    latest = pick_per_key(c, ["item_id"], [F.col("activity_begin_time").desc_nulls_last(),
                                          F.col("activity_id").cast("bigint").desc_nulls_last()])
    return latest.select("item_id", F.nullif(F.col("category_path"), F.lit("")).alias("__campaign_path"))


def item_ownership(links: DataFrame, products: DataFrame, ownership: DataFrame, users: DataFrame,
                   campaign_items: DataFrame, categories: DataFrame,
                   manual_owners: DataFrame) -> DataFrame:
    """Dated product, category and BD of every sold item.

    ``links`` is the link fact; ``ownership`` the supplier ownership history;
    ``campaign_items`` the merged campaign items; ``categories`` and
    ``manual_owners`` the typed sheets.
    """
    approved = links.where((F.col("link_status") == "approved") & F.col("product_id").isNotNull())
    link = pick_per_key(approved, ["item_id"], [
        (F.col("by_anchor") == 0).desc_nulls_last(), F.col("created_at").desc_nulls_last(),
        F.col("link_id").cast("bigint").desc_nulls_last()])
    prod = products.select(F.col("id").cast("string").alias("product_id"),
                           F.col("name").alias("product_name"),
                           F.col("created_at").alias("product_submit_at"),
                           F.col("supplier_id").cast("string").alias("supplier_id"),
                           F.substring_index(F.col("class"), ",", -1).alias("__last_class"))
    base = link.select("item_id", "product_id").join(prod, "product_id", "left")

    names = F.broadcast(users.select(F.col("id").cast("string").alias("bd_id"),
                                     F.col("name").alias("bd_name")))
    periods = ownership.join(names, "bd_id", "left").select(
        "supplier_id", "start_date", "end_date", "bd_name")
    dated = base.join(periods, "supplier_id", "left").select(
        "item_id", "product_id", "product_name", "product_submit_at", "__last_class",
        F.coalesce("start_date", F.lit(OPEN_START)).alias("start_date"),
        F.coalesce("end_date", F.lit(OPEN_END)).alias("end_date"),
        "bd_name",
    ).withColumn("__has_period", F.lit(True))
    # A supplier with periods yields one row per period; with none, one open row.
    camp = item_category_from_campaigns(campaign_items)
    cats = categories.select(F.col("category_id").alias("__last_class"),
                             F.col("category_path").alias("__class_path"))
    with_cat = (dated.join(camp, "item_id", "left").join(cats, "__last_class", "left")
                .withColumn("item_category", F.coalesce("__campaign_path", "__class_path")))
    linked = with_cat.select("item_id", "start_date", "end_date", "product_id", "product_name",
                             "product_submit_at", "item_category", "bd_name")

    any_link = links.select("item_id").where(F.col("item_id").isNotNull()).distinct()
    manual = manual_owners.join(any_link, "item_id", "left_anti").select(
        "item_id", F.col("order_date").alias("start_date"), F.col("order_date").alias("end_date"),
        F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("string").alias("product_name"),
        F.lit(None).cast("timestamp_ntz").alias("product_submit_at"),
        F.lit(None).cast("string").alias("item_category"), "bd_name")
    return linked.unionByName(manual)
