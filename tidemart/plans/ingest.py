"""Landed feeds to keyed snapshots: seller orders, broker orders and campaign items.

Each feed holds several versions of a record, fetched repeatedly, late and
out of order. The snapshot keeps one row per key under a deterministic
newer-wins rule, so merging is idempotent and batch order does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.time import epoch_ms_to_local
from tidemart.functions.text import join_array
from tidemart.operators.merge import merge_columns, upsert_if_newer

# Constant share rate the marketplace reports on every seller order (per mille).
SHARE_RATE = 850

SELLER_COLUMNS = [
    "o_id", "account_id", "item_id", "item_title", "seller_id", "num", "commission_rate",
    "service_rate", "estimated_income", "service_income", "order_trade_amount",
    "settlement_amount", "cps_order_status", "send_status", "settlement_biz_type",
    "buyer_open_id", "share_rate", "create_time", "order_create_time", "update_time", "pay_time",
    "send_time", "recv_time", "settlement_success_time",
]

BROKER_COLUMNS = [
    "o_id", "activity_id", "promotion_id", "promotion_type", "item_id", "item_title",
    "cps_order_status", "send_status", "regimental_promotion_rate", "regimental_promotion_amount",
    "expend_regimental_settle_amount", "order_trade_amount", "settlement_amount",
    "order_create_time", "pay_time", "send_time", "recv_time", "settlement_success_time",
    "update_time",
]

CAMPAIGN_COLUMNS = [
    "activity_id", "item_id", "activity_title", "activity_type", "activity_status",
    "activity_begin_time", "activity_end_time", "contact", "item_title", "seller_id",
    "pre_activity_id", "category_path", "item_price", "item_commission_rate",
    "item_audit_status", "item_apply_time", "fetched_at",
]

# Version order of a landed record: the greatest update time wins, then the
# later fetch, then the further-advanced status; versions tied on all three
# are interchangeable, and the greatest title makes the pick reproducible.
ORDER_VERSION = ["update_time", "fetched_at", "cps_order_status", "item_title"]


def _id(c: str) -> Column:
    return F.col(c).cast("string")


def flatten_seller_orders(feed: DataFrame) -> DataFrame:
    """Seller order records to flat rows: first product lifted, epoch times made local.

    An empty or NULL product list gives NULL item columns; extra products are
    ignored. ``fetched_at`` is kept for the merge.
    """
    p = F.get(F.col("cps_order_product_view"), 0)
    return feed.select(
        _id("oid").alias("o_id"),
        _id("distributor_id").alias("account_id"),
        p["item_id"].cast("string").alias("item_id"),
        p["item_title"].alias("item_title"),
        p["seller_id"].cast("string").alias("seller_id"),
        p["num"].alias("num"),
        p["commission_rate"].alias("commission_rate"),
        p["service_rate"].alias("service_rate"),
        p["estimated_income"].alias("estimated_income"),
        p["service_income"].alias("service_income"),
        "order_trade_amount", "settlement_amount", "cps_order_status", "send_status",
        "settlement_biz_type", "buyer_open_id",
        F.lit(SHARE_RATE).alias("share_rate"),
        *[epoch_ms_to_local(c).alias(c) for c in (
            "create_time", "order_create_time", "update_time", "pay_time", "send_time",
            "recv_time", "settlement_success_time")],
        "fetched_at",
    )


def flatten_broker_orders(feed: DataFrame) -> DataFrame:
    """Broker order records to flat rows with text ids and local times."""
    return feed.select(
        _id("oid").alias("o_id"), _id("activity_id").alias("activity_id"),
        _id("promotion_id").alias("promotion_id"), "promotion_type",
        _id("item_id").alias("item_id"), "item_title", "cps_order_status", "send_status",
        "regimental_promotion_rate", "regimental_promotion_amount",
        "expend_regimental_settle_amount", "order_trade_amount", "settlement_amount",
        *[epoch_ms_to_local(c).alias(c) for c in (
            "order_create_time", "pay_time", "send_time", "recv_time",
            "settlement_success_time", "update_time")],
        "fetched_at",
    )


def merge_orders(snapshot: DataFrame | None, flat_changes: DataFrame) -> DataFrame:
    """Newer-wins merge of flattened order versions into a snapshot keyed by o_id.

    Works for seller and broker rows alike; both carry ``update_time``,
    ``fetched_at`` and ``cps_order_status``.
    """
    return upsert_if_newer(snapshot, flat_changes, ["o_id"], ORDER_VERSION, ties="content")


def seller_snapshot(feed: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """Current seller orders (one row per o_id) with ``fetched_at`` kept for later merges."""
    return merge_orders(snapshot, flatten_seller_orders(feed))


def broker_snapshot(feed: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """Current broker orders (one row per o_id) with ``fetched_at`` kept for later merges."""
    return merge_orders(snapshot, flatten_broker_orders(feed))


def flatten_campaign_items(items: DataFrame) -> DataFrame:
    """Campaign item snapshots with campaign fields lifted and the category path joined."""
    a = F.col("activity")
    return items.select(
        _id("activity_id").alias("activity_id"), _id("item_id").alias("item_id"),
        a["title"].alias("activity_title"), a["type"].alias("activity_type"),
        a["status"].alias("activity_status"),
        epoch_ms_to_local(a["begin_time"]).alias("activity_begin_time"),
        epoch_ms_to_local(a["end_time"]).alias("activity_end_time"),
        a["contact"].alias("contact"),
        "item_title", _id("seller_id").alias("seller_id"),
        _id("pre_activity_id").alias("pre_activity_id"),
        join_array(F.col("category_names"), ">").alias("category_path"),
        "item_price", "item_commission_rate", "item_audit_status",
        epoch_ms_to_local("item_apply_time").alias("item_apply_time"),
        "fetched_at",
    )


CAMPAIGN_INSERT_ONLY = ["item_title", "seller_id", "pre_activity_id"]


def merge_campaign_items(items: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per (activity_id, item_id); title, seller and previous campaign keep their first value."""
    flat = flatten_campaign_items(items).withColumn("__seq", F.struct(F.lit(1), F.col("fetched_at")))
    if stored is not None:
        flat = stored.select(*CAMPAIGN_COLUMNS).withColumn(
            "__seq", F.struct(F.lit(0), F.col("fetched_at"))).unionByName(flat)
    merged = merge_columns(flat, ["activity_id", "item_id"], "__seq", CAMPAIGN_INSERT_ONLY)
    return merged.select(*CAMPAIGN_COLUMNS)
