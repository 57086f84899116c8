"""Dimensions: accounts, users, suppliers, products, reviews, links and campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions import codes as C
from tidemart.functions.codes import decode
from tidemart.functions.numeric import scale_units
from tidemart.functions.text import json_list_nonempty, split_first
from tidemart.operators.joins import lookup_roles


def _users_by_id(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("__uid"), F.col("name").alias("__uname"))


def account_dim(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Selling accounts with anchor, decoded line and statuses, rates and four staff names.

    Accounts and users are small, fixed-size tables, so the staff lookups are
    broadcast.
    """
    names = F.broadcast(users.select("id", "name"))
    out = lookup_roles(accounts, names, "id", "name", {
        "group_leader": "leader_name", "specific_bd": "bd_name", "specific_op": "op_name",
        "other_commission_belong": "other_belong_name"})
    return out.select(
        F.col("account_id").cast("string").alias("account_id"), "open_id",
        decode("account_status", C.ACCOUNT_STATUS).alias("account_status_label"),
        F.col("anchor_id").cast("string").alias("anchor_id"), "anchor_name",
        decode("anchor_status", C.ANCHOR_STATUS).alias("anchor_status_label"),
        "line", decode("line", C.LINE).alias("line_label"),
        "leader_name", "bd_name", "op_name", "other_belong_name",
        "anchor_commission_rate", "organization_commission_rate", "other_commission_rate",
        "updated_at",
    )


def user_dim(users: DataFrame) -> DataFrame:
    """Users with decoded status; the contact number is not carried."""
    return users.select(
        F.col("id").cast("string").alias("user_id"), "name", "role",
        decode("status", C.USER_STATUS).alias("status_label"), "created_at", "updated_at")


def supplier_dim(suppliers: DataFrame, users: DataFrame) -> DataFrame:
    """Suppliers with decoded status, contact user, BD owner and contract flag."""
    names = F.broadcast(users.select("id", "name"))
    out = lookup_roles(suppliers, names, "id", "name",
                       {"user_id": "contact_name", "commerce": "bd_name"})
    return out.select(
        F.col("id").cast("string").alias("supplier_id"), F.col("name").alias("supplier_name"),
        "type", "status", decode("status", C.SUPPLIER_STATUS).alias("status_label"),
        "contact_name", F.col("commerce").cast("string").alias("bd_id"), "bd_name",
        json_list_nonempty("contract").alias("has_contract"), "created_at", "updated_at",
    )


def bd_product_dim(products: DataFrame) -> DataFrame:
    """BD-sourced products (by_anchor 0) with decoded status and first class token."""
    return products.where(F.col("by_anchor") == 0).select(
        F.col("id").cast("string").alias("product_id"), "name", "brand",
        F.col("supplier_id").cast("string").alias("supplier_id"),
        F.col("user_id").cast("string").alias("user_id"), "class",
        split_first("class").alias("first_class"), "status",
        decode("status", C.PRODUCT_STATUS).alias("status_label"), "is_sale", "is_white",
        "settle_way", "price_sale", "com_ratio", "created_at", "updated_at", "reviewed_at",
    )


def anchor_product_dim(products: DataFrame) -> DataFrame:
    """Anchor-sourced products (by_anchor 1) with decoded status and anchor."""
    return products.where(F.col("by_anchor") == 1).select(
        F.col("id").cast("string").alias("product_id"), "name", "anchor",
        F.col("user_id").cast("string").alias("user_id"), split_first("class").alias("first_class"),
        "status", decode("status", C.PRODUCT_STATUS).alias("status_label"), "is_sale",
        "price_sale", "com_ratio", "created_at", "updated_at",
    )


def review_fact(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Review events, deleted ones included, with decoded audit type, action, result and reviewer."""
    u = F.broadcast(_users_by_id(users))
    return reviews.join(u, F.col("user_id") == F.col("__uid"), "left").select(
        F.col("id").cast("string").alias("review_id"), "target",
        F.col("target_id").cast("string").alias("target_id"),
        F.when(F.col("special") == 1, "special").otherwise("regular").alias("audit_type"),
        "act", decode("act", C.REVIEW_ACT).alias("act_label"),
        "result", decode("result", C.REVIEW_RESULT).alias("result_label"),
        F.coalesce("__uname", F.lit("unknown")).alias("reviewer_name"),
        "advice", "deny_type_1", "status", "created_at",
    )


def link_fact(links: DataFrame) -> DataFrame:
    """Item-to-product links: the product comes from the link (anchor side) or its selection (BD side)."""
    sel = F.col("selection")
    return links.select(
        F.col("id").cast("string").alias("link_id"), F.col("item_id").cast("string").alias("item_id"),
        F.col("activity_id").cast("string").alias("activity_id"),
        F.when(F.col("by_anchor") == 1, F.col("product_id")).otherwise(sel["product_id"])
        .cast("string").alias("product_id"),
        "by_anchor", decode("status", C.LINK_STATUS).alias("link_status"),
        sel["settle"].alias("settle"), "created_at", "updated_at",
    )


def campaign_dim(campaign_items: DataFrame) -> DataFrame:
    """One row per campaign from its latest snapshot, type and status decoded."""
    fields = ["activity_title", "activity_type", "activity_status", "activity_begin_time",
              "activity_end_time", "contact"]
    latest = campaign_items.groupBy("activity_id").agg(
        F.max_by(F.struct(*fields), F.col("fetched_at")).alias("__c"))
    return latest.select(
        "activity_id", F.col("__c.activity_title").alias("activity_title"),
        F.col("__c.activity_type").alias("activity_type"),
        decode(F.col("__c.activity_type"), C.ACTIVITY_TYPE).alias("activity_type_label"),
        F.col("__c.activity_status").alias("activity_status"),
        decode(F.col("__c.activity_status"), C.ACTIVITY_STATUS).alias("activity_status_label"),
        F.col("__c.activity_begin_time").alias("activity_begin_time"),
        F.col("__c.activity_end_time").alias("activity_end_time"),
        F.col("__c.contact").alias("contact"),
    )


def campaign_item_fact(campaign_items: DataFrame) -> DataFrame:
    """Campaign items in yuan and fractional rates, with first and last category level."""
    path = F.col("category_path")
    return campaign_items.select(
        "activity_id", "item_id", "item_title", "seller_id", "pre_activity_id",
        scale_units("item_price", 100).alias("item_price"),
        scale_units("item_commission_rate", 1000, "decimal(9,6)").alias("item_commission_rate"),
        decode("item_audit_status", C.AUDIT_STATUS).alias("audit_status_label"),
        "category_path", F.substring_index(path, ">", 1).alias("first_category"),
        F.substring_index(path, ">", -1).alias("last_category"), "item_apply_time",
    )
