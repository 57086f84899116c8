"""The central daily sales mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.time import business_date, ntz
from tidemart.operators.joins import join_anti, lookup_valid_at

DAILY_COLUMNS = [
    "order_date", "account_id", "item_id", "item_title", "anchor_name", "first_sell_at",
    "origin_gmv", "origin_order_number", "origin_item_number", "final_gmv", "final_order_number",
    "final_item_number", "send_order_number", "send_order_number_yesterday", "estimated_income",
    "estimated_service_income", "settlement_gmv", "settlement_order_number", "settlement_income",
    "settlement_service_income", "income", "product_id", "product_name", "item_category",
    "bd_name", "product_submit_at",
]
OWNERSHIP_COLUMNS = ["product_id", "product_name", "item_category", "bd_name", "product_submit_at"]
MONEY = "decimal(20,5)"


def live_scope(line_col: str = "line"):
    """Accounts of the live and other lines, or of no known line."""
    return F.col(line_col).isin(1, 3) | F.col(line_col).isNull()


def live_orders(facts: DataFrame, clip_ids: DataFrame) -> DataFrame:
    """Order facts without the orders credited to clip channels (named in the remix or commission export)."""
    return join_anti(facts, clip_ids, "o_id")


def yesterday_window(as_of: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """[yesterday 04:00, today 04:00], both ends included."""
    end = dt.datetime.combine(as_of, dt.time(4))
    return end - dt.timedelta(days=1), end


def aggregate_daily(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Per business day, account, item and title: gross, valid and settled measures.

    Settled incomes are the amounts settled on the seller's and on the broker's side.

    A plain hash aggregate: partial sums are combined map-side, so an account
    holding a large share of the orders adds no skewed shuffle.
    """
    y0, y1 = yesterday_window(as_of)
    invalid = F.col("order_status") == "invalid"
    settled = F.col("order_status") == "settled"
    zero = F.lit(0).cast(MONEY)
    amount = F.col("order_trade_amount")
    return (orders.withColumn("order_date", business_date("order_create_time"))
            .groupBy("order_date", "account_id", "item_id", "item_title").agg(
        F.min("order_create_time").alias("first_sell_at"),
        F.sum(amount).alias("origin_gmv"),
        F.count(F.lit(1)).alias("origin_order_number"),
        F.sum(F.col("num").cast("bigint")).alias("origin_item_number"),
        F.sum(F.when(invalid, zero).otherwise(amount)).alias("final_gmv"),
        F.count_if(~invalid).alias("final_order_number"),
        F.sum(F.when(invalid, F.lit(0)).otherwise(F.col("num").cast("bigint"))).alias("final_item_number"),
        F.count_if(~invalid & F.col("send_time").isNotNull()).alias("send_order_number"),
        F.count_if(F.col("send_time").between(ntz(y0), ntz(y1))).alias("send_order_number_yesterday"),
        F.sum("estimated_income").alias("estimated_income"),
        F.sum("estimated_service_income").alias("estimated_service_income"),
        F.sum(F.when(settled, amount).otherwise(zero)).alias("settlement_gmv"),
        F.count_if(settled).alias("settlement_order_number"),
        F.sum(F.when(settled, F.col("settlement_amount")).otherwise(zero)).alias("settlement_income"),
        F.sum(F.when(settled, F.col("broker_settlement_amount")).otherwise(zero)).alias("settlement_service_income"),
    ))


def company_rate(daily: DataFrame, accounts: DataFrame, overrides: DataFrame) -> DataFrame:
    """Adds ``__rate``: the per-day override for the account, else its default company rate."""
    o = overrides.select(F.col("order_date").alias("__od"), F.col("account_id").alias("__oa"),
                         F.col("organization_commission_rate").alias("__orate"))
    cond = (F.col("order_date") == F.col("__od")) & (F.col("account_id") == F.col("__oa"))
    return (daily.join(o, cond, "left")
            .withColumn("__rate", F.coalesce("__orate", "organization_commission_rate"))
            .drop("__od", "__oa", "__orate"))


def dedupe_overrides(overrides: DataFrame) -> DataFrame:
    """One override per day and account (the first sheet row), so the join never fans out."""
    from tidemart.operators.merge import pick_per_key
    o = overrides.where(F.col("order_date").isNotNull() & F.col("account_id").isNotNull())
    if "row_no" in o.columns:
        return pick_per_key(o, ["order_date", "account_id"], [F.col("row_no")]).drop("row_no")
    return o.dropDuplicates(["order_date", "account_id"])


def daily_sales(orders: DataFrame, accounts: DataFrame, overrides: DataFrame, ownership: DataFrame,
                as_of: dt.date) -> DataFrame:
    """Central daily mart per business day, account, item and title.

    ``orders`` is the order fact without clip-channel orders (``live_orders``),
    ``accounts`` the account dimension, ``overrides`` the per-day company
    rates and ``ownership`` the item ownership history. The aggregate runs
    before any dimension join, and ownership is joined last, on far fewer
    rows than there are orders.
    """
    acc = F.broadcast(accounts.select("account_id", "anchor_name", "line",
                                      "organization_commission_rate"))
    daily = aggregate_daily(orders, as_of)
    scoped = daily.join(acc, "account_id", "left").where(live_scope())
    rated = company_rate(scoped, accounts, dedupe_overrides(overrides))
    commission = (F.coalesce("estimated_income", F.lit(0)) + F.coalesce("estimated_service_income", F.lit(0)))
    rated = rated.withColumns({
        "anchor_name": F.coalesce("anchor_name", F.lit("unassigned")),
        "income": F.round(commission * F.col("__rate"), 5).cast(MONEY),
    })
    owned = lookup_valid_at(rated, ownership, "item_id", "order_date", take=OWNERSHIP_COLUMNS)
    money = ["origin_gmv", "final_gmv", "estimated_income", "estimated_service_income",
             "settlement_gmv", "settlement_income", "settlement_service_income"]
    return owned.select(*[F.col(c).cast(MONEY).alias(c) if c in money else F.col(c)
                          for c in DAILY_COLUMNS])
