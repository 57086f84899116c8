"""Clip-channel marts: editors, remixes and the agency network, by business day and tier.

Tier A is in-house (accounts or authors on the clip roster during their
tenure); B and C are outside promoters. Every mart carries origin and final
GMV and orders and two incomes, aggregated after the roster joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.time import business_date
from tidemart.operators.joins import join_anti, join_interval, join_not_in

MONEY = "decimal(20,5)"
ZERO = 0


def _zero() -> Column:
    return F.lit(ZERO).cast(MONEY)


def _measures(with_shipped: bool = True) -> list[Column]:
    invalid = F.col("order_status") == "invalid"
    amount = F.col("order_trade_amount")
    out = [
        F.sum(amount).cast(MONEY).alias("origin_gmv"),
        F.count(F.lit(1)).alias("origin_order_number"),
        F.sum(F.when(invalid, _zero()).otherwise(amount)).cast(MONEY).alias("final_gmv"),
        F.count_if(~invalid).alias("final_order_number"),
    ]
    if with_shipped:
        out.append(F.count_if(~invalid & F.col("send_time").isNotNull()).alias("send_order_number"))
    out += [F.sum("anchor_income").cast(MONEY).alias("anchor_income"),
            F.sum("service_income").cast(MONEY).alias("service_income")]
    return out


def _daily(rows: DataFrame, key: str, with_shipped: bool = True) -> DataFrame:
    return (rows.withColumn("order_date", business_date("order_create_time"))
            .groupBy("order_date", "tier", key).agg(*_measures(with_shipped)))


def _roster(tenures: DataFrame, kinds=None) -> DataFrame:
    t = tenures if kinds is None else tenures.where(F.col("kind").isin(*kinds))
    return t.select("account_id", "start_time", "end_time")


ORDER_COLUMNS = ["o_id", "item_id", "item_title", "order_create_time", "order_status", "order_trade_amount",
                 "send_time"]
SETTLEMENT = ["settlement_success_time", "settlement_amount"]


def remix_orders(split: DataFrame, remix: DataFrame, tenures: DataFrame) -> DataFrame:
    """Remix orders with their tier, author and incomes.

    A: split rows whose author is on the roster at order time; C: split rows
    whose author never appears on the roster; B: remix orders absent from
    the split, author '-'. Roster authors outside tenure get no tier.
    """
    roster = _roster(tenures)
    on_roster = join_interval(split, roster, ("author_id", "account_id"), "order_create_time",
                              how="left_semi")
    tier_a = on_roster.select(
        *ORDER_COLUMNS,
        F.lit("A").alias("tier"), "author_id",
        (F.col("anchor_keep_income") + F.col("leader_share_income")).alias("anchor_income"),
        (F.col("leader_origin_income") + F.col("leader_keep_income")).alias("service_income"))
    never = split.join(roster.select(F.col("account_id").alias("author_id")).distinct(),
                       "author_id", "left_anti")
    tier_c = never.select(
        *ORDER_COLUMNS,
        F.lit("C").alias("tier"), "author_id",
        F.col("anchor_keep_income").alias("anchor_income"),
        (F.col("leader_origin_income") + F.col("leader_keep_income")).alias("service_income"))
    tier_b = join_anti(remix, split.select("o_id"), "o_id").select(
        *ORDER_COLUMNS,
        F.lit("B").alias("tier"), F.lit("-").alias("author_id"),
        F.coalesce("estimated_income", _zero()).alias("anchor_income"),
        F.coalesce("estimated_service_income", _zero()).alias("service_income"))
    return tier_a.unionByName(tier_c).unionByName(tier_b)


def clip_remix_daily(split: DataFrame, remix: DataFrame, tenures: DataFrame) -> DataFrame:
    """Remix sales per business day, tier and author (see :func:`remix_orders`)."""
    return _daily(remix_orders(split, remix, tenures), "author_id")


def editor_orders(facts: DataFrame, remix: DataFrame, broker_facts: DataFrame,
                  tenures: DataFrame, campaign_tiers: DataFrame) -> DataFrame:
    """Editor orders with their tier, account, settlement and incomes.

    A: non-remix orders of editor accounts during tenure (an order inside two
    tenures counts twice), accounts also listed as shared or network left
    out. B and C: broker orders of the listed campaigns by promoters who are
    not on the roster; the campaign sets the tier.
    """
    excluded = tenures.where(F.col("kind").isin("shared", "network")).select("account_id")
    editors = join_anti(_roster(tenures, ["editor"]), excluded, "account_id")
    own = join_anti(facts, remix.select("o_id"), "o_id")
    a = join_interval(own, editors, ("account_id", "account_id"), "order_create_time")
    tier_a = a.select(
        *[F.col(f"__f.{c}").alias(c) for c in [*ORDER_COLUMNS, *SETTLEMENT]],
        F.lit("A").alias("tier"), F.col("__f.account_id").alias("account_id"),
        F.coalesce(F.col("__f.estimated_income"), _zero()).alias("anchor_income"),
        F.coalesce(F.col("__f.estimated_service_income"), _zero()).alias("service_income"))
    tiers = campaign_tiers.select("activity_id", "tier").dropDuplicates(["activity_id"])
    listed = broker_facts.join(tiers, "activity_id", "inner")
    outside = join_not_in(listed, tenures, "promotion_id", "account_id")
    tier_bc = outside.select(
        *ORDER_COLUMNS, *SETTLEMENT, "tier",
        F.col("promotion_id").alias("account_id"), _zero().alias("anchor_income"),
        F.coalesce("estimated_service_income", _zero()).alias("service_income"))
    return tier_a.unionByName(tier_bc)


def clip_editor_daily(facts: DataFrame, remix: DataFrame, broker_facts: DataFrame,
                      tenures: DataFrame, campaign_tiers: DataFrame) -> DataFrame:
    """Editor sales per business day, tier and account (see :func:`editor_orders`)."""
    return _daily(editor_orders(facts, remix, broker_facts, tenures, campaign_tiers), "account_id")


def network_orders(network: DataFrame, tenures: DataFrame) -> DataFrame:
    """Agency-network orders with their tier, network, account and incomes.

    A: network accounts on the roster during tenure; B: accounts not on the
    roster at all. The network's service income counts for valid orders only.
    """
    valid_income = F.when(F.col("order_status") != "invalid",
                          F.coalesce("service_income", _zero())).otherwise(_zero())
    roster = _roster(tenures, ["network"])
    a = join_interval(network, roster, ("account_id", "account_id"), "order_create_time",
                      how="left_semi")
    tier_a = a.select(*ORDER_COLUMNS, F.lit("A").alias("tier"), "network_id", "account_id",
                      F.coalesce("estimated_income", _zero()).alias("anchor_income"),
                      valid_income.alias("service_income"))
    b = network.join(tenures.select("account_id").distinct(), "account_id", "left_anti")
    tier_b = b.select(*ORDER_COLUMNS, F.lit("B").alias("tier"), "network_id", "account_id", _zero().alias("anchor_income"),
                      valid_income.alias("service_income"))
    return tier_a.unionByName(tier_b)


def clip_network_daily(network: DataFrame, tenures: DataFrame) -> DataFrame:
    """Agency-network sales per business day, tier and network id (see :func:`network_orders`)."""
    return _daily(network_orders(network, tenures), "network_id", with_shipped=False)


def clip_orders(facts: DataFrame, remix: DataFrame, split: DataFrame, broker_facts: DataFrame,
                network: DataFrame, tenures: DataFrame, campaign_tiers: DataFrame) -> DataFrame:
    """The clip marts' orders, one row each: channel, tier, account, item, settlement and income.

    The account is the editor's, the remix author or the network's selling account.
    """
    settled = facts.select("o_id", *SETTLEMENT)

    def rows(orders: DataFrame, channel: str, account: str) -> DataFrame:
        return orders.select(*ORDER_COLUMNS, *SETTLEMENT, F.lit(channel).alias("channel"), "tier",
                             F.col(account).alias("account_id"),
                             (F.col("anchor_income") + F.col("service_income")).alias("income"))
    return (rows(editor_orders(facts, remix, broker_facts, tenures, campaign_tiers), "editor", "account_id")
            .unionByName(rows(remix_orders(split, remix, tenures).join(settled, "o_id"), "remix", "author_id"))
            .unionByName(rows(network_orders(network, tenures).join(settled, "o_id"), "network", "account_id")))


def clip_totals(editor: DataFrame, remix: DataFrame, network: DataFrame) -> DataFrame:
    """All clip channels stacked with a ``channel`` column (editor, remix, network)."""
    cols = ["order_date", "tier", "origin_gmv", "origin_order_number", "final_gmv",
            "final_order_number", "anchor_income", "service_income"]
    return (editor.select(F.lit("editor").alias("channel"), "account_id", *cols)
            .unionByName(remix.select(F.lit("remix").alias("channel"),
                                      F.lit(None).cast("string").alias("account_id"), *cols))
            .unionByName(network.select(F.lit("network").alias("channel"),
                                        F.lit(None).cast("string").alias("account_id"), *cols)))


def stacked_marts(editor: DataFrame, remix: DataFrame, network: DataFrame) -> DataFrame:
    """The three clip marts with all their measures, told apart by ``channel``; ``party_id`` is their account, author or network."""
    def rows(mart: DataFrame, channel: str, party: str) -> DataFrame:
        shipped = F.col("send_order_number") if "send_order_number" in mart.columns else F.lit(None).cast("long")
        return mart.select(F.lit(channel).alias("channel"), "order_date", "tier", F.col(party).alias("party_id"), "origin_gmv",
                           "origin_order_number", "final_gmv", "final_order_number", shipped.alias("send_order_number"),
                           "anchor_income", "service_income")
    return (rows(editor, "editor", "account_id").unionByName(rows(remix, "remix", "author_id"))
            .unionByName(rows(network, "network", "network_id")))
