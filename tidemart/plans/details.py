"""Detail facts: decoded, unit-scaled orders and the clip-channel order facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.codes import ORDER_STATUS, SEND_STATUS, decode
from tidemart.functions.numeric import scale_units

ORDER_FACT_COLUMNS = [
    "o_id", "account_id", "item_id", "item_title", "seller_id", "activity_id", "num",
    "order_status", "send_status_label", "settlement_biz_type", "order_trade_amount",
    "settlement_amount", "commission_rate", "estimated_income", "service_rate",
    "estimated_service_income", "order_create_time", "pay_time", "send_time", "recv_time",
    "settlement_success_time", "update_time",
]


def order_status(c: str = "cps_order_status"):
    return decode(c, ORDER_STATUS, "unknown")


def send_status_label(c: str = "send_status"):
    return decode(c, SEND_STATUS, "unknown")


def order_detail(orders: DataFrame, broker: DataFrame) -> DataFrame:
    """Each current seller order with its broker side: yuan amounts, fractional rates, labels.

    Broker rows without a seller order are not included; a seller order with
    no broker row has NULL service rate, fee and campaign. Beside the columns of
    the order fact it carries ``broker_settlement_amount``, which the daily mart sums.
    """
    b = broker.select(
        "o_id", "activity_id",
        scale_units("regimental_promotion_rate", 1000, "decimal(9,6)").alias("service_rate"),
        scale_units("regimental_promotion_amount", 100000).alias("estimated_service_income"),
        scale_units("settlement_amount", 100).alias("broker_settlement_amount"),
    )
    o = orders.select(
        "o_id", "account_id", "item_id", "item_title", "seller_id", "num",
        order_status().alias("order_status"), send_status_label().alias("send_status_label"),
        "settlement_biz_type",
        scale_units("order_trade_amount", 100).alias("order_trade_amount"),
        scale_units("settlement_amount", 100).alias("settlement_amount"),
        scale_units("commission_rate", 1000, "decimal(9,6)").alias("commission_rate"),
        scale_units("estimated_income", 100).alias("estimated_income"),
        "order_create_time", "pay_time", "send_time", "recv_time", "settlement_success_time",
        "update_time",
    )
    return o.join(b, "o_id", "left").select(*ORDER_FACT_COLUMNS, "broker_settlement_amount")


def broker_order_fact(broker: DataFrame) -> DataFrame:
    """Current broker orders, outside promoters included, decoded and scaled to yuan."""
    return broker.select(
        "o_id", "activity_id", "promotion_id", "promotion_type", "item_id", "item_title",
        order_status().alias("order_status"), send_status_label().alias("send_status_label"),
        scale_units("order_trade_amount", 100).alias("order_trade_amount"),
        scale_units("settlement_amount", 100).alias("settlement_amount"),
        scale_units("regimental_promotion_rate", 1000, "decimal(9,6)").alias("service_rate"),
        scale_units("regimental_promotion_amount", 100000).alias("estimated_service_income"),
        scale_units("expend_regimental_settle_amount", 1000).alias("expense"),
        "order_create_time", "send_time", "settlement_success_time", "update_time",
    )


def export_rows(exports: DataFrame, kind: str) -> DataFrame:
    return exports.where(F.col("export_kind") == kind)


def remix_order_fact(exports: DataFrame, facts: DataFrame) -> DataFrame:
    """Orders named in the remix export, enriched like the order detail, with the export's account."""
    remix = export_rows(exports, "remix").select("o_id", F.col("account_id").alias("remix_account_id"))
    return facts.join(remix, "o_id", "inner").select(*ORDER_FACT_COLUMNS, "remix_account_id")


def commission_split_fact(exports: DataFrame, facts: DataFrame) -> DataFrame:
    """Per order and clip author: anchor-kept, broker-original, broker-shared and broker-kept income.

    NULL incomes count as 0; the broker-shared part is always 0.
    """
    split = export_rows(exports, "commission").select(
        "o_id", "author_id", "author_name", F.col("amount").alias("__keep"))
    zero = F.lit(0).cast("decimal(20,5)")
    return facts.join(split, "o_id", "inner").select(
        "o_id", "account_id", "author_id", "author_name", "item_id", "item_title", "order_status",
        "order_trade_amount", "order_create_time", "send_time", "commission_rate", "service_rate",
        F.coalesce("estimated_income", zero).alias("anchor_keep_income"),
        F.coalesce("estimated_service_income", zero).alias("leader_origin_income"),
        zero.alias("leader_share_income"),
        F.coalesce("__keep", zero).cast("decimal(20,5)").alias("leader_keep_income"),
        "settlement_biz_type",
    )


def network_order_fact(exports: DataFrame, facts: DataFrame) -> DataFrame:
    """Agency-network orders with the network's service income as exported (yuan, unscaled)."""
    net = export_rows(exports, "network").select(
        "o_id", F.coalesce("network_id", F.lit("-")).alias("network_id"),
        F.col("amount").cast("decimal(20,5)").alias("service_income"))
    return facts.join(net, "o_id", "inner").select(
        "o_id", "account_id", "network_id", "item_id", "item_title", "order_status",
        "order_trade_amount", "estimated_income", "service_income", "order_create_time",
        "send_time", "settlement_success_time",
    )
