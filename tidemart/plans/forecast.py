"""Cohort retention curve and the month-to-date income forecast.

Commission shown on recent orders is not final: some orders are refunded and
their commission disappears. The curve learns, per anchor and order age, the
share of still-valid commission that is finally earned, from cohorts old
enough to have settled; the forecast applies it to this month's commission.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.plans.marts import live_scope

TRAIN_FROM_DAYS = 180
TRAIN_TO_DAYS = 15
# Share of the listed commission that reaches the agency (the platform keeps the rest).
GROSS_FACTOR = "0.9"
MONEY = "decimal(20,5)"


def training_orders(live_facts: DataFrame, accounts: DataFrame, excluded_orders: DataFrame,
                    as_of: dt.date) -> DataFrame:
    """Orders of live-scope accounts created 180 to 15 days before ``as_of``.

    ``live_facts`` already lacks remix and split orders; listed orders and
    settlement type 2 are left out too.
    """
    lo, hi = as_of - dt.timedelta(days=TRAIN_FROM_DAYS), as_of - dt.timedelta(days=TRAIN_TO_DAYS)
    acc = F.broadcast(accounts.select("account_id", "anchor_name", "line"))
    day = F.to_date("order_create_time")
    t = (live_facts.where(day.between(F.lit(lo), F.lit(hi)))
         .where(F.col("settlement_biz_type").isNull() | (F.col("settlement_biz_type") != 2)))
    ex = excluded_orders.select(F.col("o_id").alias("__x")).where(F.col("__x").isNotNull())
    t = t.join(ex, F.col("o_id") == F.col("__x"), "left_anti")
    t = t.join(acc, "account_id", "left").where(live_scope())
    rate = F.col("commission_rate") + F.coalesce("service_rate", F.lit(0))
    return t.select(
        F.coalesce("anchor_name", F.lit("unassigned")).alias("anchor_name"),
        day.alias("order_day"), F.to_date("update_time").alias("update_day"),
        (F.col("order_trade_amount") * rate * F.lit(GROSS_FACTOR).cast("decimal(2,1)")).alias("gross"),
        (F.col("estimated_income") + F.coalesce("estimated_service_income", F.lit(0))).alias("actual"),
        (F.col("order_status") == "invalid").alias("invalid"),
    )


def retention_curve(training: DataFrame) -> DataFrame:
    """Per anchor and order age: cohort actual commission over still-valid gross commission.

    A cohort is (anchor, order day). For each update day seen in it, valid is
    the cohort gross minus the gross of its invalid orders updated by then.
    Unseen ages have no row; ``pooled_rate`` pools all anchors by age.
    """
    cohort = ["anchor_name", "order_day"]
    totals = training.groupBy(*cohort).agg(F.sum("gross").alias("__gross"),
                                           F.sum("actual").alias("__actual"))
    per_day = (training.where(F.col("update_day").isNotNull())
               .groupBy(*cohort, "update_day")
               .agg(F.sum(F.when(F.col("invalid"), F.col("gross")).otherwise(F.lit(0))).alias("__inv")))
    w = Window.partitionBy(*cohort).orderBy("update_day").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    steps = (per_day.withColumn("__inv_to_date", F.sum("__inv").over(w))
             .join(totals, cohort, "inner")
             .select("anchor_name",
                     F.datediff("update_day", "order_day").alias("age"),
                     F.col("__actual").alias("actual"),
                     (F.col("__gross") - F.col("__inv_to_date")).alias("valid")))
    by_anchor = steps.groupBy("anchor_name", "age").agg(F.sum("actual").alias("actual"),
                                                        F.sum("valid").alias("valid"))
    pooled = steps.groupBy("age").agg(
        (F.sum("actual").cast("double") / F.nullif(F.sum("valid"), F.lit(0)).cast("double")).alias("pooled_rate"))
    return by_anchor.join(pooled, "age", "left").select(
        "anchor_name", F.col("age").cast("int").alias("age"),
        F.col("actual").cast(MONEY).alias("actual"), F.col("valid").cast(MONEY).alias("valid"),
        (F.col("actual").cast("double") / F.nullif(F.col("valid"), F.lit(0)).cast("double")).alias("rate"),
        "pooled_rate")


def anchor_company_rates(accounts: DataFrame, overrides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Default company rate per anchor (highest among live-scope accounts) and per-day overrides per anchor."""
    scoped = accounts.where(live_scope())
    default = scoped.groupBy("anchor_name").agg(
        F.max("organization_commission_rate").alias("__default_rate"))
    per_day = (overrides.join(F.broadcast(accounts.select("account_id", "anchor_name")), "account_id", "inner")
               .groupBy("anchor_name", "order_date")
               .agg(F.max("organization_commission_rate").alias("__override_rate")))
    return default, per_day


def income_forecast(daily: DataFrame, curve: DataFrame, accounts: DataFrame, overrides: DataFrame,
                    as_of: dt.date, start: dt.date, end: dt.date) -> DataFrame:
    """Predicted month-to-date income per anchor and day, and the company's share."""
    commission = F.col("estimated_income") + F.coalesce("estimated_service_income", F.lit(0))
    cur = (daily.where(F.col("order_date").between(F.lit(start), F.lit(end)))
           .groupBy("anchor_name", "order_date").agg(F.sum(commission).cast(MONEY).alias("commission"))
           .withColumn("age", F.datediff(F.lit(as_of), F.col("order_date")).cast("int")))
    by_anchor = curve.select("anchor_name", "age", F.col("rate").alias("__rate"))
    pooled = curve.select("age", "pooled_rate").dropDuplicates(["age"])
    default, per_day = anchor_company_rates(accounts, overrides)
    out = (cur.join(by_anchor, ["anchor_name", "age"], "left").join(pooled, "age", "left")
           .join(default, "anchor_name", "inner").join(per_day, ["anchor_name", "order_date"], "left"))
    rate = F.coalesce("__rate", "pooled_rate")
    predicted = F.col("commission").cast("double") * rate
    company = F.coalesce("__override_rate", "__default_rate").cast("double")
    return out.select("order_date", "anchor_name", "age", "commission", rate.alias("rate"),
                      predicted.alias("predicted_income"), (predicted * company).alias("company_income"),
                      F.coalesce("__override_rate", "__default_rate").alias("company_rate"))
