"""Delivery, clip-channel, settlement and finance reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.numeric import roi_score, safe_ratio, severity_band, share_score
from tidemart.functions.time import business_date, ntz
from tidemart.operators.aggregates import band_counts, with_total_row
from tidemart.operators.joins import join_interval, join_outside_intervals
from tidemart.operators.lists import map_id_lists
from tidemart.operators.merge import pick_per_key
from tidemart.operators.windows import rank_rows
from tidemart.plans.calendar import Periods
from tidemart.plans.reports.common import (
    between_days, commission, in_cohort, money, zero_money,
)
from tidemart.plans.targets import TARGET_UNIT
from tidemart.sources.grids import LIVE_PLAN_CREW


def _exact_rate(num: str, den: str) -> Column:
    """num / den in exact decimal arithmetic (NULL on a 0 divisor)."""
    return F.try_divide(F.col(num).cast("decimal(20,0)"), F.nullif(F.col(den), F.lit(0)).cast("decimal(20,0)"))


def delivery_backlog(daily: DataFrame, cohort: DataFrame, p: Periods, cutoff: dt.date | None = None,
                     min_orders: int = 50, alert_below: float = 0.6) -> DataFrame:
    """Cohort item-days with many orders not fully shipped, largest backlog first."""
    start = cutoff or p.days_back(31)
    rows = in_cohort(daily, cohort).where(
        between_days("order_date", start, p.yesterday) & (F.col("origin_order_number") >= min_orders)
        & (F.col("final_order_number") > 0))
    rows = rows.withColumn("ship_rate", F.round(_exact_rate("send_order_number", "final_order_number"), 4)
                           .cast("decimal(10,4)")).where(F.col("ship_rate") != 1)
    rows = rows.withColumn("unshipped", F.col("final_order_number") - F.col("send_order_number"))
    rows = rank_rows(rows, [], [F.col("unshipped").desc(), "order_date", "account_id", "item_id", "item_title"])
    return rows.select(
        F.col("position").cast("int").alias("position"), "order_date", "account_id", "item_id",
        "item_title", "anchor_name", "final_order_number", "send_order_number", "unshipped", "ship_rate",
        (F.col("ship_rate") < F.lit(alert_below)).alias("alert"))


def delivery_bands(daily: DataFrame, cohort: DataFrame, p: Periods, back_days: int = 21,
                   min_orders: int = 50) -> DataFrame:
    """Counts of recent cohort item-days per shipping-rate band."""
    rows = in_cohort(daily, cohort).where(
        (F.col("order_date") > F.lit(p.days_back(back_days))) & (F.col("order_date") <= F.lit(p.yesterday))
        & (F.col("origin_order_number") > min_orders)
        & (F.col("send_order_number") < F.col("final_order_number")) & (F.col("final_order_number") > 0))
    rows = rows.withColumn("rate", _exact_rate("send_order_number", "final_order_number")) \
        .where(F.col("rate") < F.lit(0.95).cast("decimal(3,2)"))
    r = F.col("rate")
    lo, mid, hi = (F.lit(x).cast("decimal(3,2)") for x in (0.3, 0.6, 0.95))
    return band_counts(rows, "rate", [
        ("[0,0.3]", (r >= 0) & (r <= lo)),
        ("(0.3,0.6]", (r > lo) & (r <= mid)),
        ("(0.6,0.95)", (r > mid) & (r < hi)),
    ])


def clip_delivery_backlog(orders: DataFrame, p: Periods, min_orders: int = 10,
                          alert_below: float = 0.6) -> DataFrame:
    """Clip item-days before yesterday that are not fully shipped, with per-title alerts.

    Item-days are summed over channels first; rows are kept when they have
    more than ``min_orders`` orders and unshipped valid orders. A title's
    alert compares its summed shipped and valid orders over the kept rows.
    """
    invalid = F.col("order_status") == "invalid"
    rows = orders.withColumn("order_date", business_date("order_create_time")).where(
        F.col("order_date") < F.lit(p.yesterday))
    g = rows.groupBy("order_date", "item_id", "item_title").agg(
        F.count(F.lit(1)).alias("origin_order_number"),
        F.count_if(~invalid).alias("final_order_number"),
        F.count_if(~invalid & F.col("send_time").isNotNull()).alias("send_order_number"))
    g = g.where((F.col("origin_order_number") > min_orders)
                & (F.col("send_order_number") < F.col("final_order_number")))
    wt = Window.partitionBy("item_title")
    title_rate = safe_ratio(F.sum("send_order_number").over(wt), F.sum("final_order_number").over(wt))
    return g.select("order_date", "item_id", "item_title", "origin_order_number", "final_order_number",
                    "send_order_number",
                    safe_ratio("send_order_number", "final_order_number", scale=4).alias("ship_rate"),
                    (title_rate < alert_below).alias("title_alert"))


def clip_channel_summary(editor: DataFrame, remix: DataFrame, network: DataFrame, labels: DataFrame,
                         p: Periods) -> DataFrame:
    """Clip sales yesterday and month-to-date per channel, tier, owner and label, with a total."""
    lab = labels.dropDuplicates(["account_id"]).select("account_id", "owner", "label")
    cols = ["order_date", "tier", "final_gmv", "final_order_number", "anchor_income", "service_income"]
    e = editor.join(lab, "account_id", "left").select(F.lit("editor").alias("channel"), "owner", "label", *cols)
    r = remix.select(F.lit("remix").alias("channel"), F.lit(None).cast("string").alias("owner"),
                     F.lit(None).cast("string").alias("label"), *cols)
    n = network.select(F.lit("network").alias("channel"), F.lit(None).cast("string").alias("owner"),
                       F.lit(None).cast("string").alias("label"), *cols)
    rows = e.unionByName(r).unionByName(n).where(between_days("order_date", p.mtd_start, p.yesterday))
    y = F.col("order_date") == F.lit(p.yesterday)
    z = zero_money()
    out = with_total_row(rows, ["channel", "tier", "owner", "label"], {
        "y_final_gmv": F.coalesce(F.sum(F.when(y, F.col("final_gmv"))), z),
        "mtd_final_gmv": F.sum("final_gmv"),
        "mtd_final_order_number": F.sum("final_order_number"),
        "mtd_income": F.sum(F.coalesce("anchor_income", z) + F.coalesce("service_income", z)),
    })
    return out.select("is_total", "channel", "tier", "owner", "label",
                      money("y_final_gmv").alias("y_final_gmv"), money("mtd_final_gmv").alias("mtd_final_gmv"),
                      "mtd_final_order_number", money("mtd_income").alias("mtd_income"))


def clip_item_ranking(orders: DataFrame, labels: DataFrame, p: Periods) -> DataFrame:
    """Clip items per owner: month-to-date and yesterday's valid orders with their ranks, lifetime figures and latest title."""
    lab = labels.dropDuplicates(["account_id"]).select("account_id", "owner")
    valid = F.col("order_status") != "invalid"
    day = business_date("order_create_time")
    rows = orders.join(lab, "account_id", "left").withColumn("order_date", day)
    mtd = F.col("order_date").between(F.lit(p.mtd_start), F.lit(p.yesterday))
    g = rows.groupBy("owner", "item_id").agg(
        F.count_if(valid & mtd).alias("mtd_orders"),
        F.count_if(valid & (F.col("order_date") == F.lit(p.yesterday))).alias("y_orders"),
        F.count_if(valid).alias("lifetime_orders"),
        F.sum(F.when(valid, F.col("order_trade_amount"))).alias("lifetime_gmv"),
        F.max_by("item_title", F.struct("order_create_time", "o_id")).alias("item_title"))
    g = g.where((F.col("mtd_orders") > 0) | (F.col("y_orders") > 0))
    g = rank_rows(g, ["owner"], [F.col("mtd_orders").desc(), "item_id"], "mtd_rank")
    g = rank_rows(g, ["owner"], [F.col("y_orders").desc(), "item_id"], "y_rank")
    return g.select("owner", "item_id", "item_title", "mtd_orders",
                    F.col("mtd_rank").cast("int").alias("mtd_rank"), "y_orders",
                    F.col("y_rank").cast("int").alias("y_rank"), "lifetime_orders",
                    money("lifetime_gmv").alias("lifetime_gmv"))


def daily_settlement(facts: DataFrame, accounts: DataFrame, p: Periods) -> DataFrame:
    """Settled amounts per settlement day and live or other account, plus one clip row per day."""
    acc = F.broadcast(accounts.select("account_id", "line"))
    rows = (facts.where(F.col("order_status") == "settled")
            .withColumn("settle_date", F.to_date("settlement_success_time"))
            .where(between_days("settle_date", p.mtd_start, p.yesterday))
            .join(acc, "account_id", "inner")
            .where(F.col("line").isin(1, 2, 3))
            .withColumn("account_id", F.when(F.col("line") == 2, F.lit("clip")).otherwise(F.col("account_id"))))
    g = rows.groupBy("settle_date", "account_id").agg(
        F.count(F.lit(1)).alias("settled_orders"), F.sum("settlement_amount").alias("settled_gmv"),
        F.sum(commission()).alias("settled_commission"))
    return g.select("settle_date", "account_id", "settled_orders", money("settled_gmv").alias("settled_gmv"),
                    money("settled_commission").alias("settled_commission"))


def clip_settlement(orders: DataFrame, p: Periods, grain: str = "day") -> DataFrame:
    """Settled clip commission by channel and tier per day (or month); editor tier A also per account."""
    rows = orders.where(F.col("order_status") == "settled").withColumn(
        "settle_date", F.to_date("settlement_success_time")).where(
        between_days("settle_date", p.mtd_start, p.yesterday))
    period = F.date_format("settle_date", "yyyy-MM") if grain == "month" else F.col("settle_date").cast("string")
    rows = rows.withColumn("period", period).withColumn(
        "account", F.when((F.col("channel") == "editor") & (F.col("tier") == "A"), F.col("account_id")))
    g = rows.groupBy("period", "channel", "tier", "account").agg(
        F.count(F.lit(1)).alias("settled_orders"), F.sum("settlement_amount").alias("settled_gmv"),
        F.sum("income").alias("settled_commission"))
    return g.select("period", "channel", "tier", F.col("account").alias("account_id"), "settled_orders",
                    money("settled_gmv").alias("settled_gmv"), money("settled_commission").alias("settled_commission"))


def latest_link(links: DataFrame, approved_only: bool = True, bd_only: bool = False) -> DataFrame:
    """Each item's latest link (created_at, then id), optionally approved and BD-sourced only."""
    l = links
    if approved_only:
        l = l.where(F.col("link_status") == "approved")
    if bd_only:
        l = l.where(F.col("by_anchor") == 0)
    return pick_per_key(l, ["item_id"], [F.col("created_at").desc_nulls_last(),
                                         F.col("link_id").cast("bigint").desc_nulls_last()])


def finance_detail(live_facts: DataFrame, accounts: DataFrame, links: DataFrame, p: Periods) -> DataFrame:
    """Per day, account, item and rate pair: order values, GMV, commission and settlement method; total row."""
    rows = (live_facts.join(F.broadcast(accounts.select("account_id")), "account_id", "left_semi")
            .withColumn("order_date", business_date("order_create_time"))
            .where(between_days("order_date", p.mtd_start, p.yesterday)))
    final = F.col("order_status") != "invalid"
    settled = F.col("order_status") == "settled"
    amount = F.col("order_trade_amount")
    z = zero_money()
    keys = ["order_date", "account_id", "item_id", "commission_rate", "service_rate"]
    out = with_total_row(rows, keys, {
        "min_order_amount": F.min(amount),
        "origin_gmv": F.sum(amount),
        "final_gmv": F.sum(F.when(final, amount).otherwise(z)),
        "settlement_gmv": F.sum(F.when(settled, amount).otherwise(z)),
        "commission": F.sum(F.when(final, commission()).otherwise(z)),
    }, combine={"min_order_amount": F.min})
    settle = latest_link(links).select("item_id", F.col("settle").alias("__settle"))
    out = out.join(settle, "item_id", "left")
    return out.select(
        "is_total", *[F.when(~F.col("is_total"), F.col(k)).alias(k) for k in keys],
        *[money(c).alias(c) for c in ("min_order_amount", "origin_gmv", "final_gmv", "settlement_gmv",
                                      "commission")],
        F.when(~F.col("is_total"), F.col("__settle")).alias("settle"))


def finance_summary(detail: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per anchor: sums and gross commission scaled back to gross sales; a total of those rows."""
    rows = (detail.where(~F.col("is_total"))
            .join(F.broadcast(accounts.select("account_id", "anchor_name")), "account_id", "left")
            .where(F.col("anchor_name").isNotNull()))
    per = rows.groupBy("anchor_name").agg(F.sum("origin_gmv").alias("origin_gmv"),
                                          F.sum("final_gmv").alias("final_gmv"),
                                          F.sum("commission").alias("commission"))
    per = per.withColumn("gross_commission", F.when(F.col("final_gmv") == 0, None).otherwise(
        F.col("origin_gmv").cast("double") * F.col("commission").cast("double") / F.col("final_gmv").cast("double")))
    out = with_total_row(per, ["anchor_name"], {
        "origin_gmv": F.sum("origin_gmv"), "final_gmv": F.sum("final_gmv"), "commission": F.sum("commission"),
        "gross_commission": F.sum(F.coalesce("gross_commission", F.lit(0.0)))})
    fixed_gross = F.when(F.col("is_total"), F.col("gross_commission"))
    return out.join(per.select("anchor_name", F.col("gross_commission").alias("__g")), "anchor_name", "left") \
        .select("is_total", F.when(~F.col("is_total"), F.col("anchor_name")).alias("anchor_name"),
                money("origin_gmv").alias("origin_gmv"), money("final_gmv").alias("final_gmv"),
                money("commission").alias("commission"),
                F.when(F.col("is_total"), fixed_gross).otherwise(F.col("__g")).alias("gross_commission"))


def forecast_report(forecast: DataFrame, p: Periods) -> DataFrame:
    """Month-to-date forecast per anchor with its share of company income (a missing rate shows as 1)."""
    rows = forecast.where(between_days("order_date", p.mtd_start, p.yesterday))
    shown = F.coalesce(F.col("predicted_income"), F.lit(0.0)) * F.coalesce(F.col("company_rate").cast("double"), F.lit(1.0))
    per = rows.groupBy("anchor_name").agg(
        F.sum("commission").alias("commission"), F.sum("predicted_income").alias("predicted_income"),
        F.sum(shown).alias("company_income_shown"))
    total = per.agg(F.sum("company_income_shown")).scalar()
    return per.select("anchor_name", money("commission").alias("commission"), "predicted_income",
                      "company_income_shown",
                      safe_ratio("company_income_shown", total).alias("share"),
                      zero_money().alias("offline_income"))


def top_account(facts: DataFrame) -> DataFrame:
    """One-row frame: the account with the most orders (ties: smallest id)."""
    counts = facts.groupBy("account_id").agg(F.count(F.lit(1)).alias("__n"))
    return counts.agg(F.max_by("account_id", F.struct(F.col("__n"), -F.col("account_id").cast("bigint")))
                      .alias("__top"))


def lead_anchor(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """One-row frame: the anchor whose account has the most orders, among accounts with a named anchor (ties: smallest id)."""
    counts = facts.groupBy("account_id").agg(F.count(F.lit(1)).alias("__n"))
    named = accounts.where(F.col("anchor_name").isNotNull()).select("account_id", "anchor_name")
    rank = F.struct(F.col("__n"), -F.col("account_id").cast("bigint"))
    return counts.join(named, "account_id").agg(F.max_by("anchor_name", rank).alias("anchor_name"))


def clip_only_anchors(accounts: DataFrame) -> DataFrame:
    """Anchor names all of whose accounts sell through clips."""
    clip = F.coalesce(F.col("line") == 2, F.lit(False))
    return accounts.groupBy("anchor_name").agg(F.bool_and(clip).alias("__clip")).where("__clip").select("anchor_name")


def ad_spend_kpi(spend: DataFrame, rebates: DataFrame, daily: DataFrame, targets: DataFrame,
                 facts: DataFrame, accounts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Monthly ad KPI: 0.6 ROI score + 0.15 attainment + 0.25 ad-share score.

    Attainment compares the company's valid sales with the final targets of all
    anchors but those who only sell through clips; the ad share is taken of the
    lead anchor's gross sales. Months missing from any input are left out.
    """
    month = F.date_format("order_date", "yyyy-MM").alias("month")
    s = (spend.where(between_days("date", start, end))
         .groupBy(F.date_format("date", "yyyy-MM").alias("month"))
         .agg(F.sum("spend").alias("spend"), F.sum("ad_gmv").alias("ad_gmv")))
    r = rebates.groupBy("month").agg(F.sum("rebate").alias("rebate"))
    led = daily.join(F.broadcast(lead_anchor(facts, accounts).withColumn("__lead", F.lit(True))), "anchor_name", "left")
    d = (led.where(between_days("order_date", start, end)).groupBy(month)
         .agg(F.sum("final_gmv").alias("final_gmv"), F.sum(F.when(F.col("__lead"), F.col("origin_gmv"))).alias("lead_gmv"),
              F.count("__lead").alias("__n")).where("__n > 0"))
    t = (targets.join(clip_only_anchors(accounts), "anchor_name", "left_anti").groupBy("month")
         .agg(F.sum(F.col("target_final") * TARGET_UNIT).alias("target")))
    j = s.join(r, "month").join(d, "month").join(t, "month")
    roi = safe_ratio("ad_gmv", F.col("spend") - F.col("rebate"))
    att = safe_ratio("final_gmv", "target")
    share = safe_ratio("ad_gmv", "lead_gmv")
    out = j.select("month", money("spend").alias("spend"), money("rebate").alias("rebate"),
                   money("ad_gmv").alias("ad_gmv"), roi.alias("roi"), roi_score(roi).alias("roi_score"),
                   att.alias("attainment"), share.alias("share"), share_score(share).alias("share_score"))
    return out.withColumn("kpi", F.lit(0.6) * F.col("roi_score") + F.lit(0.15) * F.col("attainment")
                          + F.lit(0.25) * F.col("share_score"))


def live_session_gmv(plans: DataFrame, facts: DataFrame, links: DataFrame, users: DataFrame) -> DataFrame:
    """Valid sales of linked items inside each planned live session, crew ids resolved to names."""
    sessions = plans.where(F.col("status") == "1")
    approved = links.where(F.col("link_status") == "approved").select("item_id").distinct()
    orders = (facts.where(F.col("order_status") != "invalid").join(approved, "item_id", "left_semi")
              .select("account_id", "order_create_time", "order_trade_amount"))
    spans = sessions.select("row_no", "account_id", "start_time", "end_time")
    j = join_interval(orders, spans, ("account_id", "account_id"), "order_create_time", open_end=False)
    per = j.groupBy(F.col("__s.row_no").alias("row_no")).agg(
        F.sum(F.col("__f.order_trade_amount")).alias("gmv"), F.count(F.lit(1)).alias("order_number"))
    out = sessions.join(per, "row_no", "left")
    names = users.select(F.col("id").cast("string").alias("__uid"), F.col("name").alias("__uname"))
    out = map_id_lists(out, {f"{role}_ids": role for role in LIVE_PLAN_CREW}, names, "__uid", "__uname", "row_no")
    return out.select("live_date", "live_name", "account_id", "start_time", "end_time",
                      money(F.coalesce("gmv", zero_money())).alias("gmv"),
                      F.coalesce("order_number", F.lit(0)).cast("bigint").alias("order_number"),
                      *LIVE_PLAN_CREW)


def off_air_commission(facts: DataFrame, remix: DataFrame, live_records: DataFrame) -> DataFrame:
    """The lead account's non-remix orders placed outside every broadcast, per month and item."""
    from tidemart.operators.joins import join_anti
    top = top_account(facts)
    own = facts.join(F.broadcast(top), F.col("account_id") == F.col("__top"), "inner").drop("__top")
    own = join_anti(own, remix.select("o_id"), "o_id")
    off = join_outside_intervals(own, live_records, ("account_id", "account_id"), "order_create_time")
    final = F.col("order_status") != "invalid"
    z = zero_money()
    g = off.groupBy(F.date_format("order_create_time", "yyyy-MM").alias("month"), "item_id").agg(
        F.sum("order_trade_amount").alias("origin_gmv"), F.count(F.lit(1)).alias("origin_order_number"),
        F.sum(F.when(final, F.col("order_trade_amount")).otherwise(z)).alias("final_gmv"),
        F.sum(F.when(final, commission()).otherwise(z)).alias("commission"))
    return g.select("month", "item_id", money("origin_gmv").alias("origin_gmv"), "origin_order_number",
                    money("final_gmv").alias("final_gmv"), money("commission").alias("commission"))


def supplier_shipping_sla(facts: DataFrame, links: DataFrame, products: DataFrame, suppliers: DataFrame,
                          start: dt.datetime, end: dt.datetime, as_of_time: dt.datetime,
                          late_minutes: int = 72 * 60) -> DataFrame:
    """Per supplier and maker: mean hours to ship, late valid orders and returns among shipped orders."""
    link = latest_link(links, approved_only=True, bd_only=True).select("item_id", "product_id")
    prod = products.select(F.col("id").cast("string").alias("product_id"),
                           F.col("supplier_id").cast("string").alias("supplier_id"), "mfr_name")
    rows = (facts.where((F.col("order_create_time") >= ntz(start)) & (F.col("order_create_time") < ntz(end)))
            .join(link, "item_id", "inner").join(prod, "product_id", "inner"))
    valid = F.col("order_status") != "invalid"
    shipped = F.col("send_time").isNotNull()
    elapsed = F.timestamp_diff("MINUTE", F.col("pay_time"), F.coalesce("send_time", ntz(as_of_time)))
    rows = rows.withColumn("__elapsed", elapsed)
    g = rows.groupBy("supplier_id", "mfr_name").agg(
        F.count_if(valid).alias("valid_orders"),
        (F.avg(F.when(valid, F.col("__elapsed"))) / 60).alias("mean_ship_hours"),
        F.count_if(valid & (F.col("__elapsed") > late_minutes)).alias("late_orders"),
        F.count_if(shipped).alias("shipped_orders"),
        F.count_if(shipped & ~valid).alias("returned"))
    names = suppliers.select("supplier_id", "supplier_name")
    return g.join(names, "supplier_id", "left").select(
        "supplier_id", "supplier_name", "mfr_name", "valid_orders", "mean_ship_hours", "late_orders",
        safe_ratio("late_orders", "valid_orders").alias("late_rate"), "shipped_orders", "returned",
        safe_ratio("returned", "shipped_orders").alias("return_rate"))


def anchor_delivery_status(daily: DataFrame, p: Periods) -> DataFrame:
    """Month-to-date shipping per anchor: valid and shipped orders, ship rate and its alert band.

    Bands split at 0.9, 0.6 and 0.3 ('ok', 'watch', 'warn', 'alert'); an
    anchor without valid orders has no rate and no band.
    """
    g = (daily.where(between_days("order_date", p.mtd_start, p.yesterday))
         .groupBy("anchor_name").agg(F.sum("final_order_number").alias("final_order_number"),
                                     F.sum("send_order_number").alias("send_order_number")))
    rate = F.round(_exact_rate("send_order_number", "final_order_number"), 4).cast("decimal(10,4)")
    return g.withColumn("ship_rate", rate).withColumn("band", severity_band("ship_rate"))
