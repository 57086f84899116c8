"""Sales reports over the daily mart: scorecards, performance, targets and listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.numeric import format_amount, format_percent, safe_ratio
from tidemart.functions.text import path_level
from tidemart.operators.aggregates import with_total_row
from tidemart.operators.windows import rank_rows
from tidemart.plans.calendar import Periods
from tidemart.plans.reports.common import (
    between_days, commission, in_cohort, money, standard_ratios, zero_money,
)
from tidemart.plans.targets import TARGET_UNIT


def _sum_if(cond: Column, c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(F.when(cond, col))


def cohort_scorecard(daily: DataFrame, targets: DataFrame, cohort: DataFrame, p: Periods) -> DataFrame:
    """One row: yesterday's and month-to-date GMV and commission, final rate and target attainment.

    Sales and targets are stacked and summed in one aggregate, so the single
    row exists even when nothing matches.
    """
    y = F.col("order_date") == F.lit(p.yesterday)
    rows = in_cohort(daily, cohort).where(between_days("order_date", p.mtd_start, p.yesterday)).select(
        "order_date", "origin_gmv", "final_gmv", commission().alias("commission"))
    t = in_cohort(targets.where(F.col("month") == p.month_text), cohort).select(
        (F.col("target") * TARGET_UNIT).alias("target"))
    both = rows.unionByName(t, allowMissingColumns=True)
    z = zero_money()
    agg = both.agg(
        F.coalesce(_sum_if(y, "origin_gmv"), z).alias("y_origin_gmv"),
        F.coalesce(_sum_if(y, "final_gmv"), z).alias("y_final_gmv"),
        F.coalesce(_sum_if(y, "commission"), z).alias("y_commission"),
        F.coalesce(F.sum("origin_gmv"), z).alias("mtd_origin_gmv"),
        F.coalesce(F.sum("final_gmv"), z).alias("mtd_final_gmv"),
        F.coalesce(F.sum("commission"), z).alias("mtd_commission"),
        F.coalesce(F.sum("target"), z).alias("mtd_target"),
    )
    return agg.select(
        *[money(c).alias(c) for c in ("y_origin_gmv", "y_final_gmv", "y_commission",
                                      "mtd_origin_gmv", "mtd_final_gmv", "mtd_commission")],
        safe_ratio("mtd_final_gmv", "mtd_origin_gmv").alias("mtd_final_rate"),
        money("mtd_target").alias("mtd_target"),
        safe_ratio("mtd_final_gmv", "mtd_target").alias("attainment"))


def item_performance(daily: DataFrame, cohort: DataFrame, p: Periods) -> DataFrame:
    """Month-to-date measures per cohort anchor and item, plus one subtotal per anchor.

    Both levels come from one GROUPING SETS aggregate.
    """
    rows = in_cohort(daily, cohort).where(between_days("order_date", p.mtd_start, p.yesterday)) \
        .withColumn("commission", commission())
    g = rows.groupingSets([["anchor_name", "item_id"], ["anchor_name"]], "anchor_name", "item_id").agg(
        F.sum("origin_gmv").alias("origin_gmv"), F.sum("final_gmv").alias("final_gmv"),
        F.sum("origin_order_number").alias("origin_order_number"),
        F.sum("final_order_number").alias("final_order_number"),
        F.sum("commission").alias("commission"), F.grouping_id().alias("__gid"))
    r = standard_ratios()
    return g.select(
        F.when(F.col("__gid") == 0, "item").otherwise("anchor").alias("level"), "anchor_name",
        F.when(F.col("__gid") == 0, F.col("item_id")).alias("item_id"),
        money("origin_gmv").alias("origin_gmv"), money("final_gmv").alias("final_gmv"),
        "origin_order_number", "final_order_number", money("commission").alias("commission"),
        (F.col("origin_order_number") - F.col("final_order_number")).alias("returned_orders"),
        money(F.col("origin_gmv") - F.col("final_gmv")).alias("returned_gmv"),
        r["final_rate"].alias("final_rate"), r["commission_rate"].alias("commission_rate"),
        r["price"].alias("price"), r["return_rate"].alias("return_rate"))


def team_performance(daily: DataFrame, cohort: DataFrame, p: Periods) -> DataFrame:
    """Yesterday and month-to-date per cohort anchor, spelling variants merged by trimming."""
    y = F.col("order_date") == F.lit(p.yesterday)
    rows = in_cohort(daily, cohort).where(between_days("order_date", p.mtd_start, p.yesterday)) \
        .withColumn("commission", commission())
    g = rows.groupBy(F.trim("anchor_name").alias("anchor_name")).agg(
        F.coalesce(_sum_if(y, "final_gmv"), zero_money()).alias("y_final_gmv"),
        F.coalesce(_sum_if(y, "commission"), zero_money()).alias("y_commission"),
        F.sum("origin_gmv").alias("mtd_origin_gmv"), F.sum("final_gmv").alias("mtd_final_gmv"),
        F.sum("commission").alias("mtd_commission"),
        F.sum("final_order_number").alias("mtd_final_order_number"))
    return g.select(
        "anchor_name", money("y_final_gmv").alias("y_final_gmv"),
        money("y_commission").alias("y_commission"), money("mtd_origin_gmv").alias("mtd_origin_gmv"),
        money("mtd_final_gmv").alias("mtd_final_gmv"), money("mtd_commission").alias("mtd_commission"),
        "mtd_final_order_number",
        safe_ratio("mtd_final_gmv", "mtd_origin_gmv").alias("final_rate"),
        safe_ratio("mtd_commission", "mtd_final_gmv").alias("commission_rate"),
        safe_ratio("mtd_final_gmv", "mtd_final_order_number").alias("price"))


def formatted_team_report(team: DataFrame) -> DataFrame:
    """Team performance as display text: yuan or units of 10,000, and percentages."""
    return team.select(
        "anchor_name", format_amount("mtd_final_gmv").alias("mtd_final_gmv"),
        format_amount("mtd_commission").alias("mtd_commission"),
        format_percent("final_rate").alias("final_rate"),
        format_percent("commission_rate").alias("commission_rate"))


def anchor_target_progress(daily: DataFrame, targets: DataFrame, p: Periods) -> DataFrame:
    """Month-to-date final GMV against target per anchor; anchors with only one side are kept."""
    actual = (daily.where(between_days("order_date", p.mtd_start, p.yesterday))
              .groupBy("anchor_name").agg(F.sum("final_gmv").alias("final_gmv")))
    target = (targets.where(F.col("month") == p.month_text).groupBy("anchor_name")
              .agg(F.sum(F.col("target") * TARGET_UNIT).alias("target")))
    j = actual.join(target, "anchor_name", "full")
    return j.select("anchor_name", money(F.coalesce("final_gmv", zero_money())).alias("final_gmv"),
                    money(F.coalesce("target", zero_money())).alias("target"),
                    safe_ratio(F.coalesce("final_gmv", zero_money()),
                               F.coalesce("target", zero_money())).alias("attainment"))


def clip_income(clips: DataFrame) -> Column:
    return F.coalesce(F.col("anchor_income"), zero_money()) + F.coalesce(F.col("service_income"), zero_money())


def company_scorecard(daily: DataFrame, forecast: DataFrame, clips: DataFrame, targets: DataFrame,
                      p: Periods) -> DataFrame:
    """Company-wide yesterday and month-to-date sales, income (forecast share plus clips) and target."""
    y = F.col("order_date") == F.lit(p.yesterday)
    mtd = between_days("order_date", p.mtd_start, p.yesterday)
    sales = daily.where(mtd).select("order_date", "origin_gmv", "final_gmv")
    income = forecast.where(mtd).select("order_date", F.col("company_income").alias("income"))
    clip = clips.where(mtd).select("order_date", clip_income(clips).cast("double").alias("income"))
    tgt = targets.where(F.col("month") == p.month_text).select((F.col("target") * TARGET_UNIT).alias("target"))
    both = (sales.unionByName(income, allowMissingColumns=True)
            .unionByName(clip, allowMissingColumns=True).unionByName(tgt, allowMissingColumns=True))
    z = zero_money()
    agg = both.agg(
        F.coalesce(_sum_if(y, "origin_gmv"), z).alias("y_origin_gmv"),
        F.coalesce(_sum_if(y, "final_gmv"), z).alias("y_final_gmv"),
        F.coalesce(_sum_if(y, "income"), F.lit(0.0)).alias("y_income"),
        F.coalesce(F.sum("origin_gmv"), z).alias("mtd_origin_gmv"),
        F.coalesce(F.sum("final_gmv"), z).alias("mtd_final_gmv"),
        F.coalesce(F.sum("income"), F.lit(0.0)).alias("mtd_income"),
        F.coalesce(F.sum("target"), z).alias("mtd_target"))
    return agg.select(money("y_origin_gmv").alias("y_origin_gmv"), money("y_final_gmv").alias("y_final_gmv"),
                      "y_income", money("mtd_origin_gmv").alias("mtd_origin_gmv"),
                      money("mtd_final_gmv").alias("mtd_final_gmv"), "mtd_income",
                      money("mtd_target").alias("mtd_target"),
                      safe_ratio("mtd_final_gmv", "mtd_target").alias("attainment"))


def project_scorecard(daily: DataFrame, forecast: DataFrame, clips: DataFrame, anchors: DataFrame,
                      targets: DataFrame, p: Periods, pinned: tuple[str, ...] = ()) -> DataFrame:
    """The company scorecard per project group (the anchor's group leader), in pinned order.

    ``anchors`` is the account dimension reduced to one row per anchor. Clip
    income forms its own 'clips' group (its sales are not live sales, as in
    the company scorecard). Named groups in ``pinned`` come first, the
    company total last, the rest by month-to-date final GMV.
    """
    y = F.col("order_date") == F.lit(p.yesterday)
    mtd = between_days("order_date", p.mtd_start, p.yesterday)
    grp = anchors.select("anchor_name", F.coalesce("leader_name", F.lit("unassigned")).alias("project"))
    sales = daily.where(mtd).select("order_date", "anchor_name", "origin_gmv", "final_gmv")
    income = forecast.where(mtd).select("order_date", "anchor_name", F.col("company_income").alias("income"))
    tgt = targets.where(F.col("month") == p.month_text).select(
        "anchor_name", (F.col("target") * TARGET_UNIT).alias("target"))
    rows = (sales.unionByName(income, allowMissingColumns=True).unionByName(tgt, allowMissingColumns=True)
            .join(F.broadcast(grp), "anchor_name", "left")
            .withColumn("project", F.coalesce("project", F.lit("unassigned"))).drop("anchor_name"))
    clip = clips.where(mtd).select("order_date", F.lit("clips").alias("project"),
                                   clip_income(clips).cast("double").alias("income"))
    allrows = rows.unionByName(clip, allowMissingColumns=True)
    z = zero_money()
    measures = {
        "y_origin_gmv": F.coalesce(_sum_if(y, "origin_gmv"), z),
        "y_final_gmv": F.coalesce(_sum_if(y, "final_gmv"), z),
        "mtd_origin_gmv": F.coalesce(F.sum("origin_gmv"), z),
        "mtd_final_gmv": F.coalesce(F.sum("final_gmv"), z),
        "mtd_income": F.coalesce(F.sum("income"), F.lit(0.0)),
        "mtd_target": F.coalesce(F.sum("target"), z),
    }
    out = with_total_row(allrows, ["project"], measures,
                         {"attainment": safe_ratio("mtd_final_gmv", "mtd_target")})
    pin = F.lit(len(pinned))
    for i, name in enumerate(pinned):
        pin = F.when(F.col("project") == name, F.lit(i)).otherwise(pin)
    prio = F.when(F.col("is_total"), F.lit(len(pinned) + 1)).otherwise(pin)
    w = Window.orderBy(prio, F.col("mtd_final_gmv").desc(), F.col("project"))
    return out.select("is_total", "project",
                      *[money(c).alias(c) for c in ("y_origin_gmv", "y_final_gmv", "mtd_origin_gmv",
                                                    "mtd_final_gmv")],
                      "mtd_income", money("mtd_target").alias("mtd_target"), "attainment") \
        .withColumn("position", F.row_number().over(w))


def target_leaderboard(daily: DataFrame, anchors: DataFrame, targets: DataFrame, p: Periods,
                       apprentices: tuple[str, ...] = ()) -> DataFrame:
    """Anchors numbered by priority (with a target first), then final GMV and target.

    Anchors with neither sales nor a target are dropped; ``apprentices`` are flagged.
    """
    actual = (daily.where(between_days("order_date", p.mtd_start, p.yesterday))
              .groupBy("anchor_name").agg(F.sum("final_gmv").alias("final_gmv")))
    target = (targets.where(F.col("month") == p.month_text).groupBy("anchor_name")
              .agg(F.sum(F.col("target") * TARGET_UNIT).alias("target")))
    j = actual.join(target, "anchor_name", "full").join(
        F.broadcast(anchors.select("anchor_name", "leader_name")), "anchor_name", "left")
    j = j.where(F.col("final_gmv").isNotNull() | F.col("target").isNotNull())
    prio = F.when(F.coalesce(F.col("target"), F.lit(0)) > 0, 0).otherwise(1)
    w = Window.orderBy(prio, F.col("final_gmv").desc_nulls_last(), F.col("target").desc_nulls_last(),
                       F.col("anchor_name"))
    return j.select(
        F.row_number().over(w).alias("position"), "anchor_name", "leader_name",
        money(F.coalesce("final_gmv", zero_money())).alias("final_gmv"),
        money(F.coalesce("target", zero_money())).alias("target"),
        safe_ratio("final_gmv", "target").alias("attainment"),
        F.col("anchor_name").isin(*apprentices).alias("is_apprentice") if apprentices
        else F.lit(False).alias("is_apprentice"))


def combined_gmv(daily: DataFrame, offline: DataFrame, p: Periods) -> DataFrame:
    """Online plus offline final GMV per anchor, regrouped so each name appears once, total last."""
    on = (daily.where(between_days("order_date", p.mtd_start, p.yesterday))
          .select("anchor_name", F.col("final_gmv").alias("online_gmv")))
    off = (offline.where(between_days("live_date", p.mtd_start, p.yesterday))
           .select("anchor_name", F.col("final_gmv").alias("offline_gmv")))
    both = on.unionByName(off, allowMissingColumns=True)
    z = zero_money()
    per = both.groupBy("anchor_name").agg(F.coalesce(F.sum("online_gmv"), z).alias("online_gmv"),
                                          F.coalesce(F.sum("offline_gmv"), z).alias("offline_gmv"))
    per = per.withColumn("total_gmv", F.col("online_gmv") + F.col("offline_gmv"))
    out = with_total_row(per, ["anchor_name"], {
        "online_gmv": F.sum("online_gmv"), "offline_gmv": F.sum("offline_gmv"),
        "total_gmv": F.sum("total_gmv")})
    w = Window.orderBy(F.col("is_total").asc(), F.col("total_gmv").desc(), F.col("anchor_name"))
    return out.select(F.row_number().over(w).cast("int").alias("position"), "is_total",
                      F.when(~F.col("is_total"), F.col("anchor_name")).alias("anchor_name"),
                      money("online_gmv").alias("online_gmv"), money("offline_gmv").alias("offline_gmv"),
                      money("total_gmv").alias("total_gmv"))


def item_listing(daily: DataFrame, cohort: DataFrame, p: Periods) -> DataFrame:
    """Month-to-date cohort items with first sale, submission time, BD and return rate by GMV."""
    rows = in_cohort(daily, cohort).where(between_days("order_date", p.mtd_start, p.yesterday))
    latest = F.struct(F.col("order_date"), F.col("item_title"))
    g = rows.groupBy("anchor_name", "item_id").agg(
        F.max_by(F.struct("item_title", "product_submit_at", "bd_name"), latest).alias("__last"),
        F.min("first_sell_at").alias("first_sell_at"),
        F.sum("origin_gmv").alias("origin_gmv"), F.sum("final_gmv").alias("final_gmv"))
    return g.select(
        "anchor_name", "item_id", F.col("__last.item_title").alias("item_title"), "first_sell_at",
        money("origin_gmv").alias("origin_gmv"), money("final_gmv").alias("final_gmv"),
        (F.lit(1.0) - safe_ratio("final_gmv", "origin_gmv")).alias("return_rate_gmv"),
        F.col("__last.product_submit_at").alias("product_submit_at"),
        F.col("__last.bd_name").alias("bd_name"))


def protected_items(daily: DataFrame, p: Periods, min_gmv: int = 30000, offset_days: int = -3) -> DataFrame:
    """Yesterday's rows with at least ``min_gmv`` gross sales, stamped with a protection date."""
    return daily.where((F.col("order_date") == F.lit(p.yesterday)) & (F.col("origin_gmv") >= min_gmv)).select(
        "order_date", "account_id", "item_id", "item_title", "anchor_name", "origin_gmv", "final_gmv",
        F.lit(p.as_of + dt.timedelta(days=offset_days)).alias("protected_until"))


def high_value_items(daily: DataFrame, ranges: DataFrame, min_final_gmv: int = 10000) -> DataFrame:
    """Rows above ``min_final_gmv`` final GMV inside per-account date ranges, with category levels.

    ``ranges`` holds (account_id, start_date, end_date); the range test is a
    residual on the account equi-join.
    """
    r = ranges.select(F.col("account_id").alias("__ra"), F.col("start_date").alias("__rs"),
                      F.col("end_date").alias("__re"))
    cond = ((F.col("account_id") == F.col("__ra")) & (F.col("order_date") >= F.col("__rs"))
            & (F.col("order_date") <= F.col("__re")))
    rows = daily.where(F.col("final_gmv") > min_final_gmv).join(r, cond, "left_semi")
    return _listed(rows)


def high_value_days(daily: DataFrame, start: dt.date, end: dt.date, min_final_gmv: int = 10000) -> DataFrame:
    """As :func:`high_value_items`, with the same dates for every account, which prunes the mart's days."""
    return _listed(daily.where(between_days("order_date", start, end) & (F.col("final_gmv") > min_final_gmv)))


def _listed(rows: DataFrame) -> DataFrame:
    """High-value rows with their rates and category levels."""
    fr = safe_ratio("final_gmv", "origin_gmv")
    return rows.select(
        "order_date", "account_id", "item_id", "item_title", "anchor_name", "origin_gmv", "final_gmv",
        fr.alias("final_rate"), (F.lit(1.0) - fr).alias("return_rate_gmv"),
        path_level("item_category", 1).alias("category_1"),
        path_level("item_category", 2).alias("category_2"),
        path_level("item_category", -1).alias("category_3"))


def best_sellers(daily: DataFrame, p: Periods) -> DataFrame:
    """Last week's item and anchor totals ranked by gross GMV, with rates."""
    rows = daily.where(between_days("order_date", p.week_start, p.week_end)).withColumn("commission", commission())
    g = rows.groupingSets([["item_id"], ["anchor_name"]], "item_id", "anchor_name").agg(
        F.sum("origin_gmv").alias("origin_gmv"), F.sum("final_gmv").alias("final_gmv"),
        F.sum("origin_order_number").alias("origin_order_number"),
        F.sum("final_order_number").alias("final_order_number"),
        F.sum("commission").alias("commission"), F.grouping_id().alias("__gid"))
    g = g.select(F.when(F.col("__gid") == 1, "item").otherwise("anchor").alias("level"),
                 F.when(F.col("__gid") == 1, F.col("item_id")).otherwise(F.col("anchor_name")).alias("name"),
                 "origin_gmv", "final_gmv", "origin_order_number", "final_order_number", "commission")
    g = rank_rows(g, ["level"], [F.col("origin_gmv").desc_nulls_last(), "name"])
    r = standard_ratios()
    return g.select("level", "name", F.col("position").cast("int").alias("position"),
                    money("origin_gmv").alias("origin_gmv"), money("final_gmv").alias("final_gmv"),
                    "origin_order_number", "final_order_number", money("commission").alias("commission"),
                    r["final_rate"].alias("final_rate"), r["return_rate"].alias("return_rate"))


def refund_rates(daily: DataFrame, cohort: DataFrame, p: Periods, min_gmv: int = 500) -> DataFrame:
    """Yesterday's refund rate by GMV per cohort item above ``min_gmv``, with a total of the kept rows."""
    rows = in_cohort(daily, cohort).where(F.col("order_date") == F.lit(p.yesterday))
    per = (rows.groupBy("item_id").agg(F.sum("origin_gmv").alias("origin_gmv"),
                                        F.sum("final_gmv").alias("final_gmv"))
           .where(F.col("origin_gmv") > min_gmv))
    out = with_total_row(per, ["item_id"], {"origin_gmv": F.sum("origin_gmv"),
                                            "final_gmv": F.sum("final_gmv")})
    return out.select(
        "is_total", F.when(~F.col("is_total"), F.col("item_id")).alias("item_id"),
        money("origin_gmv").alias("origin_gmv"), money("final_gmv").alias("final_gmv"),
        money(F.col("origin_gmv") - F.col("final_gmv")).alias("refund_gmv"),
        safe_ratio(F.col("origin_gmv") - F.col("final_gmv"), "origin_gmv").alias("refund_rate"))


def unregistered_items(daily: DataFrame, links: DataFrame, excluded_accounts: DataFrame,
                       p: Periods, back_days: int = 92) -> DataFrame:
    """Items sold since the floor month with no approved product link, outside the excluded accounts."""
    floor = (p.as_of - dt.timedelta(days=back_days)).replace(day=1)
    registered = links.where((F.col("link_status") == "approved") & F.col("product_id").isNotNull()) \
        .select("item_id").distinct()
    rows = (daily.where(F.col("order_date") >= F.lit(floor))
            .join(excluded_accounts, "account_id", "left_anti")
            .join(registered, "item_id", "left_anti"))
    g = rows.groupBy("item_id").agg(
        F.array_join(F.array_sort(F.collect_set("anchor_name")), ",").alias("anchors"),
        F.sum("final_gmv").alias("final_gmv"), F.max("item_title").alias("item_title"),
        F.min("order_date").alias("first_sale_date"))
    return g.select("item_id", "anchors", money("final_gmv").alias("final_gmv"), "item_title",
                    "first_sale_date")


def external_sourcing_rate(daily: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Monthly share of final GMV from items with no BD owner."""
    rows = daily.where(between_days("order_date", start, end))
    g = rows.groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.sum("final_gmv").alias("final_gmv"),
        F.coalesce(F.sum(F.when(F.col("bd_name").isNull(), F.col("final_gmv"))), zero_money()).alias("no_bd_gmv"))
    return g.select("month", money("final_gmv").alias("final_gmv"), money("no_bd_gmv").alias("no_bd_gmv"),
                    safe_ratio("no_bd_gmv", "final_gmv").alias("rate"))


def bd_daily_gmv(daily: DataFrame, excluded_items: DataFrame, p: Periods) -> DataFrame:
    """Daily sales per anchor and BD owner, listed offline items excluded."""
    rows = (daily.where(between_days("order_date", p.mtd_start, p.yesterday))
            .join(excluded_items.where(F.col("item_id").isNotNull()), "item_id", "left_anti")
            .withColumn("commission", commission()))
    g = rows.groupBy("order_date", "anchor_name", "bd_name").agg(
        F.sum("origin_gmv").alias("origin_gmv"), F.sum("final_gmv").alias("final_gmv"),
        F.sum("commission").alias("commission"))
    return g.select("order_date", "anchor_name", "bd_name", money("origin_gmv").alias("origin_gmv"),
                    money("final_gmv").alias("final_gmv"), money("commission").alias("commission"))


def event_day_gmv(calendar: DataFrame, daily: DataFrame) -> DataFrame:
    """Each event calendar row with that account's sales and commission on the day."""
    per = (daily.withColumn("commission", commission())
           .groupBy(F.col("account_id").alias("__a"), F.col("order_date").alias("__d"))
           .agg(F.sum("final_gmv").alias("final_gmv"), F.sum("commission").alias("commission")))
    cond = (F.col("account_id") == F.col("__a")) & (F.col("live_date") == F.col("__d"))
    return calendar.join(per, cond, "left").select(
        "live_date", "account_id", money("final_gmv").alias("final_gmv"),
        money("commission").alias("commission"))


def bd_gmv_breakdown(daily: DataFrame, p: Periods) -> DataFrame:
    """Last week's final GMV per BD, self-sourced and unregistered buckets, and a total."""
    rows = daily.where(between_days("order_date", p.week_start, p.week_end)).withColumn(
        "bucket", F.when(F.col("bd_name").isNotNull(), F.col("bd_name"))
        .when(F.col("product_id").isNotNull(), F.lit("self-sourced")).otherwise(F.lit("unregistered"))
    ).withColumn("commission", commission())
    out = with_total_row(rows, ["bucket"], {"final_gmv": F.sum("final_gmv"),
                                            "commission": F.sum("commission")})
    return out.select("is_total", F.when(~F.col("is_total"), F.col("bucket")).alias("bucket"),
                      money("final_gmv").alias("final_gmv"), money("commission").alias("commission"),
                      safe_ratio("commission", "final_gmv").alias("commission_rate"))


def bd_product_counts(daily: DataFrame, p: Periods, min_gmv: int = 200) -> DataFrame:
    """Distinct products sold per BD and anchor last week, counting rows with at least ``min_gmv``."""
    rows = daily.where(between_days("order_date", p.week_start, p.week_end) & (F.col("final_gmv") >= min_gmv))
    return rows.groupBy("bd_name", "anchor_name").agg(F.count_distinct("product_id").alias("products"))


def bd_anchor_coverage(daily: DataFrame, p: Periods, team_size: int = 13, min_gmv: int = 200) -> DataFrame:
    """Share of the anchor team each BD served last week (anchors over ``min_gmv`` final GMV)."""
    rows = daily.where(between_days("order_date", p.week_start, p.week_end) & F.col("bd_name").isNotNull())
    per = rows.groupBy("bd_name", "anchor_name").agg(F.sum("final_gmv").alias("gmv")).where(F.col("gmv") > min_gmv)
    g = per.groupBy("bd_name").agg(F.count(F.lit(1)).alias("anchors"))
    return g.select("bd_name", "anchors", (F.col("anchors") / F.lit(float(team_size))).alias("coverage"))


def roster_levels(roster: DataFrame, per_bd: DataFrame, measures: list[str]) -> DataFrame:
    """Roster BDs with their measures (zero if inactive), plus team and overall rows.

    ``roster`` holds (team, bd_name); ``per_bd`` (bd_name, measures...).
    """
    r = roster.select("team", F.col("bd_name").alias("bd"))
    m = per_bd.withColumnRenamed("bd_name", "bd")
    dense = r.join(m, "bd", "left").fillna(0, subset=measures)
    g = dense.rollup("team", "bd").agg(*[F.sum(c).alias(c) for c in measures],
                                        F.grouping_id().alias("__gid"))
    return g.withColumn("level", F.when(F.col("__gid") == 0, "bd").when(F.col("__gid") == 1, "team")
                        .otherwise("all")).drop("__gid")


def bd_target_progress(daily: DataFrame, bd_targets: DataFrame, roster: DataFrame, p: Periods) -> DataFrame:
    """Month-to-date final GMV against target per roster BD, team and overall."""
    actual = (daily.where(between_days("order_date", p.mtd_start, p.yesterday) & F.col("bd_name").isNotNull())
              .groupBy("bd_name").agg(F.sum("final_gmv").alias("actual")))
    target = bd_targets.where(F.col("month") == p.month_text).groupBy("bd_name").agg(F.sum("target").alias("target"))
    per = actual.join(target, "bd_name", "full").select(
        "bd_name", F.coalesce("actual", zero_money()).alias("actual"),
        F.coalesce("target", zero_money()).alias("target"))
    out = roster_levels(roster, per, ["actual", "target"])
    return out.select("level", "team", "bd", money("actual").alias("actual"), money("target").alias("target"),
                      safe_ratio("actual", "target").alias("attainment"))


def report_cards(daily: DataFrame, accounts: DataFrame, p: Periods) -> DataFrame:
    """One nested payload per group leader: yesterday's sales by anchor, largest first."""
    rows = (daily.where(F.col("order_date") == F.lit(p.yesterday))
            .join(F.broadcast(accounts.select("account_id", "leader_name")), "account_id", "inner")
            .where(F.col("leader_name").isNotNull()).withColumn("commission", commission()))
    per = rows.groupBy("leader_name", "anchor_name").agg(F.sum("final_gmv").alias("final_gmv"),
                                                         F.sum("commission").alias("commission"))
    g = per.groupBy("leader_name").agg(
        F.sum("final_gmv").alias("total_final_gmv"),
        F.collect_list(F.struct(
            (-F.col("final_gmv")).alias("__k"), F.col("anchor_name").alias("anchor"),
            money("final_gmv").alias("final_gmv"), money("commission").alias("commission"))).alias("__a"))
    anchors = F.transform(F.array_sort("__a"), lambda s: F.struct(
        s["anchor"].alias("anchor"), s["final_gmv"].alias("final_gmv"), s["commission"].alias("commission")))
    out = g.select("leader_name", money("total_final_gmv").alias("total_final_gmv"), anchors.alias("anchors"))
    payload = F.to_json(F.struct(F.col("leader_name").alias("leader"), F.col("total_final_gmv"),
                                 F.col("anchors")))
    return out.withColumn("payload", payload)
