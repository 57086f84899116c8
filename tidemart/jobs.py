"""Runnable jobs: each takes a Spark session and a warehouse folder and returns a DataFrame.

A job reads the raw tables of ``root`` (``<root>/<table>.parquet``), builds
the models it needs and returns its result lazily; the caller writes or
collects it. Run dates and report parameters use their documented defaults
and can be changed through the underlying model functions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.plans import clips, ingest
from tidemart.plans.details import ORDER_FACT_COLUMNS
from tidemart.plans.reports import freshness, items, operations, reviews, sales
from tidemart.plans.warehouse import Warehouse
from tidemart.functions.time import ntz
from tidemart.session import scratch_path
from tidemart.sources import grids
from tidemart.sources.schemas import BROKER_FEED
from tidemart.sources.tables import Tables
from tidemart.streaming import batch as inc
from tidemart.streaming import details as detail_refresh
from tidemart.streaming import exports as export_ingest
from tidemart.streaming import mart as mart_refresh
from tidemart.streaming import orders as order_stream
from tidemart.streaming import platform


# Models a job's plan reads more than once; those are written once and read back.
FACTS = frozenset({"order_detail"})
# Order partitions of the stream jobs below, which start from an empty state; long histories take more.
STREAM_BUCKETS = 8
FACTS_AND_MART = frozenset({"order_detail", "daily_sales"})
# About one landing day each: with fewer, a large feed's days are all split together, and streams take more batches.
LANDING_PARTITIONS = 400


def _wh(spark: SparkSession, root: str, keep: frozenset = frozenset()) -> Warehouse:
    return Warehouse(spark, root, materialize=keep)


# Ingest and snapshots.

def ingest_seller_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current seller order per o_id, first product flattened, times local."""
    return _wh(spark, root).seller_snapshot.select(*ingest.SELLER_COLUMNS)


def ingest_broker_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current broker-side order per o_id."""
    return _wh(spark, root).broker_snapshot.select(*ingest.BROKER_COLUMNS)


def ingest_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaign items merged per campaign and item, insert-only columns kept from the first snapshot."""
    return _wh(spark, root).campaign_items


def ingest_order_exports(spark: SparkSession, root: str) -> DataFrame:
    """Conformed commission, remix and network export rows."""
    return _wh(spark, root).exports


def ingest_live_records(spark: SparkSession, root: str) -> DataFrame:
    """Broadcast records per account and start time."""
    return _wh(spark, root).live_records


def sheet_targets(spark: SparkSession, root: str) -> DataFrame:
    """Typed monthly anchor targets."""
    return _wh(spark, root).targets


def sheet_manual_owners(spark: SparkSession, root: str) -> DataFrame:
    """Typed hand-entered item owners."""
    return _wh(spark, root).manual_owners


def sheet_tenures(spark: SparkSession, root: str) -> DataFrame:
    """Typed clip roster tenures."""
    return _wh(spark, root).tenures


def sheet_records(spark: SparkSession, root: str) -> DataFrame:
    """Every hand-kept sheet as header-named records."""
    return grids.sheet_records(_wh(spark, root).grid)


# Details and dimensions.

def order_fact(spark: SparkSession, root: str) -> DataFrame:
    """Seller order detail with the broker side."""
    return _wh(spark, root).order_fact


def broker_order_fact(spark: SparkSession, root: str) -> DataFrame:
    """Broker order detail."""
    return _wh(spark, root).broker_order_fact


def remix_order_fact(spark: SparkSession, root: str) -> DataFrame:
    """Detail of remix-export orders."""
    return _wh(spark, root).remix_order_fact


def commission_split_fact(spark: SparkSession, root: str) -> DataFrame:
    """Commission split per order and clip author."""
    return _wh(spark, root).commission_split_fact


def network_order_fact(spark: SparkSession, root: str) -> DataFrame:
    """Detail of agency-network orders."""
    return _wh(spark, root).network_order_fact


def account_dim(spark: SparkSession, root: str) -> DataFrame:
    """Account dimension."""
    return _wh(spark, root).account_dim


def user_dim(spark: SparkSession, root: str) -> DataFrame:
    """User dimension."""
    return _wh(spark, root).user_dim


def supplier_dim(spark: SparkSession, root: str) -> DataFrame:
    """Supplier dimension."""
    return _wh(spark, root).supplier_dim


def bd_product_dim(spark: SparkSession, root: str) -> DataFrame:
    """BD-sourced product dimension."""
    return _wh(spark, root).bd_product_dim


def anchor_product_dim(spark: SparkSession, root: str) -> DataFrame:
    """Anchor-sourced product dimension."""
    return _wh(spark, root).anchor_product_dim


def review_fact(spark: SparkSession, root: str) -> DataFrame:
    """Review events, decoded."""
    return _wh(spark, root).review_fact


def link_fact(spark: SparkSession, root: str) -> DataFrame:
    """Item-to-product links."""
    return _wh(spark, root).link_fact


def campaign_dim(spark: SparkSession, root: str) -> DataFrame:
    """Campaign dimension."""
    return _wh(spark, root).campaign_dim


def campaign_item_fact(spark: SparkSession, root: str) -> DataFrame:
    """Campaign item detail."""
    return _wh(spark, root).campaign_item_fact


def supplier_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Dated supplier ownership history."""
    return _wh(spark, root).supplier_ownership


def item_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Dated item ownership history."""
    return _wh(spark, root).item_ownership


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """The central daily sales mart."""
    return _wh(spark, root).daily_sales


def clip_remix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Remix clip sales per business day, tier and author."""
    return _wh(spark, root, FACTS).clip_remix_daily


def clip_editor_daily(spark: SparkSession, root: str) -> DataFrame:
    """Clip editor sales per business day, tier and account."""
    return _wh(spark, root, FACTS).clip_editor_daily


def clip_network_daily(spark: SparkSession, root: str) -> DataFrame:
    """Agency-network clip sales per business day, tier and network id."""
    return _wh(spark, root).clip_network_daily


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of still-valid commission finally earned, per anchor and order age."""
    return _wh(spark, root).retention_curve


def income_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Predicted month-to-date income per anchor and day."""
    return _wh(spark, root, FACTS).income_forecast.drop("company_rate")


def target_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Monthly target attainment per anchor."""
    return _wh(spark, root, FACTS).target_attainment


# Sales reports.

def cohort_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One leader's cohort: yesterday and month-to-date GMV, commission and target attainment."""
    w = _wh(spark, root)
    return sales.cohort_scorecard(w.daily_sales, w.targets, w.cohort, w.periods)


def item_performance(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date performance per cohort anchor and item, with anchor subtotals."""
    w = _wh(spark, root)
    return sales.item_performance(w.daily_sales, w.cohort, w.periods)


def team_performance(spark: SparkSession, root: str) -> DataFrame:
    """Yesterday and month-to-date per cohort anchor, name variants merged."""
    return _wh(spark, root).team_performance


def formatted_team_report(spark: SparkSession, root: str) -> DataFrame:
    """Team performance as display text."""
    return sales.formatted_team_report(_wh(spark, root).team_performance)


def anchor_target_progress(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date final GMV against target per anchor."""
    w = _wh(spark, root)
    return sales.anchor_target_progress(w.daily_sales, w.targets, w.periods)


def company_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Company-wide yesterday and month-to-date sales, income and target."""
    w = _wh(spark, root, FACTS_AND_MART)
    return sales.company_scorecard(w.daily_sales, w.income_forecast, w.clip_all, w.targets, w.periods)


def project_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The company scorecard per project group, in pinned order."""
    w = _wh(spark, root, FACTS_AND_MART)
    return sales.project_scorecard(w.daily_sales, w.income_forecast, w.clip_all, w.anchors, w.targets,
                                   w.periods)


def target_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Anchors numbered by priority, final GMV and target."""
    w = _wh(spark, root)
    return sales.target_leaderboard(w.daily_sales, w.anchors, w.targets, w.periods)


def combined_gmv(spark: SparkSession, root: str) -> DataFrame:
    """Online plus offline final GMV per anchor, total last."""
    w = _wh(spark, root)
    return sales.combined_gmv(w.daily_sales, w.sheet("offline_sales"), w.periods)


def item_listing(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date cohort items with first sale, BD and return rate by GMV."""
    w = _wh(spark, root)
    return sales.item_listing(w.daily_sales, w.cohort, w.periods)


def protected_items(spark: SparkSession, root: str) -> DataFrame:
    """Yesterday's big-selling item rows with a protection date."""
    w = _wh(spark, root)
    return sales.protected_items(w.daily_sales, w.periods)


def high_value_items(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date item rows above 10,000 final GMV for every account, with category levels."""
    w = _wh(spark, root)
    return sales.high_value_days(w.daily_sales, w.periods.mtd_start, w.periods.yesterday)


def best_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Last week's item and anchor totals ranked by gross GMV."""
    w = _wh(spark, root)
    return sales.best_sellers(w.daily_sales, w.periods)


def refund_rates(spark: SparkSession, root: str) -> DataFrame:
    """Yesterday's refund rate by GMV per cohort item, with a total."""
    w = _wh(spark, root)
    return sales.refund_rates(w.daily_sales, w.cohort, w.periods)


def unregistered_items(spark: SparkSession, root: str) -> DataFrame:
    """Items sold since the floor month with no registered product."""
    from tidemart.plans.reports.common import leader_accounts
    w = _wh(spark, root)
    return sales.unregistered_items(w.daily_sales, w.link_fact, leader_accounts(w.raw("accounts")), w.periods)


def item_commission_rates(spark: SparkSession, root: str) -> DataFrame:
    """Items over 1,000 month-to-date final GMV per account with their dominant rate pair and link status."""
    w = _wh(spark, root)
    return items.item_commission_rates(w.live_order_fact, w.account_dim, w.link_fact, w.periods)


def external_sourcing_rate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of final GMV from items with no BD owner."""
    import datetime as dt
    w = _wh(spark, root)
    p = w.periods
    month_end = (p.mtd_start + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    return sales.external_sourcing_rate(w.daily_sales, p.mtd_start.replace(month=1), month_end)


def bd_daily_gmv(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per anchor and BD, offline items excluded."""
    w = _wh(spark, root)
    return sales.bd_daily_gmv(w.daily_sales, w.sheet("exclusions", "items"), w.periods)


def event_day_gmv(spark: SparkSession, root: str) -> DataFrame:
    """Event calendar rows with the account's sales that day."""
    w = _wh(spark, root)
    return sales.event_day_gmv(w.sheet("event_calendar"), w.daily_sales)


def bd_gmv_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Last week's final GMV per BD and sourcing bucket, with a total."""
    w = _wh(spark, root)
    return sales.bd_gmv_breakdown(w.daily_sales, w.periods)


def bd_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct products sold per BD and anchor last week."""
    w = _wh(spark, root)
    return sales.bd_product_counts(w.daily_sales, w.periods)


def bd_anchor_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of the anchor team each BD served last week."""
    w = _wh(spark, root)
    return sales.bd_anchor_coverage(w.daily_sales, w.periods)


def bd_target_progress(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date final GMV against target per roster BD, team and overall."""
    w = _wh(spark, root)
    return sales.bd_target_progress(w.daily_sales, w.sheet("bd_targets"), w.sheet("bd_teams"), w.periods)


def report_cards(spark: SparkSession, root: str) -> DataFrame:
    """One nested payload per group leader of yesterday's sales by anchor."""
    w = _wh(spark, root)
    return sales.report_cards(w.daily_sales, w.account_dim, w.periods)


# Delivery, clips, settlement and finance.

def delivery_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Cohort item-days with many orders not fully shipped."""
    w = _wh(spark, root)
    return operations.delivery_backlog(w.daily_sales, w.cohort, w.periods)


def delivery_bands(spark: SparkSession, root: str) -> DataFrame:
    """Counts of recent cohort item-days per shipping-rate band."""
    w = _wh(spark, root)
    return operations.delivery_bands(w.daily_sales, w.cohort, w.periods)


def clip_delivery_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Clip item-days before yesterday not fully shipped, with title alerts."""
    w = _wh(spark, root, FACTS)
    return operations.clip_delivery_backlog(w.clip_orders, w.periods)


def supplier_shipping_sla(spark: SparkSession, root: str) -> DataFrame:
    """Shipping time, late orders and returns per supplier and maker."""
    import datetime as dt
    w = _wh(spark, root)
    p = w.periods
    start = dt.datetime.combine(p.week_start, dt.time(4))
    run_at = dt.datetime.combine(p.as_of, dt.time(5))
    return operations.supplier_shipping_sla(w.order_fact, w.link_fact, w.raw("products"), w.supplier_dim,
                                            start, start + dt.timedelta(days=7), run_at)


def clip_channel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Clip sales yesterday and month-to-date by channel, tier, owner and label."""
    w = _wh(spark, root, FACTS)
    return operations.clip_channel_summary(w.clip_editor_daily, w.clip_remix_daily, w.clip_network_daily,
                                           w.sheet("account_labels"), w.periods)


def clip_item_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Clip items ranked per owner by month-to-date and yesterday's orders."""
    w = _wh(spark, root, FACTS)
    return operations.clip_item_ranking(w.clip_orders, w.sheet("account_labels"), w.periods)


def daily_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Settled amounts per settlement day and account, plus a clip row per day."""
    w = _wh(spark, root)
    return operations.daily_settlement(w.order_fact, w.account_dim, w.periods)


def clip_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Settled clip commission per day, channel and tier."""
    w = _wh(spark, root, FACTS)
    return operations.clip_settlement(w.clip_orders, w.periods)


def finance_detail(spark: SparkSession, root: str) -> DataFrame:
    """Finance detail per day, account, item and rate pair, with a total row."""
    return _wh(spark, root).finance_detail


def finance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Finance summary per anchor with a total row."""
    w = _wh(spark, root)
    return operations.finance_summary(w.finance_detail, w.account_dim)


def forecast_report(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date forecast summary per anchor with its share of company income."""
    w = _wh(spark, root, FACTS)
    return operations.forecast_report(w.income_forecast, w.periods)


def ad_spend_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ad KPI of the lead anchor."""
    import datetime as dt
    w = _wh(spark, root, FACTS)
    return operations.ad_spend_kpi(w.sheet("ad_spend"), w.sheet("rebates"), w.daily_sales, w.targets,
                                   w.order_fact, w.account_dim, dt.date(2024, 1, 1), dt.date(2024, 6, 30))


def live_session_gmv(spark: SparkSession, root: str) -> DataFrame:
    """Valid sales of linked items inside each planned live session."""
    w = _wh(spark, root)
    return operations.live_session_gmv(w.sheet("live_plans"), w.order_fact, w.link_fact, w.raw("users"))


def off_air_commission(spark: SparkSession, root: str) -> DataFrame:
    """Commission of the lead account's orders placed outside every broadcast."""
    w = _wh(spark, root, FACTS)
    return operations.off_air_commission(w.order_fact, w.remix_order_fact, w.live_records)


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Rows received since yesterday per source."""
    import datetime as dt
    w = _wh(spark, root)
    since = dt.datetime.combine(w.periods.yesterday, dt.time(0))
    return freshness.source_freshness(w.raw("order_feed"), w.raw("broker_feed"), w.raw("campaign_items"),
                                      w.grid, since)


# Catalogue and review reports.

def bd_intake(spark: SparkSession, root: str) -> DataFrame:
    """BD products awaiting stocking and stocked last week."""
    w = _wh(spark, root)
    return reviews.bd_intake(w.raw("products"), w.supplier_dim, w.week())


def bd_supplier_onboarding(spark: SparkSession, root: str) -> DataFrame:
    """New approved suppliers per BD last week."""
    w = _wh(spark, root)
    return reviews.bd_supplier_onboarding(w.raw("suppliers"), w.supplier_dim, w.week())


def bd_pass_rate(spark: SparkSession, root: str) -> DataFrame:
    """Stocked over reviewed BD products per BD and team, month to date."""
    w = _wh(spark, root)
    return reviews.bd_pass_rate(w.raw("products"), w.supplier_dim, w.sheet("bd_teams"), w.periods.mtd_start,
                                w.periods.yesterday)


def bd_cost_reject_rate(spark: SparkSession, root: str) -> DataFrame:
    """Cost-review rejections over cost-reviewed BD products per BD and team, month to date."""
    w = _wh(spark, root)
    return reviews.bd_cost_reject_rate(w.raw("products"), w.supplier_dim, w.sheet("bd_teams"),
                                       w.periods.mtd_start, w.periods.yesterday)


def withdrawn_products(spark: SparkSession, root: str) -> DataFrame:
    """On-sale BD products that were withdrawn."""
    w = _wh(spark, root)
    return reviews.withdrawn_products(w.raw("products"), w.raw("reviews"), w.supplier_dim, w.raw("users"),
                                      w.week()[1])


def cost_audit_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per BD: cost-reviewed products, first rejections and last passes."""
    w = _wh(spark, root)
    return reviews.cost_audit_rates(w.raw("reviews"), w.raw("products"), w.supplier_dim, w.week())


def review_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Hours each review waited, and each reviewer's share within 24 hours."""
    w = _wh(spark, root)
    return reviews.review_turnaround(w.raw("reviews"), w.raw("product_edits"), w.raw("products"),
                                     w.review_fact, w.week())


def bd_product_review_trail(spark: SparkSession, root: str) -> DataFrame:
    """Review trail of BD-sourced products."""
    w = _wh(spark, root)
    return reviews.bd_product_review_trail(w.review_fact, w.bd_product_dim, w.supplier_dim, w.raw("users"),
                                           w.categories)


def anchor_product_review_trail(spark: SparkSession, root: str) -> DataFrame:
    """Review trail of anchor-sourced products."""
    w = _wh(spark, root)
    return reviews.anchor_product_review_trail(w.review_fact, w.anchor_product_dim, w.raw("users"),
                                               w.categories)


def supplier_review_trail(spark: SparkSession, root: str) -> DataFrame:
    """Review trail of suppliers."""
    w = _wh(spark, root)
    return reviews.supplier_review_trail(w.review_fact, w.supplier_dim)


def review_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Role, action, outcome and attempt numbers for each review of the week's BD products."""
    return _wh(spark, root).review_timeline


def review_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct products per BD at each review stage."""
    return _wh(spark, root).review_funnel


def qc_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """First and last QC pass and reject counts per BD."""
    return _wh(spark, root).qc_outcomes


def rejection_severity(spark: SparkSession, root: str) -> DataFrame:
    """Worst rejection reason per QC rejection, counted per BD."""
    return _wh(spark, root).rejection_severity


def price_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Cost-rejected products with price and commission before and now."""
    return _wh(spark, root).price_adjustments


def reconcile_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the eight review-funnel identities."""
    return _wh(spark, root).reconcile_funnel


def review_weekly_report(spark: SparkSession, root: str) -> DataFrame:
    """The weekly review risk tables as (table, JSON record) rows."""
    w = _wh(spark, root)
    return reviews.review_weekly_report({
        "timeline": w.review_timeline, "funnel": w.review_funnel, "qc_outcomes": w.qc_outcomes,
        "rejection_severity": w.rejection_severity, "price_adjustments": w.price_adjustments,
        "reconciliation": w.reconcile_funnel})


# Incremental and streaming jobs. Each writes its state below a fresh folder
# under the session's checkpoint root and returns what it reads back.

def land_raw_orders(spark: SparkSession, root: str) -> DataFrame:
    """Land the order feed as a raw copy partitioned by landing day and account, and read it back."""
    w = _wh(spark, root)
    landing = scratch_path(spark, "landing-orders")
    inc.land_raw(w.raw("order_feed"), landing)
    return inc.read_landed(spark, landing)


def lookback_window(spark: SparkSession, root: str) -> DataFrame:
    """Order records of the 2024-05-10 06:00-08:00 extract window, widened by the late-data look-back."""
    w = _wh(spark, root)
    rows = inc.lookback_slice(w.raw("order_feed"), dt.datetime(2024, 5, 10, 6), dt.datetime(2024, 5, 10, 8))
    return rows.select("oid", "distributor_id", "update_time", "cps_order_status", "order_trade_amount",
                       "fetched_at")


def restatement_start(spark: SparkSession, root: str) -> DataFrame:
    """Earliest business day touched by the changes fetched on 2024-06-10."""
    w = _wh(spark, root)
    return inc.restatement_start(w.raw("order_feed"), w.raw("broker_feed"), dt.datetime(2024, 6, 10),
                                 dt.datetime(2024, 6, 11))


def replay_landed_range(spark: SparkSession, root: str) -> DataFrame:
    """Replay the landed extracts of 2024-03-01..07 into the current snapshot; newer rows are kept."""
    w = _wh(spark, root)
    landing = scratch_path(spark, "landing-orders")
    inc.land_raw(w.raw("order_feed"), landing)
    begin, end = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 8)
    landed = inc.read_landed(spark, landing, begin.date(), (end - dt.timedelta(days=1)).date())
    landed = landed.where((F.col("fetched_at") >= ntz(begin)) & (F.col("fetched_at") < ntz(end)))
    replayed = ingest.seller_snapshot(landed.drop("land_day", "account_id"), w.seller_snapshot)
    return replayed.select(*ingest.SELLER_COLUMNS)


def _land_feed(spark: SparkSession, feed: DataFrame, name: str) -> str:
    """Land a feed as one file per day, or several for a day too large for one task."""
    landing = scratch_path(spark, f"landing-{name}")
    (feed.withColumn("land_day", F.to_date("fetched_at")).hint("rebalance", LANDING_PARTITIONS, "land_day").write
     .option("compression", "zstd").partitionBy("land_day").mode("overwrite").parquet(landing))
    return landing


def stream_order_upsert(spark: SparkSession, root: str, max_files: int = 50) -> DataFrame:
    """Stream the landed seller feed in micro-batches into the keyed order snapshot."""
    w = _wh(spark, root)
    landing = _land_feed(spark, w.raw("order_feed"), "orders")
    state = scratch_path(spark, "stream-orders")
    log = order_stream.seller_log(spark, f"{state}/log")
    stream = order_stream.feed_stream(spark, landing, _with_day(w.raw("order_feed").schema), max_files, "parquet")
    order_stream.stream_upsert(stream.drop("land_day"), log, ingest.flatten_seller_orders, f"{state}/checkpoint")
    return log.read().select(*ingest.SELLER_COLUMNS)


def _with_day(schema):
    from pyspark.sql import types as T
    return T.StructType(schema.fields + [T.StructField("land_day", T.DateType(), True)])


def stream_broker_upsert(spark: SparkSession, root: str, max_files: int = 50) -> DataFrame:
    """Stream the landed broker feed in micro-batches into the keyed broker snapshot."""
    w = _wh(spark, root)
    landing = _land_feed(spark, w.raw("broker_feed"), "brokers")
    state = scratch_path(spark, "stream-brokers")
    log = order_stream.broker_log(spark, f"{state}/log")
    stream = order_stream.feed_stream(spark, landing, _with_day(BROKER_FEED), max_files, "parquet")
    order_stream.stream_upsert(stream.drop("land_day"), log, ingest.flatten_broker_orders, f"{state}/checkpoint")
    return log.read().select(*ingest.BROKER_COLUMNS)


def _order_streams(spark: SparkSession, w: Warehouse, max_files: int) -> tuple[DataFrame, DataFrame]:
    """Both order feeds, landed as files and read back as streams."""
    feeds = [("order_feed", w.raw("order_feed").schema), ("broker_feed", BROKER_FEED)]
    return tuple(order_stream.feed_stream(spark, _land_feed(spark, w.raw(name), name), _with_day(schema), max_files, "parquet")
                 .drop("land_day") for name, schema in feeds)


def refresh_order_details(spark: SparkSession, root: str, max_files: int = 100) -> DataFrame:
    """Stream both order feeds and keep the order details, clip details included, current; returns the order fact."""
    w = _wh(spark, root, frozenset({"exports"}))
    state = scratch_path(spark, "order-details")
    tables = detail_refresh.OrderTables(spark, f"{state}/orders", w.exports, STREAM_BUCKETS)
    detail_refresh.follow_orders(tables, *_order_streams(spark, w, max_files), f"{state}/checkpoint")
    return tables.read("order_detail").select(*ORDER_FACT_COLUMNS)


def refresh_daily_mart(spark: SparkSession, root: str, max_files: int = 100) -> DataFrame:
    """Stream both order feeds and keep the daily mart restated from each batch's earliest day."""
    w = _wh(spark, root)
    state = scratch_path(spark, "daily-mart")
    store = mart_refresh.refresh_daily_mart(spark, root, *_order_streams(spark, w, max_files), state,
                                            f"{state}/checkpoint", w.as_of, STREAM_BUCKETS)
    return store.read(w.daily_sales.schema)


def refresh_clip_marts(spark: SparkSession, root: str, max_files: int = 100) -> DataFrame:
    """Stream both order feeds and keep the three clip marts restated from each batch's earliest day; returns them stacked."""
    w = _wh(spark, root)
    state = scratch_path(spark, "clip-marts")
    stores = mart_refresh.refresh_clip_marts(spark, root, *_order_streams(spark, w, max_files), state,
                                             f"{state}/checkpoint", w.as_of, STREAM_BUCKETS)
    return clips.stacked_marts(*[store.read(getattr(w, name).schema) for name, store in stores.items()])


def sync_platform_tables(spark: SparkSession, root: str) -> DataFrame:
    """Take over the operational tables' changes from 2024-06-01 to 2024-06-19; returns one row per changed row."""
    copies = platform.PlatformCopies(spark, scratch_path(spark, "platform"))
    return platform.sync_platform(copies, Tables(spark, root), dt.datetime(2024, 6, 19, 23, 59, 59), dt.datetime(2024, 6, 1))


def ingest_new_export_files(spark: SparkSession, root: str) -> DataFrame:
    """Load export files as they arrive (here: files up to mid-March, then the rest), each exactly once."""
    w = _wh(spark, root)
    job = export_ingest.ExportIngest(spark, scratch_path(spark, "exports"))
    job.run(w.grid, F.col("drop_day") < F.lit("2024-03-15"))
    job.run(w.grid)
    job.run(w.grid)
    return job.read()


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the scheduled refresh into a fresh folder and return the daily mart it wrote."""
    from tidemart.plans.refresh import refresh_warehouse
    return refresh_warehouse(spark, root, scratch_path(spark, "warehouse"))


def export_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Export files per account, kind and day up to yesterday; days without a file are gaps to re-crawl."""
    w = _wh(spark, root)
    return freshness.export_coverage(w.grid, w.periods.yesterday)


def anchor_delivery_status(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date ship rate per anchor with its alert band."""
    w = _wh(spark, root)
    return operations.anchor_delivery_status(w.daily_sales, w.periods)
