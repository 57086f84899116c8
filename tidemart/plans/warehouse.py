"""One warehouse folder wired into its models.

``Warehouse`` reads the raw tables of a folder and exposes every model as a
lazily built DataFrame. Nothing is computed until a result is written or
collected; models used by several outputs are the same logical plan, so
Spark reuses their exchanges within one query.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.plans import clips, details, dims, forecast, ingest, marts, ownership, targets
from tidemart.plans.reports import common, operations, reviews, sales
from tidemart.plans.calendar import DEFAULT_AS_OF, Periods
from tidemart.session import scratch_path
from tidemart.sources import grids
from tidemart.sources.tables import Tables


class Warehouse:
    """Models of one folder of raw tables, for one run date."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                 tables: Tables | None = None, overrides: dict[str, DataFrame] | None = None,
                 materialize: bool | frozenset = False):
        """``overrides`` replaces named models (for example a snapshot read from a change log).

        ``materialize`` names the models to write once as Parquet below the
        session's checkpoint folder and read back (``True``: the order detail
        and the daily mart). A job names the models its plan reads more than
        once: later branches then start from compact files instead of
        repeating the snapshot shuffle, and a lost executor recomputes from
        those files. Models read once are not written.
        """
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.periods = Periods(as_of)
        self.tables = tables or Tables(spark, root)
        self.materialize = materialize
        self._scratch: str | None = None
        for name, df in (overrides or {}).items():
            self.__dict__[name] = df

    # Models written once when materializing: the ones several branches of
    # one plan read, whose lineage includes a shuffle of every order version.
    SHARED = ("order_detail", "daily_sales")

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once and continue from the written copy (when materializing)."""
        chosen = self.SHARED if self.materialize is True else (self.materialize or ())
        if name not in chosen:
            return df
        if self._scratch is None:
            self._scratch = scratch_path(self.spark, "models")
        path = f"{self._scratch}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # Raw tables.
    def raw(self, name: str) -> DataFrame:
        return self.tables[name]

    # Snapshots of the landed feeds.
    @cached_property
    def seller_snapshot(self) -> DataFrame:
        return ingest.seller_snapshot(self.raw("order_feed"))

    @cached_property
    def broker_snapshot(self) -> DataFrame:
        return ingest.broker_snapshot(self.raw("broker_feed"))

    @cached_property
    def campaign_items(self) -> DataFrame:
        return ingest.merge_campaign_items(self.raw("campaign_items"))

    # Grids.
    @cached_property
    def grid(self) -> DataFrame:
        return self.raw("grid_rows")

    @cached_property
    def sheet_rows(self) -> DataFrame:
        """Data rows of every hand-kept sheet, split from headers and trailing notes once."""
        return self.keep("sheet_rows", grids.sheet_data_rows(self.grid))

    @cached_property
    def exports(self) -> DataFrame:
        return self.keep("exports", grids.conform_exports(self.grid))

    @cached_property
    def live_records(self) -> DataFrame:
        return grids.live_records(self.grid)

    @cached_property
    def targets(self) -> DataFrame:
        return grids.sheet_targets(self.sheet_rows)

    @cached_property
    def manual_owners(self) -> DataFrame:
        return grids.sheet_manual_owners(self.sheet_rows)

    @cached_property
    def tenures(self) -> DataFrame:
        return grids.sheet_tenures(self.sheet_rows)

    @cached_property
    def rate_overrides(self) -> DataFrame:
        return self.keep("rate_overrides", grids.sheet_rate_overrides(self.sheet_rows))

    @cached_property
    def categories(self) -> DataFrame:
        return grids.sheet_categories(self.sheet_rows)

    def sheet(self, name: str, *args) -> DataFrame:
        return getattr(grids, f"sheet_{name}")(self.sheet_rows, *args)

    # Details.
    @cached_property
    def order_detail(self) -> DataFrame:
        """The order fact with the broker's settlement amount."""
        return self.keep("order_detail", details.order_detail(self.seller_snapshot, self.broker_snapshot))

    @cached_property
    def order_fact(self) -> DataFrame:
        return self.order_detail.select(*details.ORDER_FACT_COLUMNS)

    @cached_property
    def broker_order_fact(self) -> DataFrame:
        return details.broker_order_fact(self.broker_snapshot)

    @cached_property
    def remix_order_fact(self) -> DataFrame:
        return details.remix_order_fact(self.exports, self.order_fact)

    @cached_property
    def commission_split_fact(self) -> DataFrame:
        return details.commission_split_fact(self.exports, self.order_fact)

    @cached_property
    def network_order_fact(self) -> DataFrame:
        return details.network_order_fact(self.exports, self.order_fact)

    @cached_property
    def clip_order_ids(self) -> DataFrame:
        """Order ids credited to clip channels: named in the remix or commission export."""
        return self.keep("clip_order_ids", grids.export_order_ids(self.grid, ("remix", "commission")))

    @cached_property
    def live_order_fact(self) -> DataFrame:
        """Order facts without remix and commission-split orders.

        Only the export ids matter for this set difference, so the clip
        facts themselves are not built.
        """
        return marts.live_orders(self.order_detail, self.clip_order_ids)

    # Dimensions.
    @cached_property
    def account_dim(self) -> DataFrame:
        return self.keep("account_dim", dims.account_dim(self.raw("accounts"), self.raw("users")))

    @cached_property
    def user_dim(self) -> DataFrame:
        return dims.user_dim(self.raw("users"))

    @cached_property
    def supplier_dim(self) -> DataFrame:
        return dims.supplier_dim(self.raw("suppliers"), self.raw("users"))

    @cached_property
    def bd_product_dim(self) -> DataFrame:
        return dims.bd_product_dim(self.raw("products"))

    @cached_property
    def anchor_product_dim(self) -> DataFrame:
        return dims.anchor_product_dim(self.raw("products"))

    @cached_property
    def review_fact(self) -> DataFrame:
        return dims.review_fact(self.raw("reviews"), self.raw("users"))

    @cached_property
    def link_fact(self) -> DataFrame:
        return dims.link_fact(self.raw("links"))

    @cached_property
    def campaign_dim(self) -> DataFrame:
        return dims.campaign_dim(self.campaign_items)

    @cached_property
    def campaign_item_fact(self) -> DataFrame:
        return dims.campaign_item_fact(self.campaign_items)

    # Ownership.
    @cached_property
    def supplier_ownership(self) -> DataFrame:
        return ownership.supplier_ownership(self.raw("handovers"), self.raw("suppliers"))

    @cached_property
    def item_ownership(self) -> DataFrame:
        return self.keep("item_ownership", ownership.item_ownership(
            self.link_fact, self.raw("products"), self.supplier_ownership, self.raw("users"),
            self.campaign_items, self.categories, self.manual_owners))

    # Marts.
    @cached_property
    def daily_sales(self) -> DataFrame:
        return self.keep("daily_sales", marts.daily_sales(self.live_order_fact, self.account_dim,
                                                          self.rate_overrides, self.item_ownership,
                                                          self.as_of))

    def product_bd(self) -> DataFrame:
        """BD name of each product through its supplier (NULL when unknown)."""
        s = self.supplier_dim.select("supplier_id", "bd_name", "supplier_name")
        return self.raw("products").select(
            F.col("id").cast("string").alias("product_id"),
            F.col("supplier_id").cast("string").alias("supplier_id")).join(s, "supplier_id", "left")

    # Clip marts.
    @cached_property
    def clip_remix_daily(self) -> DataFrame:
        return self.keep("clip_remix_daily", clips.clip_remix_daily(
            self.commission_split_fact, self.remix_order_fact, self.tenures))

    @cached_property
    def clip_editor_daily(self) -> DataFrame:
        return self.keep("clip_editor_daily", clips.clip_editor_daily(
            self.order_fact, self.remix_order_fact, self.broker_order_fact, self.tenures,
            self.sheet("campaign_tiers")))

    @cached_property
    def clip_network_daily(self) -> DataFrame:
        return self.keep("clip_network_daily", clips.clip_network_daily(self.network_order_fact, self.tenures))

    @cached_property
    def clip_all(self) -> DataFrame:
        return clips.clip_totals(self.clip_editor_daily, self.clip_remix_daily, self.clip_network_daily)

    # Forecast and targets.
    @cached_property
    def retention_curve(self) -> DataFrame:
        training = forecast.training_orders(self.live_order_fact, self.account_dim,
                                            self.sheet("exclusions", "orders"), self.as_of)
        return forecast.retention_curve(training)

    @cached_property
    def income_forecast(self) -> DataFrame:
        p = self.periods
        return forecast.income_forecast(self.daily_sales, self.retention_curve, self.account_dim,
                                        self.rate_overrides, self.as_of, p.mtd_start, p.yesterday)

    @cached_property
    def target_attainment(self) -> DataFrame:
        return targets.target_attainment(self.targets, self.account_dim, self.daily_sales, self.clip_all)

    # Report inputs.
    @cached_property
    def cohort(self) -> DataFrame:
        """Anchor names of the smallest group leader's accounts."""
        return common.leader_cohort(self.raw("accounts"))

    @cached_property
    def anchors(self) -> DataFrame:
        return targets.one_row_per_anchor(self.account_dim)

    @cached_property
    def clip_orders(self) -> DataFrame:
        return clips.clip_orders(self.order_fact, self.remix_order_fact, self.commission_split_fact,
                                 self.broker_order_fact, self.network_order_fact, self.tenures,
                                 self.sheet("campaign_tiers"))

    def week(self):
        return self.periods.week_bounds()

    @cached_property
    def review_timeline(self) -> DataFrame:
        p = self.periods
        return reviews.review_timeline(self.raw("reviews"), self.raw("products"), self.supplier_dim,
                                       self.raw("users"), (p.week_start, p.week_end))

    @cached_property
    def review_funnel(self) -> DataFrame:
        return reviews.review_funnel(self.review_timeline)

    @cached_property
    def qc_outcomes(self) -> DataFrame:
        return reviews.qc_outcomes(self.review_timeline)

    @cached_property
    def rejection_severity(self) -> DataFrame:
        p = self.periods
        return reviews.rejection_severity(self.raw("reviews"), self.raw("products"), self.supplier_dim,
                                          self.sheet("deny_reasons"), (p.week_start, p.week_end))

    @cached_property
    def price_adjustments(self) -> DataFrame:
        return reviews.price_adjustments(self.review_timeline, self.raw("reviews"), self.raw("products"),
                                         self.raw("product_edits"), self.raw("users"),
                                         self.sheet("deny_reasons"), self.week())

    @cached_property
    def reconcile_funnel(self) -> DataFrame:
        return reviews.reconcile_funnel(self.review_funnel, self.qc_outcomes, self.rejection_severity)

    @cached_property
    def team_performance(self) -> DataFrame:
        return sales.team_performance(self.daily_sales, self.cohort, self.periods)

    @cached_property
    def finance_detail(self) -> DataFrame:
        return operations.finance_detail(self.live_order_fact, self.account_dim, self.link_fact, self.periods)
