"""The scheduled warehouse refresh: every load and model, in dependency order, written as tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemart.plans.calendar import DEFAULT_AS_OF
from tidemart.plans.warehouse import Warehouse


def _save(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


# Tables the refresh writes, in the order it writes them.
LOADS = ("seller_snapshot", "broker_snapshot", "campaign_items", "exports", "live_records", "targets",
         "manual_owners", "tenures", "rate_overrides", "categories")
MODELS = ("order_detail", "broker_order_fact", "remix_order_fact", "commission_split_fact", "network_order_fact",
          "account_dim", "user_dim", "supplier_dim", "link_fact", "bd_product_dim", "anchor_product_dim",
          "review_fact", "campaign_dim", "campaign_item_fact", "supplier_ownership")
DERIVED = ("item_ownership", "daily_sales", "retention_curve", "income_forecast")


def read_refreshed(spark: SparkSession, root: str, target: str, as_of: dt.date = DEFAULT_AS_OF) -> Warehouse:
    """A warehouse whose models are the tables a refresh wrote to ``target``.

    Reports built on it read those tables (with column pruning and partition
    pruning on ``order_date``) instead of rebuilding snapshots from the feeds.
    """
    from tidemart.plans.marts import DAILY_COLUMNS
    t = target.rstrip("/")
    overrides = {name: spark.read.parquet(f"{t}/{name}") for name in LOADS + MODELS + DERIVED}
    overrides["daily_sales"] = overrides["daily_sales"].select(*DAILY_COLUMNS)
    return Warehouse(spark, root, as_of, overrides=overrides)


def refresh_warehouse(spark: SparkSession, root: str, target: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild every table of ``target`` from the raw tables of ``root``; returns the daily mart.

    Each stage is written before the next one reads it, which cuts the
    lineage (a lost executor recomputes from the last written stage) and
    lets later stages read compact, column-pruned Parquet. Every table is
    fully replaced, so rerunning on unchanged input writes the same tables
    and a run stopped midway is completed by running it again.
    """
    t = target.rstrip("/")
    src = Warehouse(spark, root, as_of)
    read = spark.read.parquet

    # 1. Loads: snapshots of the feeds, campaign items, exports and sheets.
    loads = {name: getattr(src, name) for name in LOADS}
    for name, df in loads.items():
        _save(df, f"{t}/{name}")
    loaded = Warehouse(spark, root, as_of, tables=src.tables,
                       overrides={name: read(f"{t}/{name}") for name in loads})

    # 2. Details and dimensions.
    models = {name: getattr(loaded, name) for name in MODELS}
    for name, df in models.items():
        _save(df, f"{t}/{name}")
    built = {name: read(f"{t}/{name}") for name in list(loads) + list(models)}
    detailed = Warehouse(spark, root, as_of, tables=src.tables, overrides=built)
    _save(detailed.item_ownership, f"{t}/item_ownership")
    built["item_ownership"] = read(f"{t}/item_ownership")

    # 3. The daily mart, partitioned by business day.
    marted = Warehouse(spark, root, as_of, tables=src.tables, overrides=built)
    _save(marted.daily_sales, f"{t}/daily_sales", "order_date")
    daily = read(f"{t}/daily_sales").select(*marted.daily_sales.columns)
    built["daily_sales"] = daily

    # 4. Curve, then forecast.
    final = Warehouse(spark, root, as_of, tables=src.tables, overrides=built)
    _save(final.retention_curve, f"{t}/retention_curve")
    built["retention_curve"] = read(f"{t}/retention_curve")
    final = Warehouse(spark, root, as_of, tables=src.tables, overrides=built)
    _save(final.income_forecast, f"{t}/income_forecast")
    return daily
