"""Source freshness: rows received per feed since yesterday."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.time import ntz


def source_freshness(order_feed: DataFrame, broker_feed: DataFrame, campaign_items: DataFrame,
                     grid: DataFrame, since: dt.datetime) -> DataFrame:
    """One row per source with its rows since ``since`` (0 when none).

    Feeds count rows fetched since then; export drops count data rows of
    files whose date folder is that day or later. The tests reach the scans.
    """
    day = F.lit(since.date().isoformat())
    fresh = F.col("fetched_at") >= ntz(since)
    exported = F.col("file_path").startswith("drops/") & (F.col("row_no") > 0)
    feeds = {
        "order_feed": order_feed.where(fresh), "broker_feed": broker_feed.where(fresh),
        "campaign_items": campaign_items.where(fresh),
        "exports": grid.where(exported & (F.get(F.split("file_path", "/"), 3) >= day)),
    }
    counts = [feed.agg(F.lit(name).alias("source"), F.count(F.lit(1)).alias("row_count")) for name, feed in feeds.items()]
    return reduce(DataFrame.unionByName, counts)


def export_coverage(grid: DataFrame, until) -> DataFrame:
    """Per account, export kind and day, how many export files arrived; days with none are gaps.

    Days run from each (kind, account)'s first drop day to ``until``. The
    calendar is a date spine per (kind, account), so it grows with the
    number of exporting accounts, not with rows; files are counted once per
    day folder.
    """
    parts = F.split(F.col("file_path"), "/")
    drops = grid.where(F.col("file_path").startswith("drops/")).select(
        F.get(parts, 1).alias("export_kind"), F.get(parts, 2).alias("account_id"),
        F.try_to_date(F.get(parts, 3), "yyyy-MM-dd").alias("day"), "file_path").distinct()
    files = drops.groupBy("export_kind", "account_id", "day").agg(F.count(F.lit(1)).alias("files"))
    first = drops.groupBy("export_kind", "account_id").agg(F.min("day").alias("__first"))
    spans = first.where(F.col("__first") <= F.lit(until))
    days = spans.select("export_kind", "account_id", F.explode(
        F.sequence(F.col("__first"), F.lit(until))).alias("day"))
    out = days.join(files, ["export_kind", "account_id", "day"], "left")
    return out.select("export_kind", "account_id", "day", F.coalesce("files", F.lit(0)).alias("files"),
                      F.col("files").isNull().alias("missing"))
