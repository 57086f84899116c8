"""Monthly target attainment per anchor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.operators.merge import pick_per_key

MONEY = "decimal(20,5)"
TARGET_UNIT = 10000


def one_row_per_anchor(accounts: DataFrame) -> DataFrame:
    """The account dimension reduced to one row per anchor name (latest update, then greatest id)."""
    return pick_per_key(accounts.where(F.col("anchor_name").isNotNull()), ["anchor_name"],
                        [F.col("updated_at").desc_nulls_last(),
                         F.col("account_id").cast("bigint").desc_nulls_last()])


def clip_owner(accounts: DataFrame) -> DataFrame:
    """One-row frame with the anchor name of the clip line's first account (smallest id)."""
    clip = accounts.where(F.col("line") == 2)
    return clip.agg(F.min_by("anchor_name", F.col("account_id").cast("bigint")).alias("__clip_owner"))


def target_attainment(targets: DataFrame, accounts: DataFrame, daily: DataFrame,
                      clips: DataFrame) -> DataFrame:
    """Per target row: quarter, targets in yuan and actual sales (live, else clips for the clip owner, else 0).

    ``clips`` is the stacked clip marts (channel, order_date, origin_gmv, final_gmv).
    """
    t = targets.withColumns({
        "year": F.substring_index("month", "-", 1),
        "__m": F.substring_index("month", "-", -1),
    })
    anchors = one_row_per_anchor(accounts).select(
        "anchor_name", "anchor_status_label", "leader_name", "line_label")
    live = (daily.withColumn("__month", F.date_format("order_date", "yyyy-MM"))
            .groupBy(F.col("anchor_name").alias("__la"), F.col("__month").alias("__lm"))
            .agg(F.sum("origin_gmv").alias("__lo"), F.sum("final_gmv").alias("__lf"),
                 F.count(F.lit(1)).alias("__ln")))
    clip = (clips.withColumn("__month", F.date_format("order_date", "yyyy-MM"))
            .groupBy("__month").agg(F.sum("origin_gmv").alias("__co"), F.sum("final_gmv").alias("__cf")))
    owner = clip_owner(accounts)
    j = (t.join(anchors, "anchor_name", "left")
         .join(live, (F.col("anchor_name") == F.col("__la")) & (F.col("month") == F.col("__lm")), "left")
         .join(F.broadcast(owner), F.col("anchor_name") == F.col("__clip_owner"), "left")
         .join(clip, F.col("__clip_owner").isNotNull() & (F.col("month") == F.col("__month")), "left"))
    terminated = F.col("anchor_status_label") == "terminated"
    zero = F.lit(0).cast(MONEY)
    has_live = F.col("__ln").isNotNull()
    return j.select(
        "year", F.col("__m").alias("month"),
        (F.lit(1) + F.floor((F.col("__m").try_cast("int") - 1) / 3)).cast("int").alias("quarter"),
        "anchor_name",
        F.when(terminated | F.col("leader_name").isNull(), F.lit("terminated"))
        .otherwise(F.col("leader_name")).alias("group_leader"),
        F.when(terminated, F.lit("")).otherwise(F.coalesce("line_label", F.lit(""))).alias("line"),
        (F.col("target") * TARGET_UNIT).cast(MONEY).alias("origin_target"),
        F.when(has_live, F.coalesce("__lo", zero)).otherwise(F.coalesce("__co", zero)).cast(MONEY).alias("origin_finish"),
        (F.col("target_final") * TARGET_UNIT).cast(MONEY).alias("final_target"),
        F.when(has_live, F.coalesce("__lf", zero)).otherwise(F.coalesce("__cf", zero)).cast(MONEY).alias("final_finish"),
    )
