"""Helpers shared by the reports: cohorts, commission and the standard ratios."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.numeric import safe_ratio

MONEY = "decimal(20,5)"


def money(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def commission() -> Column:
    """Anchor-side plus broker-side estimated income of a mart row."""
    return F.col("estimated_income") + F.coalesce(F.col("estimated_service_income"), F.lit(0))


def between_days(c: str, start: dt.date, end: dt.date) -> Column:
    return F.col(c).between(F.lit(start), F.lit(end))


def leader_cohort(accounts_raw: DataFrame) -> DataFrame:
    """Anchor names of the accounts led by the smallest non-NULL group leader.

    The leader is a one-row aggregate of the fixed-size accounts table, joined
    back by broadcast.
    """
    leader = accounts_raw.agg(F.min("group_leader").alias("__gl"))
    return (accounts_raw.join(F.broadcast(leader), F.col("group_leader") == F.col("__gl"), "inner")
            .where(F.col("anchor_name").isNotNull()).select("anchor_name").distinct())


def leader_accounts(accounts_raw: DataFrame) -> DataFrame:
    """Account ids (text) of the smallest non-NULL group leader."""
    leader = accounts_raw.agg(F.min("group_leader").alias("__gl"))
    return (accounts_raw.join(F.broadcast(leader), F.col("group_leader") == F.col("__gl"), "inner")
            .select(F.col("account_id").cast("string").alias("account_id")).distinct())


def in_cohort(daily: DataFrame, cohort: DataFrame) -> DataFrame:
    return daily.join(F.broadcast(cohort), "anchor_name", "left_semi")


def standard_ratios(prefix: str = "") -> dict[str, Column]:
    """final_rate, commission_rate, price and return_rate from summed columns (NULL on a 0 divisor)."""
    p = prefix
    return {
        "final_rate": safe_ratio(f"{p}final_gmv", f"{p}origin_gmv"),
        "commission_rate": safe_ratio(f"{p}commission", f"{p}final_gmv"),
        "price": safe_ratio(f"{p}final_gmv", f"{p}final_order_number"),
        "return_rate": F.lit(1.0) - safe_ratio(f"{p}final_order_number", f"{p}origin_order_number"),
    }
