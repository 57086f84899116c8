"""Clip totals, order moves, restarts and look-backs that must not lose or double rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemart.functions.time import business_date
from tidemart.plans.reports.reviews import reconcile_funnel
from tidemart.plans.warehouse import Warehouse
from tidemart.streaming.exports import ExportIngest
from tidemart.streaming.store import write_version


def test_clip_orders_add_up_to_the_clip_marts(spark, data_dir):
    w = Warehouse(spark, f"{data_dir}/sf0.1")
    money = F.sum("final_gmv").cast("decimal(20,2)")
    marts = w.clip_all.groupBy("order_date", "channel", "tier").agg(F.sum("final_order_number"), money)
    orders = (w.clip_orders.withColumn("order_date", business_date("order_create_time"))
              .withColumn("valid", F.col("order_status") != "invalid").groupBy("order_date", "channel", "tier")
              .agg(F.count_if("valid"), F.sum(F.when(F.col("valid"), F.col("order_trade_amount")).otherwise(0))
                   .cast("decimal(20,2)")))
    want = {tuple(r) for r in marts.collect()}
    assert want and {tuple(r) for r in orders.collect()} == want


def test_a_product_without_bd_is_no_violation(spark):
    counts = {c: 1 for c in ("submitted", "qc_passed", "in_cost", "reached_qc")}
    funnel = spark.range(1).select(F.lit(None).cast("string").alias("bd_name"), *[
        F.lit(counts.get(c, 0)).alias(c) for c in ("submitted", "before_qc", "in_qc", "qc_rejected", "qc_passed", "skipped_qc",
                                                   "in_cost", "cost_rejected", "cost_passed")])
    qc = spark.range(1).select(F.lit(None).cast("string").alias("bd_name"), *[
        F.lit(v).alias(c) for c, v in (("reached_qc", 1), ("first_rejected", 0), ("first_passed", 1), ("last_rejected", 0),
                                       ("last_passed", 1))])
    severity = spark.createDataFrame([], "bd_name string, which string, severity string, products long")
    assert reconcile_funnel(funnel, qc, severity).count() == 0
    assert {r.check[0] for r in reconcile_funnel(funnel, qc.withColumn("last_passed", F.lit(0)), severity).collect()} == {"4", "6"}


def test_a_stopped_ledger_write_does_not_skip_files(spark, tmp_path):
    job = ExportIngest(spark, str(tmp_path))
    write_version(spark.createDataFrame([("a",)], "file_path string"), job.ledger, "run", 1)
    write_version(spark.createDataFrame([("b",)], "file_path string"), job.ledger, "run", 2)
    (tmp_path / "ledger/run=2/_SUCCESS").rename(tmp_path / "stopped")
    assert [r.file_path for r in job.processed_files().collect()] == ["a"]
