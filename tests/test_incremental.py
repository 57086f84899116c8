"""Incremental and streaming jobs give the batch results, whatever the batch boundaries or restarts."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

import duckdb
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidemart import jobs
from tidemart.plans import ingest, ownership
from tidemart.sources import grids
from tidemart.sources.schemas import ORDER_FEED
from tidemart.sources.tables import Tables
from tidemart.streaming import exports as export_ingest
from tidemart.streaming import orders as order_stream


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def same(a, b):
    cols = a.columns
    rows = b.select(*cols).collect()
    assert_same(a, cols, [tuple(r) for r in rows])


def test_stream_order_upsert_equals_batch(spark, small):
    same(jobs.stream_order_upsert(spark, small, max_files=7), jobs.ingest_seller_orders(spark, small))


def test_stream_broker_upsert_equals_batch(spark, small):
    same(jobs.stream_broker_upsert(spark, small, max_files=7), jobs.ingest_broker_orders(spark, small))


def test_stream_survives_a_stop_and_restart(spark, small):
    feed = Tables(spark, small)["order_feed"]
    landing = f"{fresh_dir()}/landing"
    feed.withColumn("land_day", F.to_date("fetched_at")).write.partitionBy("land_day").json(landing)
    state = fresh_dir()
    log = order_stream.seller_log(spark, f"{state}/log")
    schema = ORDER_FEED.add("land_day", "date")

    def per_batch(df, batch_id):
        log.append(batch_id, ingest.flatten_seller_orders(df.drop("land_day")))

    first = order_stream.run_available(order_stream.feed_stream(spark, landing, schema, max_files=3),
                                       per_batch, f"{state}/checkpoint", processing_time="100 milliseconds")
    deadline = time.time() + 120
    while (first.lastProgress is None or first.lastProgress["batchId"] < 1) and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    assert log.deltas(), "the first run committed no batch"
    order_stream.run_available(order_stream.feed_stream(spark, landing, schema, max_files=3),
                               per_batch, f"{state}/checkpoint").awaitTermination()
    same(log.read().select(*ingest.SELLER_COLUMNS), jobs.ingest_seller_orders(spark, small))
    log.compact()
    same(log.read().select(*ingest.SELLER_COLUMNS), jobs.ingest_seller_orders(spark, small))


def test_compaction_keeps_the_snapshot(spark, small):
    feed = Tables(spark, small)["order_feed"]
    log = order_stream.seller_log(spark, f"{fresh_dir()}/log")
    days = sorted(r[0] for r in feed.select(F.to_date("fetched_at")).distinct().collect())
    for i, part in enumerate([days[: len(days) // 3], days[len(days) // 3: 2 * len(days) // 3], days[2 * len(days) // 3:]]):
        log.append(i, ingest.flatten_seller_orders(feed.where(F.to_date("fetched_at").isin(part))))
        log.compact_if_due(2)
    assert log.base_version() == 1
    same(log.read().select(*ingest.SELLER_COLUMNS), jobs.ingest_seller_orders(spark, small))


def test_refresh_daily_mart_equals_batch_mart(spark, small):
    same(jobs.refresh_daily_mart(spark, small, max_files=9), jobs.daily_sales(spark, small))


def test_refresh_daily_mart_finds_owners_once_for_all_batches(spark, small, monkeypatch):
    build, calls = ownership.item_ownership, []
    monkeypatch.setattr(ownership, "item_ownership", lambda *args: calls.append(1) or build(*args))
    jobs.refresh_daily_mart(spark, small, max_files=60)
    assert len(calls) == 2  # once for the batches, once for the schema of the result


def test_export_ingest_loads_each_file_once(spark, small):
    grid = Tables(spark, small)["grid_rows"]
    job = export_ingest.ExportIngest(spark, fresh_dir())
    first = job.run(grid, F.col("drop_day") < F.lit("2024-03-01"))
    rest = job.run(grid)
    again = job.run(grid)
    total = grids.drop_files(grid).select("file_path").distinct().count()
    assert first > 0 and first + rest == total and again == 0
    same(job.read(), grids.conform_exports(grid))


def test_replay_keeps_newer_rows(spark, small):
    same(jobs.replay_landed_range(spark, small), jobs.ingest_seller_orders(spark, small))


def test_lookback_window_bounds(spark, small):
    got = jobs.lookback_window(spark, small)
    lo = int((dt.datetime(2024, 5, 9, 10) - dt.datetime(1970, 1, 1, 8)).total_seconds() * 1000)
    hi = int((dt.datetime(2024, 5, 10, 8) - dt.datetime(1970, 1, 1, 8)).total_seconds() * 1000)
    expected = duckdb.sql(f"select oid, distributor_id, update_time, cps_order_status, order_trade_amount, fetched_at "
                          f"from '{small}/order_feed.parquet' where update_time between {lo} and {hi}").fetchall()
    assert_same(got, got.columns, expected)


def test_restatement_start(spark, medium):
    r = jobs.restatement_start(spark, medium).collect()
    con = duckdb.connect()
    exp = con.execute(f"""
        with b as (
            select oid, order_create_time from '{medium}/order_feed.parquet'
            where fetched_at >= timestamp '2024-06-10' and fetched_at < timestamp '2024-06-11'
            union all
            select oid, order_create_time from '{medium}/broker_feed.parquet'
            where fetched_at >= timestamp '2024-06-10' and fetched_at < timestamp '2024-06-11')
        select min(make_timestamp((nullif(order_create_time, 0) + 28800000) * 1000)), count(distinct oid) from b
    """).fetchone()
    assert len(r) == 1 and r[0].restatement_time == exp[0] and r[0].changed_orders == exp[1]
    assert r[0].restatement_day == (exp[0] - dt.timedelta(hours=4)).date()


def test_warehouse_refresh_returns_the_mart(spark, small):
    same(jobs.warehouse_refresh(spark, small), jobs.daily_sales(spark, small))


def test_reports_from_refreshed_tables_equal_reports_from_raw(spark, small):
    from tidemart.plans.refresh import read_refreshed, refresh_warehouse
    from tidemart.plans.reports import sales
    from tidemart.plans.warehouse import Warehouse
    target = f"{fresh_dir()}/tables"
    refresh_warehouse(spark, small, target)
    refreshed = read_refreshed(spark, small, target)
    raw = Warehouse(spark, small)
    for w_a, w_b in [(refreshed, raw)]:
        same(sales.cohort_scorecard(w_a.daily_sales, w_a.targets, w_a.cohort, w_a.periods),
             sales.cohort_scorecard(w_b.daily_sales, w_b.targets, w_b.cohort, w_b.periods))
        same(w_a.income_forecast, w_b.income_forecast)
        same(w_a.clip_editor_daily, w_b.clip_editor_daily)
