"""Stored order tables and marts stay equal to a full build, batch by batch, through late versions and stops."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidemart import jobs
from tidemart.plans import clips, ingest
from tidemart.plans.details import ORDER_FACT_COLUMNS
from tidemart.plans.warehouse import Warehouse
from tidemart.sources.tables import Tables
from tidemart.streaming.details import CLIP_FACTS, OrderTables
from tidemart.streaming.mart import DailyMartStore
from tidemart.streaming.partitions import PartitionedTable


def same(a, b):
    assert_same(a, a.columns, [tuple(r) for r in b.select(*a.columns).collect()])


def halves(spark, folder):
    """Both feeds, flattened, in two batches of which the second holds some older and repeated versions."""
    tables = Tables(spark, folder)
    late = F.xxhash64("oid", "update_time") % 3 == 0
    out = []
    for batch in (~late, late | (F.xxhash64("oid") % 7 == 0)):
        out.append((ingest.flatten_seller_orders(tables["order_feed"].where(batch)),
                    ingest.flatten_broker_orders(tables["broker_feed"].where(batch))))
    return out


def test_details_equal_a_full_build_after_stops(spark, small, tmp_path, monkeypatch):
    full = Warehouse(spark, small, materialize=frozenset({"exports", "order_detail"}))
    first, second = halves(spark, small)
    tables = OrderTables(spark, str(tmp_path), full.exports, buckets=4)
    tables.merge(0, *first)
    stage, publish, calls = PartitionedTable.stage, PartitionedTable.publish, []

    def stop(step, after):
        def run(self, *args):
            calls.append(1)
            if len(calls) > after:
                raise RuntimeError("stopped")
            return step(self, *args)
        return run
    for name, step, after in (("stage", stage, 2), ("publish", publish, 3)):
        calls.clear()
        monkeypatch.setattr(PartitionedTable, name, stop(step, after))
        with pytest.raises(RuntimeError):
            tables.merge(1, *second)
        monkeypatch.undo()
    for _ in range(2):  # the second time as a repeated batch
        tables.merge(1, *second)
        same(full.order_fact, tables.read("order_detail").select(*ORDER_FACT_COLUMNS))
        for name in CLIP_FACTS:
            same(getattr(full, name), tables.read(name))


def test_a_batch_touches_only_the_partitions_and_days_of_its_orders(spark, small, tmp_path):
    (sellers, brokers), _ = halves(spark, small)
    exports = Warehouse(spark, small).exports
    tables = OrderTables(spark, str(tmp_path), exports, buckets=8)
    tables.merge(0, sellers, brokers)

    def files():
        return {p.relative_to(tmp_path): p.stat().st_mtime_ns for p in tmp_path.glob("*/table/bucket=*/*.parquet")}
    before = files()
    order = tables.read("order_detail").where("activity_id is not null").orderBy("order_create_time").first()
    # Made up: the broker side alone moves to another campaign.
    change = tables.read("brokers").where(F.col("o_id") == order.o_id).withColumns({
        "activity_id": F.lit("77"), "update_time": F.col("update_time") + F.expr("interval 1 day")})
    day = tables.merge(1, sellers.limit(0), change)
    moved = tables.read("order_detail").where(F.col("o_id") == order.o_id).first()
    assert moved == type(order)(**{**order.asDict(), "activity_id": "77"})
    assert day == (order.order_create_time - dt.timedelta(hours=4)).date()
    left = {p.parts[2] for p in before.keys() - files().keys()}
    assert len(left) == 1 and all(p.parts[2] in left for p in files().keys() - before.keys())


def test_an_order_that_moves_counts_from_its_old_day(spark, small, tmp_path):
    (sellers, brokers), _ = halves(spark, small)
    tables = OrderTables(spark, str(tmp_path), buckets=2)
    one = sellers.where("order_create_time is not null").orderBy("order_create_time").limit(1)
    old = one.first().order_create_time
    tables.merge(0, one, brokers.limit(0))
    week = F.expr("interval 7 days")
    later = one.withColumns({c: F.col(c) + week for c in ("order_create_time", "update_time")})
    for _ in range(2):  # the second time as a repeated batch
        assert tables.merge(1, later, brokers.limit(0)) == (old - dt.timedelta(hours=4)).date()


def test_streamed_details_equal_the_order_fact(spark, small):
    same(jobs.order_fact(spark, small), jobs.refresh_order_details(spark, small))


def test_streamed_clip_marts_equal_a_full_build(spark, small):
    w = Warehouse(spark, small)
    full = clips.stacked_marts(w.clip_editor_daily, w.clip_remix_daily, w.clip_network_daily)
    assert full.count()
    same(full, jobs.refresh_clip_marts(spark, small))


def test_an_update_leaves_partitions_without_matches_alone(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "a", 3), (3, None, 4)], "day int, name string, n int")
    table = PartitionedTable(spark, str(tmp_path), rows.schema, "day")
    table.stage(0, rows)
    table.publish(0)
    kept = {p for d in (2, 3) for p in tmp_path.glob(f"table/day={d}/*.parquet")}
    for _ in range(2):  # the second time as a repeated batch
        assert table.update_where(1, F.col("name") == "b", {"n": 20}) == [1]
        assert sorted(map(tuple, table.read().collect()), key=str) == [(1, "a", 1), (1, "b", 20), (2, "a", 3), (3, None, 4)]
    assert kept and all(p.exists() for p in kept)
    assert table.update_where(2, F.col("name") == "z", {"n": 0}) == []


def test_a_restated_day_is_one_file(spark, tmp_path):
    rows = spark.range(0, 400, numPartitions=8).selectExpr("date_add(date'2024-01-01', cast(id % 10 as int)) order_date", "id")
    mart = DailyMartStore(spark, str(tmp_path))
    mart.restate(rows, dt.date(2024, 1, 1), 0)
    assert len(list(tmp_path.glob("data/order_date=*/*.parquet"))) == 10
    assert mart.read(rows.schema).count() == 400


def test_a_large_feed_lands_as_one_file_for_each_small_day(spark, small):
    feed = Tables(spark, small)["order_feed"].repartition(8)
    size, partitions = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.shuffle.partitions"
    before = {name: spark.conf.get(name) for name in (size, partitions)}
    spark.conf.set(size, "20k")
    spark.conf.set(partitions, "2")
    try:
        landed = jobs._land_feed(spark, feed, "orders")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    files = list(Path(landed).glob("land_day=*/part-*"))
    assert len(files) == len({f.parent for f in files}) > 100
