"""Copies of the operational tables follow their changes window by window."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same
from tidemart.operators.relational import normalize_nulls
from tidemart.plans.warehouse import Warehouse
from tidemart.sources.tables import Tables
from tidemart.streaming.partitions import PartitionedTable
from tidemart.streaming.platform import PlatformCopies, change_time, sync_platform


def same(a, b):
    assert_same(a, a.columns, [tuple(r) for r in b.select(*a.columns).collect()])


def test_consecutive_windows_give_the_full_tables(spark, small, tmp_path):
    source, copies = Tables(spark, small), PlatformCopies(spark, str(tmp_path), buckets=2)
    sync_platform(copies, source, dt.datetime(2024, 4, 1))
    sync_platform(copies, source, dt.datetime(2030, 1, 1))
    assert copies.mark("links") == dt.datetime(2030, 1, 1)
    from_copies = Warehouse(spark, small, tables=copies.tables(small))
    raw = Warehouse(spark, small)
    for name in ("user_dim", "supplier_dim", "link_fact", "review_fact"):
        same(normalize_nulls(getattr(raw, name), sentinels=("",)), getattr(from_copies, name))


def test_changes_replace_whole_rows_and_survive_a_stop(spark, tmp_path, monkeypatch):
    schema = "id long, name string, note string, updated_at timestamp_ntz"
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5)
    old = spark.createDataFrame([(1, "a", "x", early), (2, "b", "y", early), (3, "c", "z", None)], schema)
    new = spark.createDataFrame([(1, "a", None, late), (2, "b", "y", early), (4, "", "w", late)], schema)
    copies = PlatformCopies(spark, str(tmp_path), buckets=2)
    assert change_time(old) == "updated_at" and copies.mark("t") is None
    assert copies.sync("t", old, dt.datetime(2024, 1, 3)).count() == 2

    def stop(*args):
        raise RuntimeError("stopped")
    monkeypatch.setattr(PartitionedTable, "publish", stop)
    with pytest.raises(RuntimeError):
        copies.sync("t", new, late)
    monkeypatch.undo()
    assert copies.mark("t") == dt.datetime(2024, 1, 3)
    want = [(1, "a", None, late), (2, "b", "y", early), (4, None, "w", late)]
    for start in (None, dt.datetime(2024, 1, 3)):  # the second time as a repeated window
        assert copies.sync("t", new, late, start).count() == 2  # both ends belong to a window
        assert sorted(map(tuple, copies.read("t", new.schema).collect())) == want
