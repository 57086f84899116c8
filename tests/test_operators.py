"""Merges, joins and generators on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemart.operators import aggregates, joins, lists, merge, windows
from tidemart.operators.windows import rank_rows


def test_upsert_if_newer_keeps_the_greater_version(spark):
    stored = spark.createDataFrame([("k", 10, "stored")], "k string, v long, payload string")
    for incoming_version, expected in [(9, "stored"), (10, "incoming"), (11, "incoming"), (None, "stored")]:
        changes = spark.createDataFrame([("k", incoming_version, "incoming")], "k string, v long, payload string")
        got = merge.upsert_if_newer(stored, changes, ["k"], ["v"]).collect()
        assert [r.payload for r in got] == [expected], incoming_version


def test_upsert_if_newer_ignores_batch_order_and_repeats(spark):
    a = spark.createDataFrame([("k", 1, "a"), ("j", 5, "a")], "k string, v long, payload string")
    b = spark.createDataFrame([("k", 3, "b"), ("j", 2, "b"), ("k", 3, "b")], "k string, v long, payload string")
    ab = merge.upsert_if_newer(merge.upsert_if_newer(None, a, ["k"], ["v"]), b, ["k"], ["v"])
    ba = merge.upsert_if_newer(merge.upsert_if_newer(None, b, ["k"], ["v"]), a, ["k"], ["v"])
    again = merge.upsert_if_newer(ab, b, ["k"], ["v"])
    expect = {("j", 5, "a"), ("k", 3, "b")}
    for df in (ab, ba, again):
        assert {tuple(r) for r in df.collect()} == expect


def test_tied_versions_pick_the_same_row_every_time(spark):
    rows = [("k", 1, "x"), ("k", 1, "y"), ("k", 1, "w")]
    df = spark.createDataFrame(rows, "k string, v long, payload string")
    picks = {merge.upsert_if_newer(None, df.repartition(n), ["k"], ["v"], ties="content").first().payload
             for n in (1, 3, 5)}
    assert picks == {"y"}


def test_upsert_columns_keeps_insert_only_values(spark):
    stored = spark.createDataFrame([("i", "old title", 100, 1)], "k string, title string, price int, seq int")
    changes = spark.createDataFrame([("i", "new title", 120, 2), ("n", "fresh", 5, 2)],
                                    "k string, title string, price int, seq int")
    got = {r.k: (r.title, r.price) for r in merge.upsert_columns(stored, changes, ["k"], ["title"], "seq").collect()}
    assert got == {"i": ("old title", 120), "n": ("fresh", 5)}


def test_merge_columns_keeps_a_first_null(spark):
    rows = [("i", None, 1, 1), ("i", "later", 2, 2)]
    df = spark.createDataFrame(rows, "k string, title string, price int, seq int")
    got = merge.merge_columns(df, ["k"], "seq", ["title"]).first()
    assert got.title is None and got.price == 2


def test_replace_from_drops_emptied_days(spark):
    stored = spark.createDataFrame([(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 2), 2)], "d date, x int")
    rebuilt = spark.createDataFrame([], "d date, x int")
    got = merge.replace_from(stored, rebuilt, dt.date(2024, 1, 2), "d").collect()
    assert [r.d for r in got] == [dt.date(2024, 1, 1)]


def test_not_in_with_a_null_in_the_list_returns_nothing(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    with_null = spark.createDataFrame([("a",), (None,)], "k string")
    without = spark.createDataFrame([("a",)], "k string")
    assert joins.join_not_in(df, with_null, "k").count() == 0
    assert [r.k for r in joins.join_not_in(df, without, "k").collect()] == ["b"]
    assert sorted(r.k or "" for r in joins.join_anti(df, with_null, "k").collect()) == ["", "b"]


def test_interval_join_bounds_and_overlaps(spark):
    t = dt.datetime
    facts = spark.createDataFrame([("a", t(2024, 1, 1, 10)), ("a", t(2024, 1, 1, 12)), ("a", t(2024, 1, 1, 11))],
                                  "key string, ts timestamp_ntz")
    spans = spark.createDataFrame([("a", t(2024, 1, 1, 10), t(2024, 1, 1, 12)),
                                   ("a", t(2024, 1, 1, 11), None)],
                                  "account_id string, start_time timestamp_ntz, end_time timestamp_ntz")
    got = joins.join_interval(facts, spans, ("key", "account_id"), "ts").groupBy(F.col("__f.ts")).count()
    counts = {r[0].hour: r[1] for r in got.collect()}
    assert counts == {10: 1, 11: 2, 12: 2}
    plan = joins.join_interval(facts, spans, ("key", "account_id"), "ts")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_outside_intervals(spark):
    t = dt.datetime
    facts = spark.createDataFrame([("a", t(2024, 1, 1, 9)), ("a", t(2024, 1, 1, 11))], "account_id string, ts timestamp_ntz")
    spans = spark.createDataFrame([("a", t(2024, 1, 1, 10), t(2024, 1, 1, 12)), ("a", t(2024, 1, 1, 8), None)],
                                  "account_id string, start_time timestamp_ntz, end_time timestamp_ntz")
    got = joins.join_outside_intervals(facts, spans, ("account_id", "account_id"), "ts").collect()
    assert [r.ts.hour for r in got] == [9]


def test_explode_list(spark):
    df = spark.createDataFrame([(1, "a,b"), (2, ""), (3, None)], "id int, l string")
    counts = {r.id: r["count"] for r in lists.explode_list(df, "l").groupBy("id").count().collect()}
    assert counts == {1: 2, 2: 1}


def test_map_id_list_keeps_order_and_unknown_ids(spark):
    df = spark.createDataFrame([(1, "3, 1,9"), (2, ""), (3, None)], "row int, ids string")
    dim = spark.createDataFrame([("1", "Ann"), ("3", "Cy")], "id string, name string")
    got = {r.row: r.names for r in lists.map_id_list(df, "ids", dim, "id", "name", "row", "names").collect()}
    assert got == {1: "Cy,Ann,9", 2: None, 3: None}


def test_with_total_row_and_bands(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, x int")
    out = aggregates.with_total_row(df, ["k"], {"x": F.sum("x")}).collect()
    totals = [r.x for r in out if r.is_total]
    assert totals == [6] and len(out) == 4
    rates = spark.createDataFrame([(0.0,), (0.3,), (0.31,), (0.6,), (0.94,)], "r double")
    r = F.col("r")
    bands = aggregates.band_counts(rates, "r", [("low", r <= 0.3), ("mid", (r > 0.3) & (r <= 0.6)),
                                                ("high", (r > 0.6) & (r < 0.95))])
    assert {b.band: b.row_count for b in bands.collect()} == {"low": 2, "mid": 2, "high": 1}


def test_number_events_and_previous(spark):
    df = spark.createDataFrame([("p", 1), ("p", 2), ("p", 3)], "k string, t int")
    out = windows.number_events(df, ["k"], [F.col("t")])
    out = windows.previous_event(out, ["k"], [F.col("t")], {"t": "prev_t"}).orderBy("t").collect()
    assert [(r.n_from_start, r.n_from_end, r.prev_t) for r in out] == [(1, 3, None), (2, 2, 1), (3, 1, 2)]


def test_ranks_count_over_the_whole_cluster(spark):
    import random
    r = random.Random(2)
    rows = [(i, r.choice(["a", None, "b", "b", "b", "b"]), r.randrange(50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "i long, k string, v long").repartition(7)
    for keys in ([], ["k"]):
        ranked = rank_rows(df, keys, [F.col("v").desc(), "i"])
        assert "SinglePartition" not in ranked._jdf.queryExecution().executedPlan().toString()
        seen, want = {}, {}
        for i, k, v in sorted(rows, key=lambda x: (-x[2], x[0])):
            seen[k if keys else 0] = want[i] = seen.get(k if keys else 0, 0) + 1
        assert {x.i: x.position for x in ranked.collect()} == want
    assert rank_rows(df.limit(0), [], ["i"]).count() == 0
