"""Models on small hand-built inputs with hand-computed results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from tidemart.plans import forecast, marts, ownership
from tidemart.plans.reports import operations, reviews

D = Decimal


def test_supplier_ownership_periods(spark):
    t = dt.datetime
    # Made-up handover log: supplier 7 moves from user 1 to 2 on 03-10, then to 3 on 04-01.
    handovers = spark.createDataFrame(
        [(1, " 7 ", 1, 2, t(2024, 3, 10, 9)), (2, "7", 2, 3, t(2024, 4, 1, 15)), (3, "x", 5, 6, t(2024, 1, 1))],
        "id long, content string, handoff_id long, handover_id long, created_at timestamp_ntz")
    suppliers = spark.createDataFrame([(7, 3), (8, 4), (9, None)], "id long, commerce long")
    got = sorted(tuple(r) for r in ownership.supplier_ownership(handovers, suppliers).collect())
    assert got == [
        ("7", 1, "1", dt.date(2000, 1, 1), dt.date(2024, 3, 9)),
        ("7", 2, "2", dt.date(2024, 3, 10), dt.date(2024, 3, 31)),
        ("7", 3, "3", dt.date(2024, 4, 1), dt.date(2099, 12, 31)),
        ("8", 1, "4", dt.date(2000, 1, 1), dt.date(2099, 12, 31)),
    ]


def test_daily_measures_of_one_group(spark):
    t = dt.datetime(2024, 3, 2, 10)
    rows = [("o1", "a", "i", "T", 1, "settled", D("100"), t, t, D("9"), None, D("9"), D("2")),
            ("o2", "a", "i", "T", 2, "invalid", D("50"), t, None, D("0"), None, D("4"), D("3")),
            ("o3", "a", "i", "T", 3, "paid", D("30"), t, None, D("2.7"), D("1"), None, None)]
    facts = spark.createDataFrame(rows, "o_id string, account_id string, item_id string, item_title string, "
                                  "num int, order_status string, order_trade_amount decimal(20,5), "
                                  "order_create_time timestamp_ntz, send_time timestamp_ntz, "
                                  "estimated_income decimal(20,5), estimated_service_income decimal(20,5), "
                                  "settlement_amount decimal(20,5), broker_settlement_amount decimal(20,5)")
    r = marts.aggregate_daily(facts, dt.date(2024, 6, 20)).first()
    assert (r.origin_gmv, r.origin_order_number, r.origin_item_number) == (D("180"), 3, 6)
    assert (r.final_gmv, r.final_order_number, r.final_item_number) == (D("130"), 2, 4)
    assert (r.settlement_gmv, r.settlement_order_number, r.settlement_income) == (D("100"), 1, D("9"))
    assert r.settlement_service_income == D("2")
    assert r.send_order_number == 1 and r.estimated_income == D("11.7") and r.estimated_service_income == D("1")
    assert r.order_date == dt.date(2024, 3, 2)


def test_retention_curve_and_forecast_worked_example(spark):
    d0 = dt.date(2024, 5, 1)
    def day(n):
        return d0 + dt.timedelta(days=n)
    training = spark.createDataFrame(
        [("A", d0, day(1), D("90"), D("0"), True), ("A", d0, day(3), D("90"), D("0"), True),
         ("A", d0, day(5), D("90"), D("90"), False)],
        "anchor_name string, order_day date, update_day date, gross decimal(20,5), actual decimal(20,5), invalid boolean")
    curve = forecast.retention_curve(training)
    got = {r.age: (float(r.valid), r.rate) for r in curve.collect()}
    assert got == {1: (180.0, 0.5), 3: (90.0, 1.0), 5: (90.0, 1.0)}
    as_of = dt.date(2024, 6, 20)
    daily = spark.createDataFrame([("A", dt.date(2024, 6, 19), D("200"), None)],
                                  "anchor_name string, order_date date, estimated_income decimal(20,5), "
                                  "estimated_service_income decimal(20,5)")
    accounts = spark.createDataFrame([("1", "A", 1, D("0.4"))],
                                     "account_id string, anchor_name string, line int, organization_commission_rate decimal(9,6)")
    overrides = spark.createDataFrame([], "order_date date, account_id string, organization_commission_rate decimal(9,6)")
    f = forecast.income_forecast(daily, curve, accounts, overrides, as_of, dt.date(2024, 6, 1), dt.date(2024, 6, 19)).first()
    assert (f.age, f.rate, f.predicted_income, round(f.company_income, 9)) == (1, 0.5, 100.0, 40.0)


def test_shipping_late_after_72_hours(spark):
    t = dt.datetime
    pay = t(2024, 6, 10, 12)
    facts = spark.createDataFrame(
        [("o1", "i", "shipped", pay, pay + dt.timedelta(hours=72), t(2024, 6, 10, 12)),
         ("o2", "i", "shipped", pay, pay + dt.timedelta(hours=72, minutes=1), t(2024, 6, 10, 12)),
         ("o3", "i", "invalid", pay, pay + dt.timedelta(hours=1), t(2024, 6, 10, 12))],
        "o_id string, item_id string, order_status string, pay_time timestamp_ntz, send_time timestamp_ntz, "
        "order_create_time timestamp_ntz")
    links = spark.createDataFrame([("1", "i", "p", 0, "approved", t(2024, 1, 1))],
                                  "link_id string, item_id string, product_id string, by_anchor int, "
                                  "link_status string, created_at timestamp_ntz")
    products = spark.createDataFrame([("p", "s", "Maker")], "id string, supplier_id string, mfr_name string")
    suppliers = spark.createDataFrame([("s", "Supplier")], "supplier_id string, supplier_name string")
    r = operations.supplier_shipping_sla(facts, links, products, suppliers, t(2024, 6, 10, 4), t(2024, 6, 17, 4),
                                         t(2024, 6, 20, 5)).first()
    assert (r.valid_orders, r.late_orders, r.shipped_orders, r.returned) == (2, 1, 3, 1)
    assert r.late_rate == 0.5 and abs(r.mean_ship_hours - (72 + 72 + 1 / 60) / 2) < 1e-9


def test_worst_reason_counts_once_as_the_most_severe(spark):
    rows = spark.createDataFrame([("r1", "43,40"), ("r2", ""), ("r3", None), ("r4", "99")], "key string, deny_type_1 string")
    reasons = spark.createDataFrame([("40", 1, "review-qc"), ("43", 3, "review-qc")],
                                    "reason_id string, level int, type string")
    got = {r.key: r.severity for r in reviews.worst_reason(rows, reasons, "key").collect()}
    assert got == {"r1": "S", "r2": "unknown", "r3": "unknown", "r4": "unknown"}
