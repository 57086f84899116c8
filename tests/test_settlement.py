"""Settled incomes of the daily mart and the ad KPI, from orders and months with known figures."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidemart.plans.marts import aggregate_daily
from tidemart.plans.reports.operations import ad_spend_kpi

ORDERS = """o_id string, account_id string, item_id string, item_title string, num int, order_status string,
    order_create_time timestamp_ntz, send_time timestamp_ntz, order_trade_amount decimal(20,5),
    estimated_income decimal(20,5), estimated_service_income decimal(20,5), settlement_amount decimal(20,5),
    broker_settlement_amount decimal(20,5)"""


def order(number, status, settled, broker):
    money = [None if x is None else Decimal(x) for x in (100, 7, 3, settled, broker)]
    return (number, "1", "10", "t", 1, status, dt.datetime(2024, 5, 2, 12), None, *money)


def test_settled_incomes_are_the_settled_amounts_of_both_sides(spark):
    rows = spark.createDataFrame([order("a", "settled", 90, 88), order("b", "settled", 80, None),
                                  order("c", "shipped", 70, 66)], ORDERS)
    got = aggregate_daily(rows, dt.date(2024, 6, 20)).first()
    assert (got.settlement_income, got.settlement_service_income) == (170, 88)
    assert (got.settlement_gmv, got.estimated_income) == (200, 21)


def test_ad_kpi_of_a_month_with_known_ratios(spark):
    day = dt.date(2024, 3, 5)
    accounts = spark.createDataFrame(
        [("1", None, 1), ("2", "ann", 1), ("3", "bo", 2), ("4", "ann", 2), ("5", "cy", None)],
        "account_id string, anchor_name string, line int")
    facts = spark.createDataFrame([("1",)] * 9 + [("2",)] * 3 + [("5",)] * 3, "account_id string")
    money = "decimal(20,5)"
    daily = spark.createDataFrame([(day, "ann", Decimal(1000), Decimal(600)), (day, "unassigned", Decimal(500), Decimal(400))],
                                  f"order_date date, anchor_name string, origin_gmv {money}, final_gmv {money}")
    spend = spark.createDataFrame([(day, Decimal(60), Decimal(250)), (dt.date(2024, 4, 1), Decimal(1), Decimal(1))],
                                  f"date date, spend {money}, ad_gmv {money}")
    rebates = spark.createDataFrame([("2024-03", Decimal(10)), ("2024-04", Decimal(1))], f"month string, rebate {money}")
    targets = spark.createDataFrame([("2024-03", "ann", Decimal("0.1")), ("2024-03", "bo", Decimal(9)), ("2024-03", "new", Decimal("0.1"))],
                                    f"month string, anchor_name string, target_final {money}")
    got = ad_spend_kpi(spend, rebates, daily, targets, facts, accounts, dt.date(2024, 1, 1), dt.date(2024, 6, 30)).collect()
    assert [r.month for r in got] == ["2024-03"]  # April has neither sales nor targets
    row = got[0]
    assert (row.roi, row.attainment, row.share) == (5.0, 0.5, 0.25)
    assert (row.roi_score, row.share_score) == (0.0, 1.125)
    assert abs(row.kpi - (0.15 * 0.5 + 0.25 * 1.125)) < 1e-12
