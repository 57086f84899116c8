"""Reports without reference SQL, checked against plain-Python recomputations of their inputs."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tidemart import jobs
from tidemart.plans.warehouse import Warehouse

Y = dt.date(2024, 6, 19)
MTD = (dt.date(2024, 6, 1), Y)


@pytest.fixture(scope="module")
def wh(spark, medium):
    return Warehouse(spark, medium)


@pytest.fixture(scope="module")
def daily_rows(wh):
    return wh.daily_sales.collect()


def test_report_cards_match_the_mart(spark, medium, wh, daily_rows):
    leaders = {r.account_id: r.leader_name for r in wh.account_dim.collect()}
    expected = defaultdict(lambda: defaultdict(lambda: [Decimal(0), Decimal(0)]))
    for r in daily_rows:
        leader = leaders.get(r.account_id)
        if r.order_date != Y or leader is None:
            continue
        a = expected[leader][r.anchor_name]
        a[0] += r.final_gmv or 0
        if r.estimated_income is not None:
            a[1] += r.estimated_income + (r.estimated_service_income or 0)
    got = {r.leader_name: r for r in jobs.report_cards(spark, medium).collect()}
    assert set(got) == set(expected)
    for leader, anchors in expected.items():
        payload = json.loads(got[leader].payload, parse_float=Decimal)
        order = sorted(anchors.items(), key=lambda kv: (-kv[1][0], kv[0]))
        assert [a["anchor"] for a in payload["anchors"]] == [k for k, _ in order]
        assert payload["total_final_gmv"] == sum(v[0] for v in anchors.values())
        assert [a["final_gmv"] for a in payload["anchors"]] == [v[0] for _, v in order]


def test_formatted_team_report_text(spark, medium):
    team = {r.anchor_name: r for r in jobs.team_performance(spark, medium).collect()}

    def amount(x):
        if x is None:
            return None
        if x < 10000:
            return f"{x.quantize(Decimal('0.1'), ROUND_HALF_UP)}元"
        return f"{(x / 10000).quantize(Decimal('0.1'), ROUND_HALF_UP)}万"

    def pct(x):
        if x is None:
            return "-"
        return f"{(Decimal(repr(x)) * 100).quantize(Decimal('0.01'), ROUND_HALF_UP)}%"

    for r in jobs.formatted_team_report(spark, medium).collect():
        t = team[r.anchor_name]
        assert r.mtd_final_gmv == amount(t.mtd_final_gmv)
        assert r.mtd_commission == amount(t.mtd_commission)
        assert r.final_rate == pct(t.final_rate)
        assert r.commission_rate == pct(t.commission_rate)


def _funnel_from_timeline(rows):
    stages = defaultdict(lambda: defaultdict(set))
    for r in rows:
        b = stages[r.bd_name]
        b["submitted"].add(r.product_id)
        if r.outcome is None:
            b["before_qc"].add(r.product_id)
        if r.outcome == "in QC":
            b["in_qc"].add(r.product_id)
        if r.role_desc_audit_num == 1 and r.role == "QC" and r.outcome in ("reject", "reject finally"):
            b["qc_rejected"].add(r.product_id)
        if r.role_desc_audit_num == 1 and r.role == "QC" and r.outcome == "pass":
            b["qc_passed"].add(r.product_id)
        if r.role == "admin" and r.action == "skip QC":
            b["skipped_qc"].add(r.product_id)
        if r.role == "QC":
            b["reached_qc"].add(r.product_id)
    return stages


def test_review_funnel_and_qc_outcomes_count_distinct_products(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    timeline = jobs.review_timeline(spark, root).collect()
    assert timeline
    stages = _funnel_from_timeline(timeline)
    for r in jobs.review_funnel(spark, root).collect():
        s = stages[r.bd_name]
        for c in ("submitted", "before_qc", "in_qc", "qc_rejected", "qc_passed", "skipped_qc"):
            assert r[c] == len(s[c]), c
    for r in jobs.qc_outcomes(spark, root).collect():
        assert r.reached_qc == len(stages[r.bd_name]["reached_qc"])


def test_reconciliation_lists_exactly_the_broken_identities(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    funnel = {r.bd_name: r for r in jobs.review_funnel(spark, root).collect()}
    qc = {r.bd_name: r for r in jobs.qc_outcomes(spark, root).collect()}
    violations = {(r.bd_name, r.check[0]) for r in jobs.reconcile_funnel(spark, root).collect()}
    for bd, f in funnel.items():
        ok = f.submitted == f.before_qc + f.in_qc + f.qc_rejected + f.qc_passed + f.skipped_qc
        assert ((bd, "1") not in violations) == ok
        if bd in qc:
            q = qc[bd]
            assert ((bd, "3") not in violations) == (q.reached_qc == q.first_rejected + q.first_passed)
            assert ((bd, "5") not in violations) == (f.qc_rejected == q.last_rejected)


def test_project_scorecard_rows_add_up_to_the_total(spark, medium):
    rows = jobs.project_scorecard(spark, medium).collect()
    total = [r for r in rows if r.is_total]
    detail = [r for r in rows if not r.is_total]
    assert len(total) == 1 and detail
    assert sum(r.mtd_final_gmv for r in detail) == total[0].mtd_final_gmv
    assert abs(sum(r.mtd_income for r in detail) - total[0].mtd_income) < 1e-6
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    assert max(rows, key=lambda r: r.position).is_total
    company = jobs.company_scorecard(spark, medium).first()
    assert total[0].mtd_final_gmv == company.mtd_final_gmv


def test_target_leaderboard_order(spark, medium):
    rows = sorted(jobs.target_leaderboard(spark, medium).collect(), key=lambda r: r.position)
    assert rows
    keys = [(0 if r.target > 0 else 1, -r.final_gmv, -r.target, r.anchor_name) for r in rows]
    assert keys == sorted(keys)


def test_clip_item_ranking_counts(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    w = Warehouse(spark, root)
    labels = {r.account_id: r.owner for r in w.sheet("account_labels").collect()}
    from tidemart.functions.time import business_date
    orders = w.clip_orders.withColumn("order_date", business_date("order_create_time")).collect()
    mtd = defaultdict(int)
    for o in orders:
        if o.order_status != "invalid" and MTD[0] <= o.order_date <= MTD[1]:
            mtd[(labels.get(o.account_id), o.item_id)] += 1
    got = {(r.owner, r.item_id): r for r in jobs.clip_item_ranking(spark, root).collect()}
    assert {k: r.mtd_orders for k, r in got.items() if r.mtd_orders} == dict(mtd)
    by_owner = defaultdict(list)
    for (owner, item), r in got.items():
        by_owner[owner].append((r.mtd_rank, (-r.mtd_orders, item is not None, item or "")))
    for ranks in by_owner.values():
        ranks.sort()
        assert [x[0] for x in ranks] == list(range(1, len(ranks) + 1))
        assert [x[1] for x in ranks] == sorted(x[1] for x in ranks)


def test_weekly_report_stacks_every_table(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    counts = defaultdict(int)
    for r in jobs.review_weekly_report(spark, root).collect():
        counts[r.table] += 1
        json.loads(r.record)
    assert counts["timeline"] == jobs.review_timeline(spark, root).count()
    assert counts["funnel"] == jobs.review_funnel(spark, root).count()
    assert counts.get("rejection_severity", 0) == jobs.rejection_severity(spark, root).count()


def test_price_adjustments_cover_the_cost_rejected_products(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    w = Warehouse(spark, root)
    lo, hi = w.periods.week_bounds()
    rejected = {str(r.target_id) for r in w.raw("reviews").collect()
                if r.target == "product" and r.status == 1 and r.created_at is not None and lo <= r.created_at <= hi
                and r.result in (9, 25, 20) and not (r.result == 20 and r.act == 3)}
    got = {r.product_id for r in jobs.price_adjustments(spark, root).collect()}
    assert got == rejected
