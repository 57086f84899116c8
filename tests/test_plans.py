"""Physical plans: no Python in the models, no nested-loop joins, filters and columns pushed into scans."""

from __future__ import annotations

import pytest

from tidemart import jobs
from tidemart.plans.warehouse import Warehouse

STATEFUL = {"land_raw_orders", "replay_landed_range", "stream_order_upsert", "stream_broker_upsert",
            "refresh_daily_mart", "ingest_new_export_files", "warehouse_refresh"}
BATCH_JOBS = ["order_fact", "daily_sales", "item_ownership", "retention_curve", "income_forecast",
              "clip_editor_daily", "clip_remix_daily", "clip_network_daily", "target_attainment",
              "live_session_gmv", "off_air_commission", "review_timeline", "review_funnel", "rejection_severity",
              "price_adjustments", "reconcile_funnel", "finance_detail", "company_scorecard", "project_scorecard",
              "supplier_shipping_sla", "clip_item_ranking", "bd_target_progress", "sheet_records"]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
             "BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def planned(monkeypatch):
    """Jobs built without writing intermediate tables, so planning runs no Spark job."""
    monkeypatch.setattr(jobs, "_wh", lambda spark, root, keep=frozenset(): Warehouse(spark, root))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_model_plans_stay_in_the_jvm_without_nested_loops(spark, small, planned, name):
    text = plan_text(getattr(jobs, name)(spark, small))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_lookback_filter_reaches_the_scan(spark, small):
    text = plan_text(jobs.lookback_window(spark, small))
    assert "PushedFilters: [IsNotNull(update_time), GreaterThanOrEqual(update_time" in text


def test_freshness_reads_only_the_columns_it_needs(spark, small):
    text = plan_text(jobs.source_freshness(spark, small))
    assert "ReadSchema: struct<fetched_at:timestamp_ntz>" in text
    assert text.count("GreaterThanOrEqual(fetched_at") == 3
    assert "cps_order_product_view" not in text
