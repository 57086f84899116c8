"""Catalogue and review reports: BD intake, pass rates, review trails and the weekly review risk report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.codes import SEVERITY, decode
from tidemart.functions.numeric import safe_ratio
from tidemart.functions.time import ntz
from tidemart.operators.joins import join_collated
from tidemart.operators.lists import explode_list
from tidemart.operators.windows import number_events, previous_event
from tidemart.plans.reports.sales import roster_levels


def _in(c: str, start: dt.datetime, end: dt.datetime) -> Column:
    return F.col(c).between(ntz(start), ntz(end))


def _day_range(start: dt.date, end: dt.date) -> tuple[dt.datetime, dt.datetime]:
    return dt.datetime.combine(start, dt.time(0)), dt.datetime.combine(end, dt.time(23, 59, 59, 999999))


def products_with_bd(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Products with their BD and supplier name through ``supplier_dim`` (NULL when unknown)."""
    s = suppliers.select("supplier_id", "supplier_name", "bd_name")
    return (products.withColumn("supplier_id", F.col("supplier_id").cast("string"))
            .join(s, "supplier_id", "left"))


def bd_intake(products: DataFrame, suppliers: DataFrame, week: tuple[dt.datetime, dt.datetime]) -> DataFrame:
    """BD-sourced products updated last week: awaiting stocking (10), stocked (11) and all, per BD."""
    rows = products_with_bd(products.where((F.col("by_anchor") == 0) & _in("updated_at", *week)), suppliers)
    return rows.groupBy("bd_name").agg(F.count_if(F.col("status") == 10).alias("awaiting"),
                                       F.count_if(F.col("status") == 11).alias("stocked"),
                                       F.count(F.lit(1)).alias("total"))


def bd_supplier_onboarding(suppliers_raw: DataFrame, suppliers: DataFrame,
                           week: tuple[dt.datetime, dt.datetime]) -> DataFrame:
    """Suppliers approved (status 5) and created last week per BD, and how many have a contract."""
    rows = suppliers.where((F.col("status") == 5) & _in("created_at", *week))
    return rows.groupBy("bd_name").agg(F.count(F.lit(1)).alias("new_suppliers"),
                                       F.count_if(F.col("has_contract")).alias("with_contract"))


def _bd_products_created(products: DataFrame, suppliers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    lo, hi = _day_range(start, end)
    return products_with_bd(products.where((F.col("by_anchor") == 0) & _in("created_at", lo, hi)), suppliers)


def bd_pass_rate(products: DataFrame, suppliers: DataFrame, roster: DataFrame, start: dt.date,
                 end: dt.date) -> DataFrame:
    """Stocked over reviewed BD products per roster BD, team and overall."""
    rows = _bd_products_created(products, suppliers, start, end)
    per = rows.where(F.col("bd_name").isNotNull()).groupBy("bd_name").agg(
        F.count_if(F.col("status").isNotNull() & ~F.col("status").isin(-1, 0)).alias("reviewed"),
        F.count_if(F.col("status") == 11).alias("stocked"))
    out = roster_levels(roster, per, ["reviewed", "stocked"])
    return out.select("level", "team", "bd", "reviewed", "stocked",
                      safe_ratio("stocked", "reviewed").alias("pass_rate"))


def bd_cost_reject_rate(products: DataFrame, suppliers: DataFrame, roster: DataFrame, start: dt.date,
                        end: dt.date) -> DataFrame:
    """Products rejected at cost review (9) over cost-reviewed ones (9-12), per roster BD, team and overall."""
    rows = _bd_products_created(products, suppliers, start, end)
    per = rows.where(F.col("bd_name").isNotNull()).groupBy("bd_name").agg(
        F.count_if(F.col("status").isin(9, 10, 11, 12)).alias("cost_reviewed"),
        F.count_if(F.col("status") == 9).alias("rejected"))
    out = roster_levels(roster, per, ["cost_reviewed", "rejected"])
    return out.select("level", "team", "bd", "cost_reviewed", "rejected",
                      safe_ratio("rejected", "cost_reviewed").alias("reject_rate"))


def withdrawn_products(products: DataFrame, reviews: DataFrame, suppliers: DataFrame, users: DataFrame,
                       cutoff: dt.datetime) -> DataFrame:
    """On-sale BD products withdrawn (14, 20), created by ``cutoff`` or once stocked; admin submissions excluded."""
    admins = users.where(F.col("role") == "admin").select(F.col("id").alias("user_id"))
    stocked = reviews.where((F.col("target") == "product") & (F.col("act") == 4) & (F.col("result") == 11)) \
        .select(F.col("target_id").alias("id")).distinct().withColumn("__stocked", F.lit(True))
    rows = (products.where((F.col("by_anchor") == 0) & (F.col("is_sale") == 1) & F.col("status").isin(14, 20))
            .join(admins, "user_id", "left_anti").join(stocked, "id", "left")
            .where((F.col("created_at") <= ntz(cutoff)) | F.col("__stocked").isNotNull()))
    rows = products_with_bd(rows, suppliers)
    return rows.select(F.col("id").cast("string").alias("product_id"), "name", "status", "supplier_name",
                       "bd_name", "created_at")


COST_PASS = (10, 22)
COST_REJECT = (9, 25, 20)


def cost_reviews(reviews: DataFrame, week: tuple[dt.datetime, dt.datetime]) -> DataFrame:
    """Active cost reviews of products in the week; result 20 with act 3 is ignored."""
    return reviews.where(
        (F.col("target") == "product") & (F.col("status") == 1) & _in("created_at", *week)
        & F.col("result").isin(*COST_PASS, *COST_REJECT) & ~((F.col("result") == 20) & (F.col("act") == 3)))


def cost_audit_rates(reviews: DataFrame, products: DataFrame, suppliers: DataFrame,
                     week: tuple[dt.datetime, dt.datetime]) -> DataFrame:
    """Per BD: products cost-reviewed in the week, rejections at the first review and passes at the last."""
    r = cost_reviews(reviews, week).select(
        F.col("target_id").alias("pid"), F.col("id").alias("rid"), "created_at", "result")
    per = r.groupBy("pid").agg(
        F.min_by("result", F.struct("created_at", "rid")).alias("__first"),
        F.max_by("result", F.struct("created_at", "rid")).alias("__last"))
    prod = products_with_bd(products.select(F.col("id").alias("pid"), "supplier_id"), suppliers)
    rows = per.join(prod, "pid", "left")
    g = rows.groupBy("bd_name").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("__first").isin(*COST_REJECT)).alias("first_rejects"),
        F.count_if(F.col("__last").isin(*COST_PASS)).alias("last_passes"))
    return g.select("bd_name", "products", "first_rejects", "last_passes",
                    safe_ratio("first_rejects", "products").alias("first_reject_rate"),
                    safe_ratio("last_passes", "products").alias("last_pass_rate"))


def review_turnaround(reviews: DataFrame, edits: DataFrame, products: DataFrame, review_facts: DataFrame,
                      week: tuple[dt.datetime, dt.datetime], limit_hours: int = 24) -> DataFrame:
    """Per reviewer: reviews in the week, share handled within ``limit_hours`` of the previous event.

    The previous event (review or edit of the same product) is found over
    all events before the week filter, as a ``lag`` per product.
    """
    rv = reviews.where((F.col("target") == "product") & (F.col("status") == 1)).select(
        F.col("target_id").alias("pid"), "id", "created_at", F.lit(1).alias("__kind"))
    ed = edits.select(F.col("product_id").alias("pid"), "id", "created_at", F.lit(0).alias("__kind"))
    ev = rv.unionByName(ed)
    ev = previous_event(ev, ["pid"], [F.col("created_at"), F.col("__kind"), F.col("id")],
                        {"created_at": "__prev"})
    prod = products.select(F.col("id").alias("pid"), F.col("created_at").alias("__submitted"))
    ev = ev.where(F.col("__kind") == 1).join(prod, "pid", "left")
    ev = ev.withColumn("wait_hours", F.timestamp_diff("SECOND", F.coalesce("__prev", "__submitted"),
                                                      F.col("created_at")) / 3600.0)
    ev = ev.where(_in("created_at", *week))
    names = review_facts.select(F.col("review_id").cast("bigint").alias("id"), "reviewer_name")
    rows = ev.join(names, "id", "left")
    g = rows.groupBy("reviewer_name").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("wait_hours") <= limit_hours).alias("within_24h"),
        F.avg("wait_hours").alias("mean_wait_hours"))
    return g.select("reviewer_name", "reviews", "within_24h", safe_ratio("within_24h", "reviews").alias("share"),
                    "mean_wait_hours")


def _stage_role(label: str = "act_label") -> tuple[Column, Column]:
    c = F.col(label)
    return F.substring_index(c, "_", 1), F.substring_index(c, "_", -1)


def _categories_by_first_class(rows: DataFrame, categories: DataFrame) -> DataFrame:
    cats = categories.select(F.col("category_id").alias("__cid"), "category_name")
    return join_collated(rows, cats, "first_class", "__cid", "left").drop("__cid")


def bd_product_review_trail(review_facts: DataFrame, bd_products: DataFrame, suppliers: DataFrame,
                            users: DataFrame, categories: DataFrame) -> DataFrame:
    """Reviews of BD products (admin reviewers excluded) with stage, role, attempt, category, supplier and BD."""
    admin_names = users.where(F.col("role") == "admin").select(F.col("name").alias("reviewer_name")).distinct()
    r = (review_facts.where(F.col("target") == "product").join(admin_names, "reviewer_name", "left_anti")
         .withColumn("product_id", F.col("target_id")))
    p = bd_products.select("product_id", F.col("name").alias("product_name"), "brand", "first_class",
                           "supplier_id", F.col("created_at").alias("submit_time"))
    stage, role = _stage_role()
    rows = r.join(p, "product_id", "inner").withColumns({"stage": stage, "role": role})
    w = Window.partitionBy("product_id", "role").orderBy("created_at", F.col("review_id").cast("bigint"))
    rows = rows.withColumn("audit_num", F.row_number().over(w).cast("int"))
    rows = _categories_by_first_class(rows, categories)
    rows = rows.join(suppliers.select("supplier_id", "supplier_name", "bd_name"), "supplier_id", "left")
    return rows.select("product_id", "product_name", "brand", "category_name", "audit_type", "stage", "role",
                       "result_label", "advice", "audit_num", F.col("created_at").alias("audit_time"),
                       "supplier_name", "bd_name", "reviewer_name", "submit_time", "review_id")


def anchor_product_review_trail(review_facts: DataFrame, anchor_products: DataFrame, users: DataFrame,
                                categories: DataFrame) -> DataFrame:
    """Reviews of anchor-sourced products with submitter, anchor, stage, role and attempt number."""
    r = review_facts.where(F.col("target") == "product").withColumn("product_id", F.col("target_id"))
    p = anchor_products.select("product_id", F.col("name").alias("product_name"), "anchor", "first_class",
                               F.col("user_id").alias("__submitter"))
    stage, role = _stage_role()
    rows = r.join(p, "product_id", "inner").withColumns({"stage": stage, "role": role})
    w = Window.partitionBy("product_id", "role").orderBy("created_at", F.col("review_id").cast("bigint"))
    rows = rows.withColumn("audit_num", F.row_number().over(w).cast("int"))
    rows = _categories_by_first_class(rows, categories)
    names = F.broadcast(users.select(F.col("id").cast("string").alias("__submitter"),
                                     F.col("name").alias("submitter_name")))
    rows = rows.join(names, "__submitter", "left")
    return rows.select("product_id", "product_name", "anchor", "submitter_name", "category_name",
                       (F.col("audit_type") == "special").alias("is_special"), "stage", "role", "result_label",
                       "audit_num", F.col("created_at").alias("audit_time"), "reviewer_name", "review_id")


def supplier_review_trail(review_facts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Reviews of suppliers with stage, role, attempt number, supplier name, status and BD."""
    r = review_facts.where(F.col("target") == "supplier").withColumn("supplier_id", F.col("target_id"))
    stage, role = _stage_role()
    rows = (r.join(suppliers.select("supplier_id", "supplier_name", "status_label", "bd_name"), "supplier_id", "inner")
            .withColumns({"stage": stage, "role": role}))
    w = Window.partitionBy("supplier_id", "role").orderBy("created_at", F.col("review_id").cast("bigint"))
    rows = rows.withColumn("audit_num", F.row_number().over(w).cast("int"))
    return rows.select("supplier_id", "supplier_name", "status_label", "bd_name", "stage", "role",
                       "result_label", "advice", "audit_num", F.col("created_at").alias("audit_time"),
                       "reviewer_name", "review_id")


# Weekly review risk report.

TIMELINE_RESULTS = (3, 4, 13, 14, 5, 18, 9, 10, 20, 22, 23, 25)
REJECT = (3, 13, 14, 9, 20, 25)
REJECT_FINAL = (4,)
PASS = (5, 18, 10, 22, 23)


def classify_review(act: Column, result: Column, is_admin: Column) -> tuple[Column, Column]:
    """(role, action) of a review by the first matching rule."""
    rules = [
        ((act == 1) & result.isin(3, 4, 5, 13), "QC", "review"),
        (act.isin(0, 1, 13) & (result == 14) & ~is_admin, "QC", "withdraw"),
        (act.isin(0, 13) & (result == 4), "QC", "withdraw"),
        (act.isin(3, 12, 15) & result.isin(9, 10, 22, 25), "cost", "review"),
        (act.isin(1, 12, 14) & (result == 20), "cost", "withdraw"),
        ((act == 1) & (result == 14) & is_admin, "admin", "QC withdraw"),
        ((act == 3) & (result == 20) & is_admin, "admin", "cost withdraw"),
        ((act == 12) & (result == 23), "admin", "skip QC"),
    ]
    role = action = None
    for cond, r, a in rules:
        role = F.when(cond, r) if role is None else role.when(cond, r)
        action = F.when(cond, a) if action is None else action.when(cond, a)
    return role.otherwise("unknown"), action.otherwise("unknown")


def raw_outcome(result: Column) -> Column:
    return (F.when(result.isin(*REJECT), "reject").when(result.isin(*REJECT_FINAL), "reject finally")
            .when(result.isin(*PASS), "pass").otherwise("unknown"))


def review_timeline(reviews: DataFrame, products: DataFrame, suppliers: DataFrame, users: DataFrame,
                    week: tuple[dt.date, dt.date]) -> DataFrame:
    """Role, action, outcome and attempt numbers for each review of the week's BD products.

    Products are BD-sourced ones created in the week; a product without
    reviews keeps one row with NULL review columns. Withdrawals are restated:
    a QC withdrawal with no reason on a product seen by several roles counts
    as a QC pass.
    """
    lo, hi = _day_range(*week)
    prods = products_with_bd(products.where((F.col("by_anchor") == 0) & _in("created_at", lo, hi)), suppliers) \
        .select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "bd_name",
                "supplier_name", F.col("status").alias("product_status"), F.col("created_at").alias("submit_time"))
    admins = F.broadcast(users.where(F.col("role") == "admin").select(F.col("id").alias("user_id"))
                         .withColumn("__admin", F.lit(True)))
    r = (reviews.where((F.col("target") == "product") & (F.col("status") == 1)
                       & F.col("result").isin(*TIMELINE_RESULTS) & ~F.col("act").isin(4, 8))
         .join(admins, "user_id", "left"))
    role, action = classify_review(F.col("act"), F.col("result"), F.col("__admin").isNotNull())
    deny = F.concat_ws(",", F.nullif(F.col("deny_type_1"), F.lit("")), F.nullif(F.col("deny_type_2"), F.lit("")))
    # Only the week's products go on to the windows, however long the history of reviews is.
    r = r.join(prods.select(F.col("product_id").alias("target_id")), "target_id", "left_semi")
    r = r.select(F.col("target_id").alias("product_id"), F.col("id").alias("review_id"), "user_id", "act",
                 "result", "created_at", role.alias("role"), action.alias("action"),
                 raw_outcome(F.col("result")).alias("raw_outcome"), deny.alias("deny_type"), "advice")
    order = [F.col("created_at"), F.col("review_id")]
    r = number_events(r, ["product_id"], order, "audit_num", "desc_audit_num")
    r = number_events(r, ["product_id", "role"], order, "role_audit_num", "role_desc_audit_num")
    r = r.withColumn("roles_count", F.count_if(F.col("role_audit_num") == 1).over(Window.partitionBy("product_id")))
    r = previous_event(r, ["product_id"], [F.col("audit_num")], {"role": "last_role", "raw_outcome": "last_outcome"})
    many = F.col("roles_count") > 1
    o, a, rl = F.col("raw_outcome"), F.col("action"), F.col("role")
    outcome = (F.when(~a.isin("withdraw", "cost withdraw", "QC withdraw"), o)
               .when((a == "withdraw") & ~many, o)
               .when((a == "withdraw") & many & (rl == "cost"), o)
               .when((a == "withdraw") & many & (rl == "QC") & (F.col("deny_type") != ""), o)
               .when((a == "withdraw") & many & (rl == "QC") & (F.col("deny_type") == ""), F.lit("pass"))
               .when((a == "cost withdraw") & many, F.lit("reject"))
               .when((a == "QC withdraw") & many, F.lit("pass"))
               .otherwise(F.lit("unknown")))
    r = r.withColumn("outcome", outcome)
    names = F.broadcast(users.select(F.col("id").alias("user_id"), F.col("name").alias("reviewer_name")))
    r = r.join(names, "user_id", "left").drop("user_id")
    t = prods.join(r, "product_id", "left")
    status = (F.when(F.col("role").isNull() & (F.col("product_status") == 2), F.lit("in QC"))
              .when(F.col("role").isNull(), F.lit(None)).otherwise(F.col("outcome")))
    return t.withColumn("outcome", status).select(
        F.col("product_id").cast("string").alias("product_id"), "product_name", "bd_name", "supplier_name",
        "submit_time", F.col("review_id").cast("string").alias("review_id"), "created_at", "act", "result",
        "role", "action", "raw_outcome", "outcome", "deny_type", "audit_num", "desc_audit_num",
        "role_audit_num", "role_desc_audit_num", "roles_count", "last_role", "last_outcome",
        "reviewer_name", "advice")


def count_products(timeline: DataFrame, stages: dict[str, Column]) -> DataFrame:
    """Per BD, the products with any review in each stage.

    Every product first becomes one row of flags, so no stage needs a distinct count of its own.
    """
    flags = timeline.groupBy("bd_name", "product_id").agg(
        *[F.bool_or(F.coalesce(hit, F.lit(False))).alias(name) for name, hit in stages.items()])
    return flags.groupBy("bd_name").agg(*[F.count_if(name).alias(name) for name in stages])


def review_funnel(timeline: DataFrame, excluded_bds: tuple[str, ...] = ()) -> DataFrame:
    """Distinct products per BD at each QC and cost-review stage of the week's submissions."""
    t = timeline.where(~F.col("bd_name").isin(*excluded_bds)) if excluded_bds else timeline
    o, rl, a = F.col("outcome"), F.col("role"), F.col("action")
    rejected = o.isin("reject", "reject finally")
    last = F.col("desc_audit_num") == 1
    prev_cost = (F.col("last_role") == "cost")
    cost_rejected = last & ((rl.isin("cost", "admin") & (o == "reject"))
                            | (rl.isin("QC", "admin") & a.isin("withdraw", "skip QC", "QC withdraw") & (o == "pass")
                               & prev_cost & (F.col("last_outcome") == "reject")))
    cost_passed = last & (((rl == "cost") & (o == "pass"))
                          | (rl.isin("QC", "admin") & a.isin("withdraw", "QC withdraw") & (o == "pass")
                             & prev_cost & (F.col("last_outcome") == "pass")))
    return count_products(t, {
        "submitted": F.lit(True),
        "before_qc": o.isNull(),
        "in_qc": o == "in QC",
        "qc_rejected": (F.col("role_desc_audit_num") == 1) & (rl == "QC") & rejected,
        "qc_passed": (F.col("role_desc_audit_num") == 1) & (rl == "QC") & (o == "pass"),
        "skipped_qc": (rl == "admin") & (a == "skip QC"),
        "in_cost": last & (F.col("roles_count") == 1) & (o == "pass"),
        "cost_rejected": cost_rejected,
        "cost_passed": cost_passed,
    })


def qc_outcomes(timeline: DataFrame, excluded_bds: tuple[str, ...] = ()) -> DataFrame:
    """First and last quality-review pass and reject counts per BD (BDs whose products reached QC)."""
    t = timeline.where(~F.col("bd_name").isin(*excluded_bds)) if excluded_bds else timeline
    qc = F.col("role") == "QC"
    rej = F.col("outcome").isin("reject", "reject finally")
    ok = F.col("outcome") == "pass"
    first, last = F.col("role_audit_num") == 1, F.col("role_desc_audit_num") == 1
    g = count_products(t, {
        "reached_qc": qc, "first_rejected": qc & first & rej, "first_passed": qc & first & ok,
        "last_rejected": qc & last & rej, "last_passed": qc & last & ok})
    return g.where(F.col("reached_qc") != 0)


def worst_reason(rows: DataFrame, reasons: DataFrame, key: str, deny_col: str = "deny_type_1",
                 reason_type: str | None = None) -> DataFrame:
    """Severity letter of each row's worst listed reason (smallest level); 'unknown' without a match.

    The reason list is exploded (NULL gives no token), joined to the reason
    table and reduced with a per-row minimum.
    """
    rs = reasons if reason_type is None else reasons.where(F.col("type") == reason_type)
    rs = rs.select(F.col("reason_id").alias("__tok"), F.col("level").alias("__lvl"))
    toks = (explode_list(rows.select(key, deny_col), deny_col, pos="__p", token="__tok")
            .withColumn("__tok", F.trim("__tok")))
    lv = toks.join(rs, "__tok", "inner").groupBy(key).agg(F.min("__lvl").alias("__min_level"))
    return rows.join(lv, key, "left").withColumn(
        "severity", F.coalesce(decode(F.col("__min_level"), SEVERITY), F.lit("unknown"))).drop("__min_level")


def rejection_severity(reviews: DataFrame, products: DataFrame, suppliers: DataFrame, reasons: DataFrame,
                       week: tuple[dt.date, dt.date]) -> DataFrame:
    """Per BD, first or last QC review and severity: products whose QC review rejected with that worst reason."""
    lo, hi = _day_range(*week)
    prods = products_with_bd(products.where((F.col("by_anchor") == 0) & _in("created_at", lo, hi)), suppliers) \
        .select(F.col("id").alias("pid"), "bd_name")
    qc = reviews.where((F.col("target") == "product") & (F.col("status") == 1) & (F.col("act") == 1)
                       & F.col("result").isin(3, 4, 5, 13)) \
        .select(F.col("target_id").alias("pid"), F.col("id").alias("rid"), "created_at", "result", "deny_type_1") \
        .join(prods.select("pid"), "pid", "left_semi")
    qc = number_events(qc, ["pid"], [F.col("created_at"), F.col("rid")], "__n", "__rn")
    ends = (qc.where(F.col("__n") == 1).withColumn("which", F.lit("first"))
            .unionByName(qc.where(F.col("__rn") == 1).withColumn("which", F.lit("last"))))
    rejecting = ends.where(F.col("result").isin(3, 4, 13)).withColumn("__key", F.concat_ws("#", "which", "rid"))
    sev = worst_reason(rejecting, reasons, "__key")
    rows = sev.join(prods, "pid", "left")
    return rows.groupBy("bd_name", "which", "severity").agg(F.count_distinct("pid").alias("products"))


def price_adjustments(timeline: DataFrame, reviews: DataFrame, products: DataFrame, edits: DataFrame,
                      users: DataFrame, reasons: DataFrame, week: tuple[dt.datetime, dt.datetime]) -> DataFrame:
    """Cost-rejected products of the week: price and commission before (first edit) and now, ordered
    reviewers and times of their cost reviews, and first and latest rejection severity.
    """
    cr = cost_reviews(reviews, week).select(F.col("target_id").alias("pid"), F.col("id").alias("rid"),
                                            "user_id", "created_at", "result", "deny_type_1")
    rejected_products = cr.where(F.col("result").isin(*COST_REJECT)).select("pid").distinct()
    cr = cr.join(rejected_products, "pid", "left_semi")
    names = F.broadcast(users.select(F.col("id").alias("user_id"), F.col("name").alias("reviewer")))
    cr = cr.join(names, "user_id", "left")
    rej = cr.where(F.col("result").isin(*COST_REJECT)).withColumn("__key", F.col("rid"))
    rej = worst_reason(rej, reasons, "__key", reason_type="review-cost")
    sev = rej.groupBy("pid").agg(
        F.min_by("severity", F.struct("created_at", "rid")).alias("first_severity"),
        F.max_by("severity", F.struct("created_at", "rid")).alias("latest_severity"))
    trail = cr.groupBy("pid").agg(F.array_sort(F.collect_list(F.struct("created_at", "rid", "reviewer"))).alias("__t"))
    trail = trail.select("pid",
                         F.array_join(F.transform("__t", lambda s: F.coalesce(s["reviewer"], F.lit("unknown"))), ",").alias("reviewers"),
                         F.array_join(F.transform("__t", lambda s: F.date_format(s["created_at"], "yyyy-MM-dd HH:mm:ss")), ",").alias("review_times"))
    first_edit = edits.groupBy(F.col("product_id").alias("pid")).agg(
        F.min_by(F.struct("price_sale", "com_ratio"), F.struct("created_at", "id")).alias("__e"))
    prod = products.select(F.col("id").alias("pid"), F.col("name").alias("product_name"),
                           F.col("price_sale").alias("price_now"), F.col("com_ratio").alias("com_ratio_now"),
                           F.col("supplier_id").cast("string").alias("supplier_id"), "anchor", "by_anchor")
    out = (rejected_products.join(prod, "pid", "left").join(first_edit, "pid", "left")
           .join(trail, "pid", "left").join(sev, "pid", "left"))
    return out.select(F.col("pid").cast("string").alias("product_id"), "product_name", "by_anchor", "anchor",
                      "supplier_id", F.col("__e.price_sale").alias("price_before"), "price_now",
                      F.col("__e.com_ratio").alias("com_ratio_before"), "com_ratio_now", "reviewers",
                      "review_times", "first_severity", "latest_severity")


def reconcile_funnel(funnel: DataFrame, qc: DataFrame, severity: DataFrame) -> DataFrame:
    """Eight identities between funnel, QC outcomes and severity counts; one row per violated check and BD."""
    sev = severity.groupBy("bd_name").agg(
        F.sum(F.when((F.col("which") == "first") & F.col("severity").isin("S", "A", "B", "C"), F.col("products"))).alias("sev_first"),
        F.sum(F.when((F.col("which") == "last") & F.col("severity").isin("S", "A", "B", "C"), F.col("products"))).alias("sev_last"))
    # Stacked and summed rather than joined, because products without a BD are a group too.
    stacked = funnel.unionByName(qc, allowMissingColumns=True).unionByName(sev, allowMissingColumns=True)
    j = stacked.groupBy("bd_name").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in stacked.columns if c != "bd_name"])
    c = F.col
    checks = [
        ("1 submitted = before + in + rejected + passed + skipped QC", c("submitted"),
         c("before_qc") + c("in_qc") + c("qc_rejected") + c("qc_passed") + c("skipped_qc")),
        ("2 passed + skipped QC = in + rejected + passed cost review", c("qc_passed") + c("skipped_qc"),
         c("in_cost") + c("cost_rejected") + c("cost_passed")),
        ("3 reached QC = first rejected + first passed", c("reached_qc"), c("first_rejected") + c("first_passed")),
        ("4 reached QC = last rejected + last passed", c("reached_qc"), c("last_rejected") + c("last_passed")),
        ("5 funnel QC rejected = last rejected", c("qc_rejected"), c("last_rejected")),
        ("6 funnel QC passed = last passed", c("qc_passed"), c("last_passed")),
        ("7 first rejections = S + A + B + C", c("first_rejected"), c("sev_first")),
        ("8 last rejections = S + A + B + C", c("last_rejected"), c("sev_last")),
    ]
    cols = [F.struct(F.lit(name).alias("check"), lhs.cast("bigint").alias("lhs"), rhs.cast("bigint").alias("rhs"))
            for name, lhs, rhs in checks]
    long = j.select("bd_name", F.explode(F.array(*cols)).alias("__c")).select("bd_name", "__c.*")
    return long.where(F.col("lhs") != F.col("rhs"))


def review_weekly_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The weekly review tables stacked as (table, row number, JSON record) rows."""
    out = None
    for name, df in tables.items():
        rows = df.select(F.lit(name).alias("table"), F.to_json(F.struct(*df.columns)).alias("record"))
        out = rows if out is None else out.unionByName(rows)
    return out
