"""Declared schemas of the raw inputs.

Inputs are never schema-inferred: every read names its columns and types, so a
file with a missing column yields NULLs instead of a different table shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, NTZ = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType()
MONEY = T.DecimalType(20, 5)
RATE = T.DecimalType(9, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRODUCT_VIEW = _struct(
    ("item_id", L), ("item_title", S), ("item_price", L), ("num", I), ("seller_id", L),
    ("seller_nick_name", S), ("commission_rate", I), ("service_rate", I),
    ("estimated_income", L), ("service_income", L),
)

ORDER_FEED = _struct(
    ("oid", L), ("distributor_id", L), ("create_time", L), ("update_time", L),
    ("order_create_time", L), ("pay_time", L), ("send_time", L), ("recv_time", L),
    ("settlement_success_time", L), ("order_trade_amount", L), ("settlement_amount", L),
    ("base_amount", L), ("cps_order_status", I), ("send_status", I),
    ("settlement_biz_type", I), ("buyer_open_id", S),
    ("cps_order_product_view", T.ArrayType(PRODUCT_VIEW, True)), ("fetched_at", NTZ),
)

BROKER_FEED = _struct(
    ("oid", L), ("activity_id", L), ("promotion_id", L), ("promotion_type", I), ("item_id", L),
    ("item_title", S), ("cps_order_status", I), ("send_status", I),
    ("regimental_promotion_rate", I), ("regimental_promotion_amount", L),
    ("expend_regimental_settle_amount", L), ("order_trade_amount", L), ("settlement_amount", L),
    ("order_create_time", L), ("pay_time", L), ("send_time", L), ("recv_time", L),
    ("settlement_success_time", L), ("update_time", L), ("fetched_at", NTZ),
)

GRID_ROWS = _struct(("file_path", S), ("sheet", S), ("row_no", I), ("cells", T.ArrayType(S, True)))

ACTIVITY = _struct(("title", S), ("type", I), ("status", I), ("begin_time", L), ("end_time", L),
                   ("contact", S))

CAMPAIGN_ITEMS = _struct(
    ("activity_id", L), ("item_id", L), ("activity", ACTIVITY), ("item_title", S), ("seller_id", L),
    ("pre_activity_id", L), ("category_names", T.ArrayType(S, True)), ("item_price", L),
    ("item_commission_rate", I), ("item_audit_status", I), ("item_apply_time", L),
    ("fetched_at", NTZ),
)

ACCOUNTS = _struct(
    ("account_id", L), ("open_id", S), ("account_status", I), ("anchor_id", L), ("anchor_name", S),
    ("anchor_status", I), ("line", I), ("group_leader", L), ("specific_bd", L), ("specific_op", L),
    ("other_commission_belong", L), ("anchor_commission_rate", RATE),
    ("organization_commission_rate", RATE), ("other_commission_rate", RATE), ("updated_at", NTZ),
)

USERS = _struct(("id", L), ("name", S), ("role", S), ("mobile", S), ("status", I),
                ("created_at", NTZ), ("updated_at", NTZ))

SUPPLIERS = _struct(("id", L), ("user_id", L), ("name", S), ("type", S), ("commerce", L),
                    ("contract", S), ("status", I), ("created_at", NTZ), ("updated_at", NTZ))

HANDOVERS = _struct(("id", L), ("content", S), ("handoff_id", L), ("handover_id", L),
                    ("created_at", NTZ))

PRODUCTS = _struct(
    ("id", L), ("user_id", L), ("supplier_id", L), ("name", S), ("brand", S), ("class", S),
    ("mfr_name", S), ("anchor", S), ("by_anchor", I), ("status", I), ("is_sale", I),
    ("is_white", I), ("settle_way", I), ("price_sale", MONEY), ("com_ratio", RATE),
    ("created_at", NTZ), ("updated_at", NTZ), ("reviewed_at", NTZ),
)

PRODUCT_EDITS = _struct(("id", L), ("product_id", L), ("user_id", L), ("status", I),
                        ("price_sale", MONEY), ("com_ratio", RATE), ("created_at", NTZ),
                        ("updated_at", NTZ))

SELECTION = _struct(("select_id", L), ("product_id", L), ("settle", I))

LINKS = _struct(("id", L), ("item_id", L), ("activity_id", L), ("product_id", L),
                ("selection", SELECTION), ("status", I), ("by_anchor", I), ("created_at", NTZ),
                ("updated_at", NTZ))

REVIEWS = _struct(
    ("id", L), ("target", S), ("target_id", L), ("user_id", L), ("advice", S), ("deny_type_1", S),
    ("deny_type_2", S), ("act", I), ("result", I), ("status", I), ("special", I),
    ("created_at", NTZ), ("updated_at", NTZ),
)

RAW = {
    "order_feed": ORDER_FEED,
    "broker_feed": BROKER_FEED,
    "grid_rows": GRID_ROWS,
    "campaign_items": CAMPAIGN_ITEMS,
    "accounts": ACCOUNTS,
    "users": USERS,
    "suppliers": SUPPLIERS,
    "handovers": HANDOVERS,
    "products": PRODUCTS,
    "product_edits": PRODUCT_EDITS,
    "links": LINKS,
    "reviews": REVIEWS,
}
