-- uses: order_fact, ingest_order_exports
-- Commission split per order and clip author.
select f.o_id, f.account_id, e.author_id, e.author_name, f.item_id, f.item_title, f.order_status,
    f.order_trade_amount, f.order_create_time, f.send_time, f.commission_rate, f.service_rate,
    coalesce(f.estimated_income, 0) as anchor_keep_income,
    coalesce(f.estimated_service_income, 0) as leader_origin_income,
    0 as leader_share_income,
    coalesce(e.amount, 0) as leader_keep_income,
    f.settlement_biz_type
from order_fact f join ingest_order_exports e on e.o_id = f.o_id and e.export_kind = 'commission'
