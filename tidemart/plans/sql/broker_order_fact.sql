-- uses: ingest_broker_orders
-- Broker order detail with decoded statuses and yuan amounts.
select o_id, activity_id, promotion_id, promotion_type, item_id, item_title,
    case cps_order_status when 30 then 'paid' when 40 then 'shipped' when 50 then 'received'
        when 60 then 'settled' when 80 then 'invalid' else 'unknown' end as order_status,
    case send_status when 0 then 'unshipped' when 1 then 'shipped' else 'unknown' end as send_status_label,
    order_trade_amount * 0.01 as order_trade_amount, settlement_amount * 0.01 as settlement_amount,
    regimental_promotion_rate * 0.001 as service_rate,
    regimental_promotion_amount * 0.00001 as estimated_service_income,
    expend_regimental_settle_amount * 0.001 as expense,
    order_create_time, send_time, settlement_success_time, update_time
from ingest_broker_orders
