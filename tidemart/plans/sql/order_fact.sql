-- uses: ingest_seller_orders, ingest_broker_orders
-- Each current seller order with its broker side, in yuan and fractional rates, statuses decoded.
select s.o_id, s.account_id, s.item_id, s.item_title, s.seller_id, b.activity_id, s.num,
    case s.cps_order_status when 30 then 'paid' when 40 then 'shipped' when 50 then 'received'
        when 60 then 'settled' when 80 then 'invalid' else 'unknown' end as order_status,
    case s.send_status when 0 then 'unshipped' when 1 then 'shipped' else 'unknown' end as send_status_label,
    s.settlement_biz_type,
    s.order_trade_amount * 0.01 as order_trade_amount, s.settlement_amount * 0.01 as settlement_amount,
    s.commission_rate * 0.001 as commission_rate, s.estimated_income * 0.01 as estimated_income,
    b.regimental_promotion_rate * 0.001 as service_rate,
    b.regimental_promotion_amount * 0.00001 as estimated_service_income,
    s.order_create_time, s.pay_time, s.send_time, s.recv_time, s.settlement_success_time, s.update_time
from ingest_seller_orders s left join ingest_broker_orders b on s.o_id = b.o_id
