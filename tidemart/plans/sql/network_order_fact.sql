-- uses: order_fact, ingest_order_exports
-- Agency-network orders with the network's exported service income.
select f.o_id, f.account_id, coalesce(e.network_id, '-') as network_id, f.item_id, f.item_title, f.order_status,
    f.order_trade_amount, f.estimated_income, e.amount as service_income, f.order_create_time, f.send_time,
    f.settlement_success_time
from order_fact f join ingest_order_exports e on e.o_id = f.o_id and e.export_kind = 'network'
