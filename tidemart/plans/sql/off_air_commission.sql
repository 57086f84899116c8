-- uses: order_fact, ingest_order_exports, ingest_live_records
-- The busiest account's non-remix orders outside every broadcast, per month and item.
with top as (
    select account_id from order_fact group by 1 order by count(*) desc, cast(account_id as bigint) limit 1
),
o as (
    select f.* from order_fact f
    where f.account_id = (select account_id from top)
      and f.o_id not in (select o_id from ingest_order_exports where export_kind = 'remix' and o_id is not null)
      and not exists (select 1 from ingest_live_records l where l.account_id = f.account_id and l.end_time is not null
                      and f.order_create_time >= l.start_time and f.order_create_time <= l.end_time)
)
select strftime(order_create_time, '%Y-%m') as month, item_id, sum(order_trade_amount) as origin_gmv,
    count(*) as origin_order_number,
    sum(case when order_status <> 'invalid' then order_trade_amount else 0 end) as final_gmv,
    sum(case when order_status <> 'invalid' then estimated_income + coalesce(estimated_service_income, 0) else 0 end) as commission
from o group by all
