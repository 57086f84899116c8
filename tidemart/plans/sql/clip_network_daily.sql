-- uses: order_fact, ingest_order_exports, sheet_tenures
-- Agency-network clip sales per business day, tier and network id.
with net as (
    select f.*, coalesce(e.network_id, '-') as network_id, e.amount as export_income
    from order_fact f join ingest_order_exports e on e.o_id = f.o_id and e.export_kind = 'network'
),
rows as (
    select n.*, 'A' as tier, coalesce(n.estimated_income, 0) as anchor_income from net n
    where exists (select 1 from sheet_tenures t where t.kind = 'network' and t.account_id = n.account_id
                  and n.order_create_time >= t.start_time and (t.end_time is null or n.order_create_time <= t.end_time))
    union all
    select n.*, 'B', 0 from net n where not exists (select 1 from sheet_tenures t where t.account_id = n.account_id)
)
select cast(order_create_time - interval 4 hour as date) as order_date, tier, network_id,
    sum(order_trade_amount) as origin_gmv, count(*) as origin_order_number,
    sum(case when order_status = 'invalid' then 0 else order_trade_amount end) as final_gmv,
    count(*) filter (where order_status <> 'invalid') as final_order_number,
    sum(anchor_income) as anchor_income,
    sum(case when order_status <> 'invalid' then coalesce(export_income, 0) else 0 end) as service_income
from rows group by all
