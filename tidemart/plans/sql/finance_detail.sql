-- uses: order_fact, ingest_order_exports, link_fact
-- Finance detail per day, account, item and rate pair, with a total row.
with o as (
    select f.*, cast(f.order_create_time - interval 4 hour as date) as order_date from order_fact f
    where f.account_id in (select cast(account_id as varchar) from accounts)
      and f.o_id not in (select o_id from ingest_order_exports where export_kind in ('remix', 'commission') and o_id is not null)
      and cast(f.order_create_time - interval 4 hour as date) between date '2024-06-01' and date '2024-06-19'
),
settle as (
    select item_id, settle from link_fact where link_status = 'approved'
    qualify row_number() over (partition by item_id order by created_at desc nulls last, cast(link_id as bigint) desc) = 1
),
g as (
    select false as is_total, order_date, account_id, item_id, commission_rate, service_rate,
        min(order_trade_amount) as min_order_amount, sum(order_trade_amount) as origin_gmv,
        sum(case when order_status <> 'invalid' then order_trade_amount else 0 end) as final_gmv,
        sum(case when order_status = 'settled' then order_trade_amount else 0 end) as settlement_gmv,
        sum(case when order_status <> 'invalid' then estimated_income + coalesce(estimated_service_income, 0) else 0 end) as commission
    from o group by all
    union all
    select true, null, null, null, null, null, min(order_trade_amount), sum(order_trade_amount),
        sum(case when order_status <> 'invalid' then order_trade_amount else 0 end),
        sum(case when order_status = 'settled' then order_trade_amount else 0 end),
        sum(case when order_status <> 'invalid' then estimated_income + coalesce(estimated_service_income, 0) else 0 end)
    from o
)
select g.*, case when g.is_total then null else s.settle end as settle
from g left join settle s on s.item_id = g.item_id
