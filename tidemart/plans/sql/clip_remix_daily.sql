-- uses: order_fact, ingest_order_exports, sheet_tenures
-- Remix clip sales per business day, tier and author.
with split as (
    select f.*, e.author_id, coalesce(f.estimated_income, 0) as anchor_keep,
        coalesce(f.estimated_service_income, 0) as leader_origin, coalesce(e.amount, 0) as leader_keep
    from order_fact f join ingest_order_exports e on e.o_id = f.o_id and e.export_kind = 'commission'
),
remix as (
    select f.* from order_fact f join ingest_order_exports e on e.o_id = f.o_id and e.export_kind = 'remix'
),
rows as (
    select order_create_time, order_status, order_trade_amount, send_time, 'A' as tier, author_id,
        anchor_keep + 0 as anchor_income, leader_origin + leader_keep as service_income
    from split s
    where exists (select 1 from sheet_tenures t where t.account_id = s.author_id
                  and s.order_create_time >= t.start_time and (t.end_time is null or s.order_create_time <= t.end_time))
    union all
    select order_create_time, order_status, order_trade_amount, send_time, 'C', author_id,
        anchor_keep, leader_origin + leader_keep
    from split s where not exists (select 1 from sheet_tenures t where t.account_id = s.author_id)
    union all
    select order_create_time, order_status, order_trade_amount, send_time, 'B', '-',
        coalesce(estimated_income, 0), coalesce(estimated_service_income, 0)
    from remix r where r.o_id not in (select o_id from split)
)
select cast(order_create_time - interval 4 hour as date) as order_date, tier, author_id,
    sum(order_trade_amount) as origin_gmv, count(*) as origin_order_number,
    sum(case when order_status = 'invalid' then 0 else order_trade_amount end) as final_gmv,
    count(*) filter (where order_status <> 'invalid') as final_order_number,
    count(*) filter (where order_status <> 'invalid' and send_time is not null) as send_order_number,
    sum(anchor_income) as anchor_income, sum(service_income) as service_income
from rows group by all
