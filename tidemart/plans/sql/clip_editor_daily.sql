-- uses: order_fact, ingest_broker_orders, ingest_order_exports, sheet_tenures
-- Clip editor sales per business day, tier and account.
with tiers_rows as (
    select row_no, cells from grid_rows where file_path = 'sheets/campaign_tiers.xlsx' and sheet = 'tiers'
),
tiers_stop as (
    select min(row_no) as stop_row from tiers_rows where row_no >= 1 and (cells[1] is null or cells[1] = '')
),
tiers as (
    select trim(cells[1]) as activity_id, any_value(trim(cells[2])) as tier
    from tiers_rows, tiers_stop where row_no >= 1 and (tiers_stop.stop_row is null or row_no < tiers_stop.stop_row)
    group by 1
),
editors as (
    select * from sheet_tenures where kind = 'editor'
      and account_id not in (select account_id from sheet_tenures where kind in ('shared', 'network'))
),
own as (
    select f.* from order_fact f
    where f.o_id not in (select e.o_id from ingest_order_exports e join order_fact g on g.o_id = e.o_id
                         where e.export_kind = 'remix')
),
rows as (
    select o.order_create_time, o.order_status, o.order_trade_amount, o.send_time, 'A' as tier, o.account_id,
        coalesce(o.estimated_income, 0) as anchor_income, coalesce(o.estimated_service_income, 0) as service_income
    from own o join editors t on t.account_id = o.account_id
        and o.order_create_time >= t.start_time and (t.end_time is null or o.order_create_time <= t.end_time)
    union all
    select b.order_create_time,
        case b.cps_order_status when 30 then 'paid' when 40 then 'shipped' when 50 then 'received'
            when 60 then 'settled' when 80 then 'invalid' else 'unknown' end,
        b.order_trade_amount * 0.01, b.send_time, t.tier, b.promotion_id, 0,
        coalesce(b.regimental_promotion_amount * 0.00001, 0)
    from ingest_broker_orders b join tiers t on t.activity_id = b.activity_id
    where b.promotion_id not in (select account_id from sheet_tenures)
)
select cast(order_create_time - interval 4 hour as date) as order_date, tier, account_id,
    sum(order_trade_amount) as origin_gmv, count(*) as origin_order_number,
    sum(case when order_status = 'invalid' then 0 else order_trade_amount end) as final_gmv,
    count(*) filter (where order_status <> 'invalid') as final_order_number,
    count(*) filter (where order_status <> 'invalid' and send_time is not null) as send_order_number,
    sum(anchor_income) as anchor_income, sum(service_income) as service_income
from rows group by all
