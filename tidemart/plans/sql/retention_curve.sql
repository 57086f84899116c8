-- uses: order_fact, ingest_order_exports, account_dim
-- Share of still-valid commission finally earned, per anchor and order age, from past cohorts.
with ex_rows as (
    select row_no, cells from grid_rows where file_path = 'sheets/exclusions.xlsx' and sheet = 'orders'
),
ex_stop as (
    select min(row_no) as stop_row from ex_rows where row_no >= 1 and (cells[1] is null or cells[1] = '')
),
excluded as (
    select trim(cells[1]) as o_id from ex_rows, ex_stop
    where row_no >= 1 and (ex_stop.stop_row is null or row_no < ex_stop.stop_row)
),
clip as (
    select o_id from ingest_order_exports where export_kind in ('remix', 'commission') and o_id is not null
),
train as (
    select coalesce(a.anchor_name, 'unassigned') as anchor_name,
        cast(f.order_create_time as date) as order_day, cast(f.update_time as date) as update_day,
        f.order_trade_amount * (f.commission_rate + coalesce(f.service_rate, 0)) * 0.9 as gross,
        f.estimated_income + coalesce(f.estimated_service_income, 0) as actual,
        f.order_status = 'invalid' as invalid
    from order_fact f left join account_dim a on a.account_id = f.account_id
    where (a.line in (1, 3) or a.line is null)
      and cast(f.order_create_time as date) between date '2023-12-23' and date '2024-06-05'
      and (f.settlement_biz_type is null or f.settlement_biz_type <> 2)
      and f.o_id not in (select o_id from clip)
      and f.o_id not in (select o_id from excluded where o_id is not null)
),
cohorts as (
    select anchor_name, order_day, sum(gross) as gross, sum(actual) as actual from train group by all
),
days as (
    select anchor_name, order_day, update_day,
        sum(case when invalid then gross else 0 end) as inv
    from train where update_day is not null group by all
),
steps as (
    select d.anchor_name, cast(d.update_day - d.order_day as integer) as age, c.actual,
        c.gross - sum(d.inv) over (partition by d.anchor_name, d.order_day order by d.update_day
            range between unbounded preceding and current row) as valid
    from days d join cohorts c on c.anchor_name = d.anchor_name and c.order_day = d.order_day
),
by_anchor as (
    select anchor_name, age, sum(actual) as actual, sum(valid) as valid from steps group by all
),
pooled as (
    select age, case when sum(valid) = 0 then null else cast(sum(actual) as double) / cast(sum(valid) as double) end as pooled_rate
    from steps group by all
)
select b.anchor_name, b.age, cast(b.actual as decimal(20, 5)) as actual, cast(b.valid as decimal(20, 5)) as valid,
    case when b.valid = 0 then null else cast(b.actual as double) / cast(b.valid as double) end as rate,
    p.pooled_rate
from by_anchor b left join pooled p on p.age = b.age
