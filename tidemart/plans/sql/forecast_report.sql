-- uses: daily_sales, retention_curve, account_dim
-- Month-to-date forecast per anchor with its share of company income; a missing company rate shows as 1.
with ov_rows as (
    select row_no, cells from grid_rows where file_path = 'sheets/rate_overrides.xlsx' and sheet = 'overrides'
),
ov_stop as (
    select min(row_no) as stop_row from ov_rows where row_no >= 1 and (cells[1] is null or cells[1] = '')
),
overrides as (
    select try_strptime(trim(cells[1]), '%Y-%m-%d')::date as order_date, trim(cells[2]) as account_id,
        try_cast(trim(nullif(nullif(cells[3], ''), '-')) as decimal(9, 6)) as rate
    from ov_rows, ov_stop where row_no >= 1 and (ov_stop.stop_row is null or row_no < ov_stop.stop_row)
),
cur as (
    select anchor_name, order_date,
        cast(sum(estimated_income + coalesce(estimated_service_income, 0)) as decimal(20, 5)) as commission,
        cast(date '2024-06-20' - order_date as integer) as age
    from daily_sales where order_date between date '2024-06-01' and date '2024-06-19' group by all
),
defaults as (
    select anchor_name, max(organization_commission_rate) as rate from account_dim
    where line in (1, 3) or line is null group by all
),
per_day as (
    select a.anchor_name, o.order_date, max(o.rate) as rate
    from overrides o join account_dim a on a.account_id = o.account_id group by all
),
pooled as (select distinct age, pooled_rate from retention_curve),
f as (
    select c.anchor_name, c.commission,
        cast(c.commission as double) * coalesce(r.rate, p.pooled_rate) as predicted_income,
        cast(coalesce(pd.rate, d.rate) as double) as company_rate
    from cur c join defaults d on d.anchor_name = c.anchor_name
    left join retention_curve r on r.anchor_name = c.anchor_name and r.age = c.age
    left join pooled p on p.age = c.age
    left join per_day pd on pd.anchor_name = c.anchor_name and pd.order_date = c.order_date
),
per as (
    select anchor_name, sum(commission) as commission, sum(predicted_income) as predicted_income,
        sum(coalesce(predicted_income, 0) * coalesce(company_rate, 1)) as company_income_shown
    from f group by 1
)
select anchor_name, commission, predicted_income, company_income_shown,
    case when sum(company_income_shown) over () = 0 then null
         else company_income_shown / sum(company_income_shown) over () end as share,
    0 as offline_income
from per
