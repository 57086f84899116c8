-- uses: daily_sales, income_forecast, clip_editor_daily, clip_remix_daily, clip_network_daily, sheet_targets
-- Company-wide yesterday and month-to-date sales, income and target.
with clips as (
    select order_date, coalesce(anchor_income, 0) + coalesce(service_income, 0) as income from clip_editor_daily
    union all select order_date, coalesce(anchor_income, 0) + coalesce(service_income, 0) from clip_remix_daily
    union all select order_date, coalesce(anchor_income, 0) + coalesce(service_income, 0) from clip_network_daily
),
inc as (
    select order_date, company_income as income from income_forecast
    union all select order_date, cast(income as double) from clips
),
s as (
    select coalesce(sum(origin_gmv) filter (where order_date = date '2024-06-19'), 0) as y_origin_gmv,
        coalesce(sum(final_gmv) filter (where order_date = date '2024-06-19'), 0) as y_final_gmv,
        coalesce(sum(origin_gmv), 0) as mtd_origin_gmv, coalesce(sum(final_gmv), 0) as mtd_final_gmv
    from daily_sales where order_date between date '2024-06-01' and date '2024-06-19'
),
i as (
    select coalesce(sum(income) filter (where order_date = date '2024-06-19'), 0) as y_income,
        coalesce(sum(income), 0) as mtd_income
    from inc where order_date between date '2024-06-01' and date '2024-06-19'
),
t as (select coalesce(sum(target * 10000), 0) as mtd_target from sheet_targets where month = '2024-06')
select y_origin_gmv, y_final_gmv, y_income, mtd_origin_gmv, mtd_final_gmv, mtd_income, mtd_target,
    case when mtd_target = 0 then null else cast(mtd_final_gmv as double) / cast(mtd_target as double) end as attainment
from s, i, t
