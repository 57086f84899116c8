-- uses: daily_sales, sheet_targets
-- The smallest group leader's cohort: yesterday and month-to-date sums, final rate and attainment.
with cohort as (
    select distinct anchor_name from accounts
    where group_leader = (select min(group_leader) from accounts) and anchor_name is not null
),
d as (
    select * from daily_sales
    where order_date between date '2024-06-01' and date '2024-06-19' and anchor_name in (select anchor_name from cohort)
),
s as (
    select
        coalesce(sum(origin_gmv) filter (where order_date = date '2024-06-19'), 0) as y_origin_gmv,
        coalesce(sum(final_gmv) filter (where order_date = date '2024-06-19'), 0) as y_final_gmv,
        coalesce(sum(estimated_income + coalesce(estimated_service_income, 0)) filter (where order_date = date '2024-06-19'), 0) as y_commission,
        coalesce(sum(origin_gmv), 0) as mtd_origin_gmv, coalesce(sum(final_gmv), 0) as mtd_final_gmv,
        coalesce(sum(estimated_income + coalesce(estimated_service_income, 0)), 0) as mtd_commission
    from d
),
t as (
    select coalesce(sum(target * 10000), 0) as mtd_target from sheet_targets
    where month = '2024-06' and anchor_name in (select anchor_name from cohort)
)
select y_origin_gmv, y_final_gmv, y_commission, mtd_origin_gmv, mtd_final_gmv, mtd_commission,
    case when mtd_origin_gmv = 0 then null else cast(mtd_final_gmv as double) / cast(mtd_origin_gmv as double) end as mtd_final_rate,
    mtd_target,
    case when mtd_target = 0 then null else cast(mtd_final_gmv as double) / cast(mtd_target as double) end as attainment
from s, t
