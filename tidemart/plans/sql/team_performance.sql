-- uses: daily_sales
-- Yesterday and month-to-date per cohort anchor, names merged by trimming.
with cohort as (
    select distinct anchor_name from accounts
    where group_leader = (select min(group_leader) from accounts) and anchor_name is not null
),
g as (
    select trim(anchor_name) as anchor_name,
        coalesce(sum(final_gmv) filter (where order_date = date '2024-06-19'), 0) as y_final_gmv,
        coalesce(sum(estimated_income + coalesce(estimated_service_income, 0)) filter (where order_date = date '2024-06-19'), 0) as y_commission,
        sum(origin_gmv) as mtd_origin_gmv, sum(final_gmv) as mtd_final_gmv,
        sum(estimated_income + coalesce(estimated_service_income, 0)) as mtd_commission,
        sum(final_order_number) as mtd_final_order_number
    from daily_sales
    where order_date between date '2024-06-01' and date '2024-06-19' and anchor_name in (select anchor_name from cohort)
    group by 1
)
select *,
    case when mtd_origin_gmv = 0 then null else cast(mtd_final_gmv as double) / cast(mtd_origin_gmv as double) end as final_rate,
    case when mtd_final_gmv = 0 then null else cast(mtd_commission as double) / cast(mtd_final_gmv as double) end as commission_rate,
    case when mtd_final_order_number = 0 then null else cast(mtd_final_gmv as double) / mtd_final_order_number end as price
from g
