-- uses: daily_sales
-- Yesterday's refund rate by GMV per cohort item above 500 gross, with a total of the kept rows.
with cohort as (
    select distinct anchor_name from accounts
    where group_leader = (select min(group_leader) from accounts) and anchor_name is not null
),
per as (
    select item_id, sum(origin_gmv) as origin_gmv, sum(final_gmv) as final_gmv from daily_sales
    where order_date = date '2024-06-19' and anchor_name in (select anchor_name from cohort)
    group by item_id having sum(origin_gmv) > 500
),
rows as (
    select false as is_total, item_id, origin_gmv, final_gmv from per
    union all
    select true, null, sum(origin_gmv), sum(final_gmv) from per
)
select is_total, item_id, origin_gmv, final_gmv, origin_gmv - final_gmv as refund_gmv,
    case when origin_gmv = 0 then null else cast(origin_gmv - final_gmv as double) / cast(origin_gmv as double) end as refund_rate
from rows
