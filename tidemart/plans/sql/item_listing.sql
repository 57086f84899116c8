-- uses: daily_sales
-- Month-to-date cohort items with first sale, latest title, submission time and BD.
with cohort as (
    select distinct anchor_name from accounts
    where group_leader = (select min(group_leader) from accounts) and anchor_name is not null
),
d as (
    select * from daily_sales
    where order_date between date '2024-06-01' and date '2024-06-19' and anchor_name in (select anchor_name from cohort)
)
select anchor_name, item_id,
    arg_max_null(item_title, (order_date, item_title)) as item_title, min(first_sell_at) as first_sell_at,
    sum(origin_gmv) as origin_gmv, sum(final_gmv) as final_gmv,
    1 - case when sum(origin_gmv) = 0 then null else cast(sum(final_gmv) as double) / cast(sum(origin_gmv) as double) end as return_rate_gmv,
    arg_max_null(product_submit_at, (order_date, item_title)) as product_submit_at,
    arg_max_null(bd_name, (order_date, item_title)) as bd_name
from d group by anchor_name, item_id
