-- uses: daily_sales
-- Month-to-date measures per cohort anchor and item, and per anchor.
with cohort as (
    select distinct anchor_name from accounts
    where group_leader = (select min(group_leader) from accounts) and anchor_name is not null
),
d as (
    select *, estimated_income + coalesce(estimated_service_income, 0) as commission from daily_sales
    where order_date between date '2024-06-01' and date '2024-06-19' and anchor_name in (select anchor_name from cohort)
),
g as (
    select 'item' as level, anchor_name, item_id, sum(origin_gmv) as origin_gmv, sum(final_gmv) as final_gmv,
        sum(origin_order_number) as origin_order_number, sum(final_order_number) as final_order_number,
        sum(commission) as commission
    from d group by anchor_name, item_id
    union all
    select 'anchor', anchor_name, null, sum(origin_gmv), sum(final_gmv), sum(origin_order_number),
        sum(final_order_number), sum(commission)
    from d group by anchor_name
)
select level, anchor_name, item_id, origin_gmv, final_gmv, origin_order_number, final_order_number, commission,
    origin_order_number - final_order_number as returned_orders, origin_gmv - final_gmv as returned_gmv,
    case when origin_gmv = 0 then null else cast(final_gmv as double) / cast(origin_gmv as double) end as final_rate,
    case when final_gmv = 0 then null else cast(commission as double) / cast(final_gmv as double) end as commission_rate,
    case when final_order_number = 0 then null else cast(final_gmv as double) / final_order_number end as price,
    1 - case when origin_order_number = 0 then null else cast(final_order_number as double) / origin_order_number end as return_rate
from g
