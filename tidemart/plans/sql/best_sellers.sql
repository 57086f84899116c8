-- uses: daily_sales
-- Last week's item and anchor totals ranked by gross GMV.
with d as (
    select *, estimated_income + coalesce(estimated_service_income, 0) as commission from daily_sales
    where order_date between date '2024-06-10' and date '2024-06-16'
),
g as (
    select 'item' as level, item_id as name, sum(origin_gmv) as origin_gmv, sum(final_gmv) as final_gmv,
        sum(origin_order_number) as origin_order_number, sum(final_order_number) as final_order_number,
        sum(commission) as commission
    from d group by item_id
    union all
    select 'anchor', anchor_name, sum(origin_gmv), sum(final_gmv), sum(origin_order_number),
        sum(final_order_number), sum(commission)
    from d group by anchor_name
)
select level, name,
    cast(row_number() over (partition by level order by origin_gmv desc nulls last, name) as integer) as position,
    origin_gmv, final_gmv, origin_order_number, final_order_number, commission,
    case when origin_gmv = 0 then null else cast(final_gmv as double) / cast(origin_gmv as double) end as final_rate,
    1 - case when origin_order_number = 0 then null else cast(final_order_number as double) / origin_order_number end as return_rate
from g
