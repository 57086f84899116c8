-- uses: daily_sales
-- Last week's final GMV per BD bucket with a total row.
with d as (
    select coalesce(bd_name, case when product_id is not null then 'self-sourced' else 'unregistered' end) as bucket,
        final_gmv, estimated_income + coalesce(estimated_service_income, 0) as commission
    from daily_sales where order_date between date '2024-06-10' and date '2024-06-16'
),
rows as (
    select false as is_total, bucket, sum(final_gmv) as final_gmv, sum(commission) as commission from d group by bucket
    union all
    select true, null, sum(final_gmv), sum(commission) from d
)
select *, case when final_gmv = 0 then null else cast(commission as double) / cast(final_gmv as double) end as commission_rate
from rows
