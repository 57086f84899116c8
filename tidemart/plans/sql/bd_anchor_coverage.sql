-- uses: daily_sales
-- Anchors with over 200 final GMV per BD last week, over a team of 13.
with per as (
    select bd_name, anchor_name, sum(final_gmv) as gmv from daily_sales
    where order_date between date '2024-06-10' and date '2024-06-16' and bd_name is not null
    group by all having sum(final_gmv) > 200
)
select bd_name, count(*) as anchors, count(*) / 13.0 as coverage from per group by bd_name
