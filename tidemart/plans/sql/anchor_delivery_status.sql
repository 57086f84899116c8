-- uses: daily_sales
-- Month-to-date ship rate per anchor and its alert band.
with g as (
    select anchor_name, sum(final_order_number) as final_order_number, sum(send_order_number) as send_order_number
    from daily_sales where order_date between date '2024-06-01' and date '2024-06-19' group by 1
),
r as (
    select *, case when final_order_number = 0 then null
        else round(cast(send_order_number as decimal(20, 0)) / final_order_number, 4) end as ship_rate
    from g
)
select *, case when ship_rate is null then null when ship_rate >= 0.9 then 'ok' when ship_rate >= 0.6 then 'watch'
    when ship_rate >= 0.3 then 'warn' else 'alert' end as band
from r
