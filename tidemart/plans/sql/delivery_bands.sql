-- uses: daily_sales
-- Recent cohort item-days per shipping-rate band.
with cohort as (
    select distinct anchor_name from accounts
    where group_leader = (select min(group_leader) from accounts) and anchor_name is not null
),
r as (
    select cast(send_order_number as decimal(20, 0)) / final_order_number as rate from daily_sales
    where order_date > date '2024-05-30' and order_date <= date '2024-06-19'
      and anchor_name in (select anchor_name from cohort)
      and origin_order_number > 50 and send_order_number < final_order_number and final_order_number > 0
)
select band, row_count from (
    select '[0,0.3]' as band, count(*) filter (where rate >= 0 and rate <= 0.3) as row_count from r where rate < 0.95
    union all select '(0.3,0.6]', count(*) filter (where rate > 0.3 and rate <= 0.6) from r where rate < 0.95
    union all select '(0.6,0.95)', count(*) filter (where rate > 0.6 and rate < 0.95) from r where rate < 0.95)
