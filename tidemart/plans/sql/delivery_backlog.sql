-- uses: daily_sales
-- Cohort item-days with at least 50 orders not fully shipped, largest backlog first.
with cohort as (
    select distinct anchor_name from accounts
    where group_leader = (select min(group_leader) from accounts) and anchor_name is not null
),
r as (
    select *, round(cast(send_order_number as decimal(20, 0)) / final_order_number, 4) as ship_rate
    from daily_sales
    where anchor_name in (select anchor_name from cohort) and order_date between date '2024-05-20' and date '2024-06-19'
      and origin_order_number >= 50 and final_order_number > 0
)
select cast(row_number() over (order by final_order_number - send_order_number desc, order_date, account_id, item_id, item_title) as integer) as position,
    order_date, account_id, item_id, item_title, anchor_name, final_order_number, send_order_number,
    final_order_number - send_order_number as unshipped, ship_rate, ship_rate < 0.6 as alert
from r where ship_rate <> 1
