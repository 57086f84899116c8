-- uses: daily_sales, link_fact
-- Items sold since 2024-03-01 outside the cohort leader's accounts with no approved product link.
with leader_accounts as (
    select cast(account_id as varchar) as account_id from accounts
    where group_leader = (select min(group_leader) from accounts)
),
registered as (
    select distinct item_id from link_fact where link_status = 'approved' and product_id is not null
)
select item_id, array_to_string(list_sort(list(distinct anchor_name)), ',') as anchors,
    sum(final_gmv) as final_gmv, max(item_title) as item_title, min(order_date) as first_sale_date
from daily_sales
where order_date >= date '2024-03-01'
  and account_id not in (select account_id from leader_accounts)
  and (item_id is null or item_id not in (select item_id from registered where item_id is not null))
group by item_id
