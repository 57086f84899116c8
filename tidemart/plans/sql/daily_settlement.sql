-- uses: order_fact
-- Settled amounts per settlement day and live or other account, plus a clip row per day.
select cast(f.settlement_success_time as date) as settle_date,
    case when a.line = 2 then 'clip' else f.account_id end as account_id,
    count(*) as settled_orders, sum(f.settlement_amount) as settled_gmv,
    sum(f.estimated_income + coalesce(f.estimated_service_income, 0)) as settled_commission
from order_fact f join accounts a on cast(a.account_id as varchar) = f.account_id
where f.order_status = 'settled' and a.line in (1, 2, 3)
  and cast(f.settlement_success_time as date) between date '2024-06-01' and date '2024-06-19'
group by all
