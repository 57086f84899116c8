-- uses: daily_sales, sheet_targets
-- Month-to-date final GMV against the monthly target per anchor, either side may be missing.
with a as (
    select anchor_name, sum(final_gmv) as final_gmv from daily_sales
    where order_date between date '2024-06-01' and date '2024-06-19' group by 1
),
t as (
    select anchor_name, sum(target * 10000) as target from sheet_targets where month = '2024-06' group by 1
)
select coalesce(a.anchor_name, t.anchor_name) as anchor_name, coalesce(a.final_gmv, 0) as final_gmv,
    coalesce(t.target, 0) as target,
    case when coalesce(t.target, 0) = 0 then null else cast(coalesce(a.final_gmv, 0) as double) / cast(t.target as double) end as attainment
from a full join t on a.anchor_name = t.anchor_name
