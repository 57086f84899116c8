-- uses: daily_sales
-- Monthly share of final GMV from items with no BD owner.
select strftime(order_date, '%Y-%m') as month, sum(final_gmv) as final_gmv,
    coalesce(sum(final_gmv) filter (where bd_name is null), 0) as no_bd_gmv,
    case when sum(final_gmv) = 0 then null
         else cast(coalesce(sum(final_gmv) filter (where bd_name is null), 0) as double) / cast(sum(final_gmv) as double) end as rate
from daily_sales where order_date between date '2024-01-01' and date '2024-06-30' group by 1
