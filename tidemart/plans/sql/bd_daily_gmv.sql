-- uses: daily_sales
-- Daily sales per anchor and BD, listed offline items excluded.
with ex_rows as (
    select row_no, cells from grid_rows where file_path = 'sheets/exclusions.xlsx' and sheet = 'items'
),
ex_stop as (
    select min(row_no) as stop_row from ex_rows where row_no >= 1 and (cells[1] is null or cells[1] = '')
),
excluded as (
    select trim(cells[1]) as item_id from ex_rows, ex_stop
    where row_no >= 1 and (ex_stop.stop_row is null or row_no < ex_stop.stop_row)
)
select order_date, anchor_name, bd_name, sum(origin_gmv) as origin_gmv, sum(final_gmv) as final_gmv,
    sum(estimated_income + coalesce(estimated_service_income, 0)) as commission
from daily_sales
where order_date between date '2024-06-01' and date '2024-06-19'
  and (item_id is null or item_id not in (select item_id from excluded))
group by all
