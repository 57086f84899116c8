-- uses: daily_sales
-- Event calendar rows with that account's sales and commission on the day.
with ev_rows as (
    select row_no, cells from grid_rows where file_path = 'sheets/event_calendar.xlsx' and sheet = 'events'
),
ev_stop as (
    select min(row_no) as stop_row from ev_rows where row_no >= 1 and (cells[1] is null or cells[1] = '')
),
calendar as (
    select try_strptime(trim(cells[1]), '%Y-%m-%d')::date as live_date, trim(cells[2]) as account_id
    from ev_rows, ev_stop where row_no >= 1 and (ev_stop.stop_row is null or row_no < ev_stop.stop_row)
),
per as (
    select account_id, order_date, sum(final_gmv) as final_gmv,
        sum(estimated_income + coalesce(estimated_service_income, 0)) as commission
    from daily_sales group by all
)
select c.live_date, c.account_id, p.final_gmv, p.commission
from calendar c left join per p on p.account_id = c.account_id and p.order_date = c.live_date
