-- uses: daily_sales
-- Online plus offline final GMV per anchor, with a total row last.
with off_rows as (
    select row_no, cells from grid_rows where file_path = 'sheets/offline_sales.xlsx' and sheet = 'offline'
),
off_stop as (
    select min(row_no) as stop_row from off_rows where row_no >= 1 and (cells[1] is null or cells[1] = '')
),
offline as (
    select try_strptime(trim(cells[1]), '%Y-%m-%d')::date as live_date, cells[2] as anchor_name,
        try_cast(trim(nullif(nullif(cells[3], ''), '-')) as decimal(20, 5)) as final_gmv
    from off_rows, off_stop where row_no >= 1 and (off_stop.stop_row is null or row_no < off_stop.stop_row)
),
both_sides as (
    select anchor_name, final_gmv as online_gmv, null as offline_gmv from daily_sales
    where order_date between date '2024-06-01' and date '2024-06-19'
    union all
    select anchor_name, null, final_gmv from offline where live_date between date '2024-06-01' and date '2024-06-19'
),
per as (
    select anchor_name, coalesce(sum(online_gmv), 0) as online_gmv, coalesce(sum(offline_gmv), 0) as offline_gmv,
        coalesce(sum(online_gmv), 0) + coalesce(sum(offline_gmv), 0) as total_gmv
    from both_sides group by anchor_name
),
rows as (
    select false as is_total, anchor_name, online_gmv, offline_gmv, total_gmv from per
    union all
    select true, null, sum(online_gmv), sum(offline_gmv), sum(total_gmv) from per
)
select cast(row_number() over (order by is_total, total_gmv desc, anchor_name) as integer) as position, *
from rows
