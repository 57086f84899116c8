-- Hand-entered BD per day and item; the first row per day and item wins.
with t as (
    select row_no, cells from grid_rows where file_path = 'sheets/manual_owners.xlsx' and sheet = 'owners'
),
stop as (
    select min(row_no) as stop_row from t where row_no >= 1 and (cells[1] is null or cells[1] = '')
),
rows as (
    select row_no,
        cast(timestamp '1899-12-30 00:00:00' + to_milliseconds(cast(round(try_cast(trim(cells[1]) as decimal(20, 10)) * 86400000) as bigint)) as date) as order_date,
        cells[2] as item_id, cells[3] as item_title, cells[4] as bd_name
    from t, stop where row_no >= 1 and (stop.stop_row is null or row_no < stop.stop_row)
)
select order_date, item_id, item_title, bd_name from rows
qualify row_number() over (partition by order_date, item_id order by row_no) = 1
