-- Monthly anchor targets: rows after the two headers, up to the first blank Month cell.
with t as (
    select row_no, cells from grid_rows where file_path = 'sheets/targets.xlsx' and sheet = 'targets'
),
stop as (
    select min(row_no) as stop_row from t where row_no >= 2 and (cells[1] is null or cells[1] = '')
)
select cells[1] as month, cells[2] as anchor_name,
    coalesce(try_cast(trim(nullif(nullif(cells[3], ''), '-')) as decimal(20, 5)), 0) as target,
    coalesce(try_cast(trim(nullif(nullif(cells[4], ''), '-')) as decimal(20, 5)), 0) as target_final
from t, stop
where row_no >= 2 and (stop.stop_row is null or row_no < stop.stop_row)
