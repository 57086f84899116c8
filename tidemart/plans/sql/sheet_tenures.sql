-- Clip roster tenures; spreadsheet serials to local timestamps, a blank end stays open.
with t as (
    select row_no, cells from grid_rows where file_path = 'sheets/tenures.xlsx' and sheet = 'tenures'
),
stop as (
    select min(row_no) as stop_row from t where row_no >= 1 and (cells[1] is null or cells[1] = '')
)
select cells[1] as account_id, cells[2] as kind,
    timestamp '1899-12-30 00:00:00' + to_milliseconds(cast(round(try_cast(trim(nullif(cells[3], '')) as decimal(20, 10)) * 86400000) as bigint)) as start_time,
    timestamp '1899-12-30 00:00:00' + to_milliseconds(cast(round(try_cast(trim(nullif(cells[4], '')) as decimal(20, 10)) * 86400000) as bigint)) as end_time
from t, stop
where row_no >= 1 and (stop.stop_row is null or row_no < stop.stop_row)
