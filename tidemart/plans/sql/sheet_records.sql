-- Every sheet's data rows as header-named records (blank cells as NULL), as JSON text for comparison.
with s as (
    select file_path, sheet, row_no, cells,
        case when file_path = 'sheets/targets.xlsx' then 2 else 1 end as header_rows
    from grid_rows where file_path like 'sheets/%'
),
stops as (
    select file_path, sheet, min(row_no) as stop_row from s
    where row_no >= header_rows and (cells[1] is null or cells[1] = '') group by all
),
headers as (
    select file_path, sheet, cells as header from s where row_no = header_rows - 1
),
data as (
    select s.* from s left join stops t on t.file_path = s.file_path and t.sheet = s.sheet
    where s.row_no >= s.header_rows and (t.stop_row is null or s.row_no < t.stop_row)
)
select d.file_path, d.sheet, d.row_no,
    map_from_entries(list_transform(
        list_filter(list_zip(h.header, generate_series(1, len(h.header))), lambda e: e[1] is not null and e[1] <> ''),
        lambda e: struct_pack(k := e[1], v := case when d.cells[e[2]] = '' then null else d.cells[e[2]] end))) as record
from data d join headers h on h.file_path = d.file_path and h.sheet = d.sheet
