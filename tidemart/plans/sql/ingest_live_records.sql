-- Broadcast records per account and start time; a later file replaces an earlier one.
with drops as (
    select file_path, sheet, row_no, cells, split_part(file_path, '/', 3) as account_id
    from grid_rows where file_path like 'drops/live/%'
),
rows as (
    select d.account_id, d.file_path, d.row_no,
        try_strptime(trim(nullif(nullif(d.cells[list_position(h.cells, 'Start Time')], ''), '-')), '%Y-%m-%d %H:%M:%S') as start_time,
        try_strptime(trim(nullif(nullif(d.cells[list_position(h.cells, 'End Time')], ''), '-')), '%Y-%m-%d %H:%M:%S') as end_time,
        try_cast(trim(nullif(nullif(d.cells[list_position(h.cells, 'Viewers')], ''), '-')) as bigint) as viewers
    from drops d join drops h on h.file_path = d.file_path and h.sheet = d.sheet and h.row_no = 0
    where d.row_no > 0
)
select account_id, start_time, end_time, viewers from rows where start_time is not null
qualify row_number() over (partition by account_id, start_time order by file_path desc, row_no desc) = 1
