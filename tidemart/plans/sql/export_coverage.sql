-- Export files per account, kind and day from the first drop day to 2024-06-19; zero-file days are gaps.
with drops as (
    select distinct split_part(file_path, '/', 2) as export_kind, split_part(file_path, '/', 3) as account_id,
        try_strptime(split_part(file_path, '/', 4), '%Y-%m-%d')::date as day, file_path
    from grid_rows where file_path like 'drops/%'
),
files as (select export_kind, account_id, day, count(*) as files from drops group by all),
spans as (
    select export_kind, account_id, min(day) as first_day from drops group by all
    having min(day) <= date '2024-06-19'
),
days as (
    select export_kind, account_id, unnest(generate_series(first_day, date '2024-06-19', interval 1 day))::date as day
    from spans
)
select d.export_kind, d.account_id, d.day, coalesce(f.files, 0) as files, f.files is null as missing
from days d left join files f using (export_kind, account_id, day)
