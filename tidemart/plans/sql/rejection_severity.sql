-- uses: supplier_dim
-- Per BD, first or last QC review and worst reason: products whose QC review rejected.
with prods as (
    select p.id, s.bd_name from products p left join supplier_dim s on s.supplier_id = cast(p.supplier_id as varchar)
    where p.by_anchor = 0 and p.created_at between timestamp '2024-06-10 00:00:00' and timestamp '2024-06-16 23:59:59.999999'
),
qc as (
    select r.*, row_number() over (partition by target_id order by created_at, id) as n,
        row_number() over (partition by target_id order by created_at desc, id desc) as rn
    from reviews r where target = 'product' and status = 1 and act = 1 and result in (3, 4, 5, 13)
      and target_id in (select id from prods)
),
ends as (
    select 'first' as which, * from qc where n = 1 union all select 'last', * from qc where rn = 1
),
rs_rows as (
    select row_no, cells from grid_rows where file_path = 'sheets/deny_reasons.xlsx' and sheet = 'reasons'
),
rs_stop as (
    select min(row_no) as stop_row from rs_rows where row_no >= 1 and (cells[1] is null or cells[1] = '')
),
reasons as (
    select trim(cells[1]) as reason_id, try_cast(trim(cells[5]) as integer) as level
    from rs_rows, rs_stop where row_no >= 1 and (rs_stop.stop_row is null or row_no < rs_stop.stop_row)
),
worst as (
    select e.which, e.id, e.target_id, min(rs.level) as level
    from ends e left join (select id, trim(unnest(string_split(deny_type_1, ','))) as tok from reviews) t on t.id = e.id
    left join reasons rs on rs.reason_id = t.tok
    where e.result in (3, 4, 13)
    group by all
)
select p.bd_name, w.which,
    case w.level when 1 then 'S' when 2 then 'A' when 3 then 'B' when 4 then 'C' else 'unknown' end as severity,
    count(distinct w.target_id) as products
from worst w join prods p on p.id = w.target_id
group by all
