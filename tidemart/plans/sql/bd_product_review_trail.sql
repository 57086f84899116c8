-- uses: review_fact, bd_product_dim, supplier_dim
-- Reviews of BD products, admin reviewers excluded, with stage, role, attempt, category, supplier and BD.
with c_rows as (
    select row_no, cells from grid_rows where file_path = 'sheets/categories.xlsx' and sheet = 'categories'
),
c_stop as (
    select min(row_no) as stop_row from c_rows where row_no >= 1 and (cells[1] is null or cells[1] = '')
),
cats as (
    select cells[1] as category_id, cells[2] as category_name
    from c_rows, c_stop where row_no >= 1 and (c_stop.stop_row is null or row_no < c_stop.stop_row)
),
r as (
    select r.*, split_part(act_label, '_', 1) as stage,
        case when act_label is null then null else list_last(string_split(act_label, '_')) end as role
    from review_fact r
    where target = 'product' and reviewer_name not in (select name from users where role = 'admin' and name is not null)
)
select p.product_id, p.name as product_name, p.brand, c.category_name, r.audit_type, r.stage, r.role, r.result_label,
    r.advice, cast(row_number() over (partition by p.product_id, r.role order by r.created_at, cast(r.review_id as bigint)) as integer) as audit_num,
    r.created_at as audit_time, s.supplier_name, s.bd_name, r.reviewer_name, p.created_at as submit_time, r.review_id
from r join bd_product_dim p on p.product_id = r.target_id
left join cats c on lower(strip_accents(c.category_id)) = lower(strip_accents(p.first_class))
left join supplier_dim s on s.supplier_id = p.supplier_id
