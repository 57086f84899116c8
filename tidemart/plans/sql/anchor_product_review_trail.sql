-- uses: review_fact, anchor_product_dim
-- Reviews of anchor-sourced products with submitter, anchor, stage, role and attempt number.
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
    from review_fact r where target = 'product'
)
select p.product_id, p.name as product_name, p.anchor, u.name as submitter_name, c.category_name,
    r.audit_type = 'special' as is_special, r.stage, r.role, r.result_label,
    cast(row_number() over (partition by p.product_id, r.role order by r.created_at, cast(r.review_id as bigint)) as integer) as audit_num,
    r.created_at as audit_time, r.reviewer_name, r.review_id
from r join anchor_product_dim p on p.product_id = r.target_id
left join cats c on lower(strip_accents(c.category_id)) = lower(strip_accents(p.first_class))
left join users u on cast(u.id as varchar) = p.user_id
