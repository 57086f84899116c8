-- uses: review_fact, supplier_dim
-- Reviews of suppliers with stage, role, attempt number, supplier name, status and BD.
with r as (
    select r.*, split_part(act_label, '_', 1) as stage,
        case when act_label is null then null else list_last(string_split(act_label, '_')) end as role
    from review_fact r where target = 'supplier'
)
select s.supplier_id, s.supplier_name, s.status_label, s.bd_name, r.stage, r.role, r.result_label, r.advice,
    cast(row_number() over (partition by s.supplier_id, r.role order by r.created_at, cast(r.review_id as bigint)) as integer) as audit_num,
    r.created_at as audit_time, r.reviewer_name, r.review_id
from r join supplier_dim s on s.supplier_id = r.target_id
