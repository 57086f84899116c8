-- Review events with decoded audit type, action, result and reviewer name.
select cast(r.id as varchar) as review_id, r.target, cast(r.target_id as varchar) as target_id,
    case when r.special = 1 then 'special' else 'regular' end as audit_type,
    r.act,
    case r.act when 0 then 'first review_BD' when 1 then 'second review_QC' when 2 then 'second review_lead'
        when 3 then 'final review_cost' when 4 then 'stock in' when 5 then 'anchor selection_out'
        when 6 then 'anchor selection_return' when 7 then 'link review' when 8 then 'migration return'
        when 9 then 'shelf change' end as act_label,
    r.result,
    case when r.result = 0 then 'pending' when r.result in (1, 3, 7, 9) then 'rejected'
        when r.result = 4 then 'rejected finally' when r.result in (2, 5, 8, 10) then 'passed'
        when r.result = 6 then 'awaiting cost review' end as result_label,
    coalesce(u.name, 'unknown') as reviewer_name, r.advice, r.deny_type_1, r.status, r.created_at
from reviews r left join users u on u.id = r.user_id
