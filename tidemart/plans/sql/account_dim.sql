-- Selling accounts with decoded statuses and line, and four staff names.
select cast(a.account_id as varchar) as account_id, a.open_id,
    case a.account_status when 1 then 'authorized' when 0 then 'unauthorized' end as account_status_label,
    cast(a.anchor_id as varchar) as anchor_id, a.anchor_name,
    case a.anchor_status when 1 then 'active' when 2 then 'terminating' when 3 then 'terminated' end as anchor_status_label,
    a.line, case a.line when 0 then 'special' when 1 then 'live' when 2 then 'clip' when 3 then 'other' end as line_label,
    l.name as leader_name, b.name as bd_name, o.name as op_name, x.name as other_belong_name,
    a.anchor_commission_rate, a.organization_commission_rate, a.other_commission_rate, a.updated_at
from accounts a
left join users l on l.id = a.group_leader
left join users b on b.id = a.specific_bd
left join users o on o.id = a.specific_op
left join users x on x.id = a.other_commission_belong
