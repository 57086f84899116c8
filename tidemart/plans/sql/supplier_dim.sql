-- Suppliers with decoded status, contact and BD names, and the contract flag.
select cast(s.id as varchar) as supplier_id, s.name as supplier_name, s.type, s.status,
    case s.status when -1 then 'draft' when 0 then 'pending' when 1 then 'first review failed'
        when 2 then 'first review passed' when 3 then 'failed' when 4 then 'failed finally'
        when 5 then 'approved' when 13 then 'back to first review' when 14 then 'withdrawn' end as status_label,
    c.name as contact_name, cast(s.commerce as varchar) as bd_id, b.name as bd_name,
    coalesce(s.contract is not null and s.contract <> '[]', false) as has_contract,
    s.created_at, s.updated_at
from suppliers s left join users c on c.id = s.user_id left join users b on b.id = s.commerce
