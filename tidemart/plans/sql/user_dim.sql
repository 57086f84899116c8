-- Users with decoded status, without contact numbers.
select cast(id as varchar) as user_id, name, role,
    case when status = 1 then 'active' when status in (0, 2) then 'disabled' end as status_label,
    created_at, updated_at
from users
