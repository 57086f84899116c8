-- Item-to-product links with the product resolved by sourcing side.
select cast(id as varchar) as link_id, cast(item_id as varchar) as item_id, cast(activity_id as varchar) as activity_id,
    cast(case when by_anchor = 1 then product_id else selection.product_id end as varchar) as product_id,
    by_anchor,
    case status when 0 then 'pending' when 1 then 'approved' when 2 then 'rejected' end as link_status,
    selection.settle as settle, created_at, updated_at
from links
