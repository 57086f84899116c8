-- Anchor-sourced products with decoded status and anchor.
select cast(id as varchar) as product_id, name, anchor, cast(user_id as varchar) as user_id,
    split_part(class, ',', 1) as first_class, status,
    case status when -1 then 'draft' when 0 then 'pending' when 1 then 'first review failed'
        when 2 then 'first review passed' when 3 then 'QC failed' when 4 then 'QC failed finally'
        when 5 then 'QC passed' when 6 then 'awaiting cost review' when 7 then 'special approval failed'
        when 8 then 'special approval passed' when 9 then 'cost failed' when 10 then 'cost passed'
        when 11 then 'stocked' when 12 then 'refused' when 13 then 'back to first review'
        when 14 then 'withdrawn' end as status_label,
    is_sale, price_sale, com_ratio, created_at, updated_at
from products where by_anchor = 1
