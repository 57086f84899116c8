-- uses: supplier_dim
-- On-sale BD products withdrawn, created by the cutoff or once stocked; admin submissions excluded.
select cast(p.id as varchar) as product_id, p.name, p.status, s.supplier_name, s.bd_name, p.created_at
from products p left join supplier_dim s on s.supplier_id = cast(p.supplier_id as varchar)
where p.by_anchor = 0 and p.is_sale = 1 and p.status in (14, 20)
  and (p.created_at <= timestamp '2024-06-16 23:59:59.999999'
       or p.id in (select target_id from reviews where target = 'product' and act = 4 and result = 11))
  and (p.user_id is null or p.user_id not in (select id from users where role = 'admin'))
