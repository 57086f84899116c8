-- uses: supplier_dim
-- BD products updated last week: awaiting stocking, stocked and all, per BD.
select s.bd_name, count(*) filter (where p.status = 10) as awaiting, count(*) filter (where p.status = 11) as stocked,
    count(*) as total
from products p left join supplier_dim s on s.supplier_id = cast(p.supplier_id as varchar)
where p.by_anchor = 0 and p.updated_at between timestamp '2024-06-10 00:00:00' and timestamp '2024-06-16 23:59:59.999999'
group by 1
