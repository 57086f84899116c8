-- uses: supplier_dim
-- Suppliers approved and created last week per BD, and those with a contract.
select bd_name, count(*) as new_suppliers, count(*) filter (where has_contract) as with_contract
from supplier_dim
where status = 5 and created_at between timestamp '2024-06-10 00:00:00' and timestamp '2024-06-16 23:59:59.999999'
group by 1
