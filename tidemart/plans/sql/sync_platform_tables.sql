-- Rows of the operational tables that changed in the first 19 days of June 2024.
with changes as (
    select 'accounts' as table_name, account_id as row_id, updated_at as changed_at from accounts
    union all select 'users', id, updated_at from users
    union all select 'suppliers', id, updated_at from suppliers
    union all select 'supplier_classes', id, updated_at from supplier_classes
    union all select 'handovers', id, created_at from handovers
    union all select 'products', id, updated_at from products
    union all select 'product_edits', id, updated_at from product_edits
    union all select 'links', id, updated_at from links
    union all select 'reviews', id, updated_at from reviews
)
select table_name, cast(row_id as varchar) as row_id, changed_at from changes
where changed_at between timestamp '2024-06-01' and timestamp '2024-06-19 23:59:59'
