-- uses: supplier_dim
-- Per BD: products cost-reviewed last week, first-review rejections and last-review passes.
with r as (
    select target_id, id, created_at, result from reviews
    where target = 'product' and status = 1
      and created_at between timestamp '2024-06-10 00:00:00' and timestamp '2024-06-16 23:59:59.999999'
      and result in (10, 22, 9, 25, 20) and not (result = 20 and act = 3)
),
per as (
    select target_id, arg_min(result, (created_at, id)) as first_result, arg_max(result, (created_at, id)) as last_result
    from r group by 1
)
select s.bd_name, count(*) as products, count(*) filter (where first_result in (9, 25, 20)) as first_rejects,
    count(*) filter (where last_result in (10, 22)) as last_passes,
    count(*) filter (where first_result in (9, 25, 20)) / count(*) as first_reject_rate,
    count(*) filter (where last_result in (10, 22)) / count(*) as last_pass_rate
from per left join products p on p.id = per.target_id
left join supplier_dim s on s.supplier_id = cast(p.supplier_id as varchar)
group by 1
