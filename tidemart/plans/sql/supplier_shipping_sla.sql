-- uses: order_fact, link_fact, supplier_dim
-- Per supplier and maker: mean hours to ship, late valid orders and returns among shipped orders.
with link as (
    select item_id, product_id from link_fact where link_status = 'approved' and by_anchor = 0
    qualify row_number() over (partition by item_id order by created_at desc nulls last, cast(link_id as bigint) desc) = 1
),
o as (
    select f.*, cast(p.supplier_id as varchar) as supplier_id, p.mfr_name,
        trunc(epoch(coalesce(f.send_time, timestamp '2024-06-20 05:00:00') - f.pay_time) / 60) as elapsed
    from order_fact f join link l on l.item_id = f.item_id join products p on cast(p.id as varchar) = l.product_id
    where f.order_create_time >= timestamp '2024-06-10 04:00:00' and f.order_create_time < timestamp '2024-06-17 04:00:00'
)
select o.supplier_id, s.supplier_name, o.mfr_name,
    count(*) filter (where order_status <> 'invalid') as valid_orders,
    avg(elapsed) filter (where order_status <> 'invalid') / 60.0 as mean_ship_hours,
    count(*) filter (where order_status <> 'invalid' and elapsed > 4320) as late_orders,
    case when count(*) filter (where order_status <> 'invalid') = 0 then null
         else (count(*) filter (where order_status <> 'invalid' and elapsed > 4320)) / (count(*) filter (where order_status <> 'invalid')) end as late_rate,
    count(*) filter (where send_time is not null) as shipped_orders,
    count(*) filter (where send_time is not null and order_status = 'invalid') as returned,
    case when count(*) filter (where send_time is not null) = 0 then null
         else (count(*) filter (where send_time is not null and order_status = 'invalid')) / (count(*) filter (where send_time is not null)) end as return_rate
from o left join supplier_dim s on s.supplier_id = o.supplier_id
group by o.supplier_id, s.supplier_name, o.mfr_name
