-- Hours each product review waited since the previous review or edit, summarised per reviewer for last week.
with ev as (
    select target_id as pid, id, created_at, 1 as kind from reviews where target = 'product' and status = 1
    union all
    select product_id, id, created_at, 0 from product_edits
),
lagged as (
    select *, lag(created_at) over (partition by pid order by created_at, kind, id) as prev from ev
),
w as (
    select l.id, l.created_at, trunc(epoch(l.created_at - coalesce(l.prev, p.created_at))) / 3600.0 as wait_hours
    from lagged l left join products p on p.id = l.pid
    where l.kind = 1 and l.created_at between timestamp '2024-06-10 00:00:00' and timestamp '2024-06-16 23:59:59.999999'
)
select coalesce(u.name, 'unknown') as reviewer_name, count(*) as reviews,
    count(*) filter (where wait_hours <= 24) as within_24h,
    count(*) filter (where wait_hours <= 24) / count(*) as share, avg(wait_hours) as mean_wait_hours
from w join reviews r on r.id = w.id left join users u on u.id = r.user_id
group by 1
