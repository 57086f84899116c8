-- uses: sheet_targets, account_dim, daily_sales, clip_editor_daily, clip_remix_daily, clip_network_daily
-- Per target row: quarter, targets in yuan, actuals from live sales, else clip sales for the clip owner, else 0.
with anchors as (
    select * from account_dim where anchor_name is not null
    qualify row_number() over (partition by anchor_name order by updated_at desc nulls last, cast(account_id as bigint) desc) = 1
),
owner as (
    select anchor_name from account_dim where line = 2 order by cast(account_id as bigint) limit 1
),
live as (
    select anchor_name, strftime(order_date, '%Y-%m') as month, sum(origin_gmv) as o, sum(final_gmv) as f, count(*) as n
    from daily_sales group by all
),
clips as (
    select strftime(order_date, '%Y-%m') as month, sum(origin_gmv) as o, sum(final_gmv) as f from (
        select order_date, origin_gmv, final_gmv from clip_editor_daily
        union all select order_date, origin_gmv, final_gmv from clip_remix_daily
        union all select order_date, origin_gmv, final_gmv from clip_network_daily) group by 1
)
select split_part(t.month, '-', 1) as year, split_part(t.month, '-', 2) as month,
    cast(1 + (try_cast(split_part(t.month, '-', 2) as integer) - 1) // 3 as integer) as quarter,
    t.anchor_name,
    case when a.anchor_status_label = 'terminated' or a.leader_name is null then 'terminated' else a.leader_name end as group_leader,
    case when a.anchor_status_label = 'terminated' then '' else coalesce(a.line_label, '') end as line,
    t.target * 10000 as origin_target,
    case when l.n is not null then coalesce(l.o, 0)
         when t.anchor_name = (select anchor_name from owner) then coalesce(c.o, 0) else 0 end as origin_finish,
    t.target_final * 10000 as final_target,
    case when l.n is not null then coalesce(l.f, 0)
         when t.anchor_name = (select anchor_name from owner) then coalesce(c.f, 0) else 0 end as final_finish
from sheet_targets t
left join anchors a on a.anchor_name = t.anchor_name
left join live l on l.anchor_name = t.anchor_name and l.month = t.month
left join clips c on c.month = t.month
