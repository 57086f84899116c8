-- uses: finance_detail, account_dim
-- Finance summary per anchor with gross commission, and a total of those rows.
with per as (
    select a.anchor_name, sum(d.origin_gmv) as origin_gmv, sum(d.final_gmv) as final_gmv, sum(d.commission) as commission
    from finance_detail d left join account_dim a on a.account_id = d.account_id
    where not d.is_total and a.anchor_name is not null group by 1
),
g as (
    select anchor_name, origin_gmv, final_gmv, commission,
        case when final_gmv = 0 then null else cast(origin_gmv as double) * cast(commission as double) / cast(final_gmv as double) end as gross_commission
    from per
)
select false as is_total, * from g
union all
select true, null, sum(origin_gmv), sum(final_gmv), sum(commission), sum(coalesce(gross_commission, 0)) from g
