-- uses: sheet_targets, account_dim, order_fact, daily_sales
-- Monthly ad KPI of the lead anchor: return on ad spend, company attainment and the ad share of the anchor's sales.
with lead_anchor as (
    select a.anchor_name from order_fact o join account_dim a on a.account_id = o.account_id
    where a.anchor_name is not null
    group by a.anchor_name, o.account_id order by count(*) desc, cast(o.account_id as bigint) limit 1
),
cells_of as (
    select sheet, row_no, cells from grid_rows where file_path = 'sheets/ad_spend.xlsx' and row_no > 0
        and row_no < coalesce((select min(row_no) from grid_rows b where b.file_path = grid_rows.file_path
            and b.sheet = grid_rows.sheet and b.row_no > 0 and coalesce(b.cells[1], '') = ''), 1000000000)
),
spent as (
    select strftime(try_strptime(trim(cells[1]), '%Y-%m-%d'), '%Y-%m') as month,
        sum(try_cast(trim(cells[2]) as decimal(20, 5))) as spend, sum(try_cast(trim(cells[3]) as decimal(20, 5))) as ad_gmv
    from cells_of where sheet = 'spend' group by 1
),
rebated as (
    select cells[1] as month, sum(try_cast(trim(cells[2]) as decimal(20, 5))) as rebate
    from cells_of where sheet = 'rebates' group by 1
),
sold as (
    select strftime(order_date, '%Y-%m') as month, sum(final_gmv) as final_gmv,
        sum(origin_gmv) filter (where anchor_name = (select anchor_name from lead_anchor)) as lead_gmv,
        count(*) filter (where anchor_name = (select anchor_name from lead_anchor)) as lead_rows
    from daily_sales group by 1
),
wanted as (
    select month, sum(target_final) * 10000 as target from sheet_targets t
    where not exists (select 1 from account_dim a where a.anchor_name = t.anchor_name)
       or exists (select 1 from account_dim a where a.anchor_name = t.anchor_name and a.line is distinct from 2)
    group by 1
),
ratios as (
    select s.month, s.spend, r.rebate, s.ad_gmv,
        s.ad_gmv::double / nullif(s.spend - r.rebate, 0)::double as roi,
        d.final_gmv::double / nullif(t.target, 0)::double as attainment,
        s.ad_gmv::double / nullif(d.lead_gmv, 0)::double as share
    from spent s join rebated r using (month) join sold d using (month) join wanted t using (month)
    where d.lead_rows > 0 and s.month between '2024-01' and '2024-06'
),
scored as (
    select *, case when roi < 6 then 0 when roi < 8 then 0.8 when roi < 10 then 1 when roi < 11 then 1.1
            when roi is not null then 1.2 end::double as roi_score,
        round(case when share < 0.2 then 1.5 when share <= 0.3 then 1 + 50 * (share - 0.3) * (share - 0.3)
            when share <= 0.6 then 1 - (share - 0.3) * (share - 0.3) / 0.09 when share is not null then 0 end, 6) as share_score
    from ratios
)
select month, spend, rebate, ad_gmv, roi, roi_score, attainment, share, share_score,
    0.6 * roi_score + 0.15 * attainment + 0.25 * share_score as kpi
from scored
