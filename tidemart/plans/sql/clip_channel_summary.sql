-- uses: clip_editor_daily, clip_remix_daily, clip_network_daily
-- Clip sales yesterday and month-to-date per channel, tier, owner and label, with a total.
with lab_rows as (
    select row_no, cells from grid_rows where file_path = 'sheets/account_labels.xlsx' and sheet = 'labels'
),
lab_stop as (
    select min(row_no) as stop_row from lab_rows where row_no >= 1 and (cells[1] is null or cells[1] = '')
),
labels as (
    select trim(cells[1]) as account_id, any_value(nullif(nullif(cells[2], ''), '-')) as label,
        any_value(nullif(nullif(cells[3], ''), '-')) as owner
    from lab_rows, lab_stop where row_no >= 1 and (lab_stop.stop_row is null or row_no < lab_stop.stop_row)
    group by 1
),
rows as (
    select 'editor' as channel, e.tier, l.owner, l.label, e.order_date, e.final_gmv, e.final_order_number,
        coalesce(e.anchor_income, 0) + coalesce(e.service_income, 0) as income
    from clip_editor_daily e left join labels l on l.account_id = e.account_id
    union all
    select 'remix', tier, null, null, order_date, final_gmv, final_order_number,
        coalesce(anchor_income, 0) + coalesce(service_income, 0) from clip_remix_daily
    union all
    select 'network', tier, null, null, order_date, final_gmv, final_order_number,
        coalesce(anchor_income, 0) + coalesce(service_income, 0) from clip_network_daily
),
m as (select * from rows where order_date between date '2024-06-01' and date '2024-06-19')
select false as is_total, channel, tier, owner, label,
    coalesce(sum(final_gmv) filter (where order_date = date '2024-06-19'), 0) as y_final_gmv,
    sum(final_gmv) as mtd_final_gmv, sum(final_order_number) as mtd_final_order_number, sum(income) as mtd_income
from m group by all
union all
select true, null, null, null, null, coalesce(sum(final_gmv) filter (where order_date = date '2024-06-19'), 0),
    sum(final_gmv), sum(final_order_number), sum(income)
from m
