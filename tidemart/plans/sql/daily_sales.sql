-- Central daily mart per business day, account, item and title, written independently in DuckDB SQL.
with sellers_flat as (
    select
        cast(oid as varchar) as o_id,
        cast(distributor_id as varchar) as account_id,
        cast(cps_order_product_view[1].item_id as varchar) as item_id,
        cps_order_product_view[1].item_title as item_title,
        cast(cps_order_product_view[1].seller_id as varchar) as seller_id,
        cps_order_product_view[1].num as num,
        cps_order_product_view[1].commission_rate as commission_rate,
        cps_order_product_view[1].service_rate as service_rate,
        cps_order_product_view[1].estimated_income as estimated_income,
        cps_order_product_view[1].service_income as service_income,
        order_trade_amount, settlement_amount, cps_order_status, send_status, settlement_biz_type,
        buyer_open_id,
        850 as share_rate,
        case when coalesce(create_time, 0) = 0 then null else make_timestamp((create_time + 28800000) * 1000) end as create_time,
        case when coalesce(order_create_time, 0) = 0 then null else make_timestamp((order_create_time + 28800000) * 1000) end as order_create_time,
        case when coalesce(update_time, 0) = 0 then null else make_timestamp((update_time + 28800000) * 1000) end as update_time,
        case when coalesce(pay_time, 0) = 0 then null else make_timestamp((pay_time + 28800000) * 1000) end as pay_time,
        case when coalesce(send_time, 0) = 0 then null else make_timestamp((send_time + 28800000) * 1000) end as send_time,
        case when coalesce(recv_time, 0) = 0 then null else make_timestamp((recv_time + 28800000) * 1000) end as recv_time,
        case when coalesce(settlement_success_time, 0) = 0 then null else make_timestamp((settlement_success_time + 28800000) * 1000) end as settlement_success_time,
        fetched_at
    from order_feed
),
sellers_ranked as (
    select *, row_number() over (
        partition by o_id
        order by update_time desc nulls last, fetched_at desc nulls last, cps_order_status desc nulls last, item_title desc nulls last,
            account_id desc nulls last, item_id desc nulls last, seller_id desc nulls last, num desc nulls last, commission_rate desc nulls last, service_rate desc nulls last, estimated_income desc nulls last, service_income desc nulls last, order_trade_amount desc nulls last, settlement_amount desc nulls last, send_status desc nulls last, settlement_biz_type desc nulls last, buyer_open_id desc nulls last, share_rate desc nulls last, create_time desc nulls last, order_create_time desc nulls last, pay_time desc nulls last, send_time desc nulls last, recv_time desc nulls last, settlement_success_time desc nulls last) as rn
    from sellers_flat
),
sellers as (select * exclude (rn, fetched_at) from sellers_ranked where rn = 1),
brokers_flat as (
    select
        cast(oid as varchar) as o_id, cast(activity_id as varchar) as activity_id,
        cast(promotion_id as varchar) as promotion_id, promotion_type, cast(item_id as varchar) as item_id,
        item_title, cps_order_status, send_status, regimental_promotion_rate, regimental_promotion_amount,
        expend_regimental_settle_amount, order_trade_amount, settlement_amount,
        case when coalesce(order_create_time, 0) = 0 then null else make_timestamp((order_create_time + 28800000) * 1000) end as order_create_time,
        case when coalesce(pay_time, 0) = 0 then null else make_timestamp((pay_time + 28800000) * 1000) end as pay_time,
        case when coalesce(send_time, 0) = 0 then null else make_timestamp((send_time + 28800000) * 1000) end as send_time,
        case when coalesce(recv_time, 0) = 0 then null else make_timestamp((recv_time + 28800000) * 1000) end as recv_time,
        case when coalesce(settlement_success_time, 0) = 0 then null else make_timestamp((settlement_success_time + 28800000) * 1000) end as settlement_success_time,
        case when coalesce(update_time, 0) = 0 then null else make_timestamp((update_time + 28800000) * 1000) end as update_time,
        fetched_at
    from broker_feed
),
brokers_ranked as (
    select *, row_number() over (
        partition by o_id
        order by update_time desc nulls last, fetched_at desc nulls last, cps_order_status desc nulls last, item_title desc nulls last,
            activity_id desc nulls last, promotion_id desc nulls last, promotion_type desc nulls last, item_id desc nulls last, send_status desc nulls last, regimental_promotion_rate desc nulls last, regimental_promotion_amount desc nulls last, expend_regimental_settle_amount desc nulls last, order_trade_amount desc nulls last, settlement_amount desc nulls last, order_create_time desc nulls last, pay_time desc nulls last, send_time desc nulls last, recv_time desc nulls last, settlement_success_time desc nulls last) as rn
    from brokers_flat
),
brokers as (select * exclude (rn, fetched_at) from brokers_ranked where rn = 1),
facts as (
    select s.o_id, s.account_id, s.item_id, s.item_title, s.num, s.cps_order_status, s.order_create_time, s.send_time,
        s.order_trade_amount * 0.01 as amount,
        s.estimated_income * 0.01 as est,
        b.regimental_promotion_amount * 0.00001 as svc,
        s.settlement_amount * 0.01 as settled_seller,
        b.settlement_amount * 0.01 as settled_broker
    from sellers s left join brokers b on s.o_id = b.o_id
),
drops as (
    select file_path, sheet, row_no, cells, split_part(file_path, '/', 2) as kind,
        split_part(file_path, '/', 4) as drop_day, split_part(file_path, '/', 5) as file_name
    from grid_rows
    where file_path like 'drops/%' and split_part(file_path, '/', 2) in ('commission', 'remix')
),
export_rows as (
    select d.kind, trim(d.cells[list_position(h.cells, 'Order ID')]) as o_id,
        d.drop_day, d.file_name, d.file_path, d.row_no
    from drops d join drops h on h.file_path = d.file_path and h.sheet = d.sheet and h.row_no = 0
    where d.row_no > 0
),
exports as (
    select kind, case when o_id in ('', '-') then null else o_id end as o_id from (
        select *, row_number() over (partition by kind, case when o_id in ('', '-') then null else o_id end
            order by drop_day desc, file_name desc, file_path desc, row_no desc) as rn
        from export_rows) where rn = 1
),
clip_ids as (
    select distinct e.o_id from exports e join sellers s on s.o_id = e.o_id
),
live as (
    select f.* from facts f where f.o_id not in (select o_id from clip_ids)
),
grouped as (
    select cast(order_create_time - interval 4 hour as date) as order_date, account_id, item_id, item_title,
        min(order_create_time) as first_sell_at,
        sum(amount) as origin_gmv,
        count(*) as origin_order_number,
        sum(cast(num as bigint)) as origin_item_number,
        sum(case when cps_order_status = 80 then 0 else amount end) as final_gmv,
        count(*) filter (where coalesce(cps_order_status, -1) <> 80) as final_order_number,
        sum(case when cps_order_status = 80 then 0 else cast(num as bigint) end) as final_item_number,
        count(*) filter (where coalesce(cps_order_status, -1) <> 80 and send_time is not null) as send_order_number,
        count(*) filter (where send_time between timestamp '2024-06-19 04:00:00' and timestamp '2024-06-20 04:00:00') as send_order_number_yesterday,
        sum(est) as estimated_income,
        sum(svc) as estimated_service_income,
        sum(case when cps_order_status = 60 then amount else 0 end) as settlement_gmv,
        count(*) filter (where cps_order_status = 60) as settlement_order_number,
        sum(case when cps_order_status = 60 then settled_seller else 0 end) as settlement_income,
        sum(case when cps_order_status = 60 then settled_broker else 0 end) as settlement_service_income
    from live
    group by all
),
sheet_rows as (
    select file_path, sheet, row_no, cells from grid_rows where file_path like 'sheets/%'
),
sheet_stop as (
    select file_path, sheet, min(row_no) as stop_row from sheet_rows
    where row_no >= (case when file_path = 'sheets/targets.xlsx' then 2 else 1 end)
      and (cells[1] is null or cells[1] = '')
    group by all
),
sheet_data as (
    select r.* from sheet_rows r left join sheet_stop s on s.file_path = r.file_path and s.sheet = r.sheet
    where r.row_no >= (case when r.file_path = 'sheets/targets.xlsx' then 2 else 1 end)
      and (s.stop_row is null or r.row_no < s.stop_row)
),
overrides as (
    select order_date, account_id, rate from (
        select try_strptime(trim(cells[1]), '%Y-%m-%d')::date as order_date, trim(cells[2]) as account_id,
            try_cast(trim(case when cells[3] in ('', '-') then null else cells[3] end) as decimal(9, 6)) as rate,
            row_number() over (partition by try_strptime(trim(cells[1]), '%Y-%m-%d')::date, trim(cells[2]) order by row_no) as rn
        from sheet_data where file_path = 'sheets/rate_overrides.xlsx' and sheet = 'overrides')
    where rn = 1 and order_date is not null and account_id is not null
),
acc as (
    select cast(account_id as varchar) as account_id, anchor_name, line, organization_commission_rate from accounts
),
scoped as (
    select g.*, coalesce(a.anchor_name, 'unassigned') as anchor_name,
        round(cast(coalesce(g.estimated_income, 0) + coalesce(g.estimated_service_income, 0) as decimal(18, 5))
              * coalesce(o.rate, a.organization_commission_rate), 5) as income
    from grouped g
    left join acc a on a.account_id = g.account_id
    left join overrides o on o.order_date = g.order_date and o.account_id = g.account_id
    where a.line in (1, 3) or a.line is null
),
-- Item ownership.
link_fact as (
    select cast(id as varchar) as link_id, cast(item_id as varchar) as item_id,
        cast(case when by_anchor = 1 then product_id else selection.product_id end as varchar) as product_id,
        by_anchor, status, created_at
    from links
),
best_link as (
    select * from (
        select *, row_number() over (partition by item_id order by (by_anchor = 0) desc nulls last,
            created_at desc nulls last, cast(link_id as bigint) desc nulls last) as rn
        from link_fact where status = 1 and product_id is not null) where rn = 1
),
h as (
    select cast(try_cast(trim(content) as bigint) as varchar) as supplier_id, id, handoff_id, created_at
    from handovers where try_cast(trim(content) as bigint) is not null
),
periods as (
    select supplier_id, cast(handoff_id as varchar) as bd_id,
        coalesce(cast(lag(created_at) over (partition by supplier_id order by created_at, id) as date), date '2000-01-01') as start_date,
        cast(created_at as date) - 1 as end_date
    from h
    union all
    select cast(s.id as varchar), cast(s.commerce as varchar),
        coalesce((select cast(max(created_at) as date) from h where h.supplier_id = cast(s.id as varchar)), date '2000-01-01'),
        date '2099-12-31'
    from suppliers s where s.commerce is not null
),
campaign_latest as (
    select item_id, category_path from (
        select cast(item_id as varchar) as item_id, cast(activity_id as bigint) as activity_id,
            arg_max_null(case when activity.begin_time is null or activity.begin_time = 0 then null
                    else make_timestamp((activity.begin_time + 28800000) * 1000) end, fetched_at) as begin_time,
            arg_max_null(coalesce(array_to_string(category_names, '>'), ''), fetched_at) as category_path
        from campaign_items group by all)
    qualify row_number() over (partition by item_id order by begin_time desc nulls last, activity_id desc nulls last) = 1
),
categories as (
    select cells[1] as category_id, cells[3] as category_path
    from sheet_data where file_path = 'sheets/categories.xlsx' and sheet = 'categories'
),
linked as (
    select l.item_id, coalesce(pr.start_date, date '2000-01-01') as start_date,
        coalesce(pr.end_date, date '2099-12-31') as end_date, l.product_id, p.name as product_name,
        p.created_at as product_submit_at,
        coalesce(nullif(c.category_path, ''), cat.category_path) as item_category, u.name as bd_name
    from best_link l
    left join products p on cast(p.id as varchar) = l.product_id
    left join periods pr on pr.supplier_id = cast(p.supplier_id as varchar)
    left join users u on cast(u.id as varchar) = pr.bd_id
    left join campaign_latest c on c.item_id = l.item_id
    left join categories cat on cat.category_id = split_part(p.class, ',', -1)
),
manual as (
    select * from (
        select cast(date '1899-12-30' + to_milliseconds(cast(round(try_cast(trim(cells[1]) as decimal(20, 10)) * 86400000) as bigint)) as date) as order_date,
            cells[2] as item_id, cells[4] as bd_name,
            row_number() over (partition by cast(date '1899-12-30' + to_milliseconds(cast(round(try_cast(trim(cells[1]) as decimal(20, 10)) * 86400000) as bigint)) as date), cells[2] order by row_no) as rn
        from sheet_data where file_path = 'sheets/manual_owners.xlsx' and sheet = 'owners') where rn = 1
),
ownership as (
    select * from linked
    union all
    select m.item_id, m.order_date, m.order_date, null, null, null, null, m.bd_name
    from manual m where m.item_id not in (select cast(item_id as varchar) from links where item_id is not null)
)
select s.order_date, s.account_id, s.item_id, s.item_title, s.anchor_name, s.first_sell_at,
    s.origin_gmv, s.origin_order_number, s.origin_item_number, s.final_gmv, s.final_order_number,
    s.final_item_number, s.send_order_number, s.send_order_number_yesterday, s.estimated_income,
    s.estimated_service_income, s.settlement_gmv, s.settlement_order_number, s.settlement_income,
    s.settlement_service_income, s.income, o.product_id, o.product_name, o.item_category, o.bd_name,
    o.product_submit_at
from scoped s
left join ownership o on o.item_id = s.item_id and s.order_date between o.start_date and o.end_date
