-- Current seller order per o_id: greatest update time, then latest fetch, then highest status.
with flat as (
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
ranked as (
    select *, row_number() over (
        partition by o_id
        order by update_time desc nulls last, fetched_at desc nulls last, cps_order_status desc nulls last, item_title desc nulls last,
            account_id desc nulls last, item_id desc nulls last, seller_id desc nulls last, num desc nulls last, commission_rate desc nulls last, service_rate desc nulls last, estimated_income desc nulls last, service_income desc nulls last, order_trade_amount desc nulls last, settlement_amount desc nulls last, send_status desc nulls last, settlement_biz_type desc nulls last, buyer_open_id desc nulls last, share_rate desc nulls last, create_time desc nulls last, order_create_time desc nulls last, pay_time desc nulls last, send_time desc nulls last, recv_time desc nulls last, settlement_success_time desc nulls last) as rn
    from flat
)
select * exclude (rn, fetched_at) from ranked where rn = 1
