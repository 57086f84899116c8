-- Current broker-side order per o_id under the same newer-wins rule.
with flat as (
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
ranked as (
    select *, row_number() over (
        partition by o_id
        order by update_time desc nulls last, fetched_at desc nulls last, cps_order_status desc nulls last, item_title desc nulls last,
            activity_id desc nulls last, promotion_id desc nulls last, promotion_type desc nulls last, item_id desc nulls last, send_status desc nulls last, regimental_promotion_rate desc nulls last, regimental_promotion_amount desc nulls last, expend_regimental_settle_amount desc nulls last, order_trade_amount desc nulls last, settlement_amount desc nulls last, order_create_time desc nulls last, pay_time desc nulls last, send_time desc nulls last, recv_time desc nulls last, settlement_success_time desc nulls last) as rn
    from flat
)
select * exclude (rn, fetched_at) from ranked where rn = 1
