-- Campaign items per campaign and item; title, seller and previous campaign keep the first snapshot's value.
with flat as (
    select cast(activity_id as varchar) as activity_id, cast(item_id as varchar) as item_id,
        activity.title as activity_title, activity.type as activity_type, activity.status as activity_status,
        case when coalesce(activity.begin_time, 0) = 0 then null else make_timestamp((activity.begin_time + 28800000) * 1000) end as activity_begin_time,
        case when coalesce(activity.end_time, 0) = 0 then null else make_timestamp((activity.end_time + 28800000) * 1000) end as activity_end_time,
        activity.contact as contact, item_title, cast(seller_id as varchar) as seller_id,
        cast(pre_activity_id as varchar) as pre_activity_id,
        coalesce(array_to_string(category_names, '>'), '') as category_path,
        item_price, item_commission_rate, item_audit_status,
        case when coalesce(item_apply_time, 0) = 0 then null else make_timestamp((item_apply_time + 28800000) * 1000) end as item_apply_time,
        fetched_at
    from campaign_items
)
select activity_id, item_id,
    arg_max_null(activity_title, fetched_at) as activity_title, arg_max_null(activity_type, fetched_at) as activity_type,
    arg_max_null(activity_status, fetched_at) as activity_status,
    arg_max_null(activity_begin_time, fetched_at) as activity_begin_time,
    arg_max_null(activity_end_time, fetched_at) as activity_end_time, arg_max_null(contact, fetched_at) as contact,
    arg_min_null(item_title, fetched_at) as item_title, arg_min_null(seller_id, fetched_at) as seller_id,
    arg_min_null(pre_activity_id, fetched_at) as pre_activity_id,
    arg_max_null(category_path, fetched_at) as category_path, arg_max_null(item_price, fetched_at) as item_price,
    arg_max_null(item_commission_rate, fetched_at) as item_commission_rate,
    arg_max_null(item_audit_status, fetched_at) as item_audit_status,
    arg_max_null(item_apply_time, fetched_at) as item_apply_time, max(fetched_at) as fetched_at
from flat group by all
