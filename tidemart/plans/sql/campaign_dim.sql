-- uses: ingest_campaigns
-- Current campaign fields from each campaign's latest snapshot.
select activity_id, arg_max_null(activity_title, fetched_at) as activity_title,
    arg_max_null(activity_type, fetched_at) as activity_type,
    case arg_max_null(activity_type, fetched_at) when 1 then 'ordinary' when 2 then 'exclusive' when 3 then 'co-op recruiting' end as activity_type_label,
    arg_max_null(activity_status, fetched_at) as activity_status,
    case arg_max_null(activity_status, fetched_at) when 1 then 'unpublished' when 2 then 'published' when 3 then 'promoting' when 4 then 'expired' end as activity_status_label,
    arg_max_null(activity_begin_time, fetched_at) as activity_begin_time,
    arg_max_null(activity_end_time, fetched_at) as activity_end_time,
    arg_max_null(contact, fetched_at) as contact
from ingest_campaigns group by activity_id
