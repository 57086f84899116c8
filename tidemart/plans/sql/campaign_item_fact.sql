-- uses: ingest_campaigns
-- Campaign items in yuan with first and last category level.
select activity_id, item_id, item_title, seller_id, pre_activity_id,
    item_price * 0.01 as item_price, item_commission_rate * 0.001 as item_commission_rate,
    case item_audit_status when 1 then 'pending' when 2 then 'approved' when 3 then 'rejected' when 5 then 'expired' end as audit_status_label,
    category_path, split_part(category_path, '>', 1) as first_category,
    case when category_path = '' then '' else list_last(string_split(category_path, '>')) end as last_category,
    item_apply_time
from ingest_campaigns
