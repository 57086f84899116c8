-- Rows received since 2024-06-19 00:00 per source.
select 'order_feed' as source, count(*) filter (where fetched_at >= timestamp '2024-06-19') as row_count from order_feed
union all select 'broker_feed', count(*) filter (where fetched_at >= timestamp '2024-06-19') from broker_feed
union all select 'campaign_items', count(*) filter (where fetched_at >= timestamp '2024-06-19') from campaign_items
union all select 'exports', count(*) filter (where split_part(file_path, '/', 4) >= '2024-06-19' and row_no > 0)
    from grid_rows where file_path like 'drops/%'
