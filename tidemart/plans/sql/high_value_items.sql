-- uses: daily_sales
-- Month-to-date rows above 10,000 final GMV with category levels and rates by GMV.
select order_date, account_id, item_id, item_title, anchor_name, origin_gmv, final_gmv,
    case when origin_gmv = 0 then null else cast(final_gmv as double) / cast(origin_gmv as double) end as final_rate,
    1 - case when origin_gmv = 0 then null else cast(final_gmv as double) / cast(origin_gmv as double) end as return_rate_gmv,
    split_part(item_category, '>', 1) as category_1,
    case when len(string_split(item_category, '>')) >= 2 then split_part(item_category, '>', 2)
         else list_last(string_split(item_category, '>')) end as category_2,
    list_last(string_split(item_category, '>')) as category_3
from daily_sales where order_date between date '2024-06-01' and date '2024-06-19' and final_gmv > 10000
