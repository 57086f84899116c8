-- uses: daily_sales
-- Yesterday's rows with at least 30,000 gross sales, protected until three days before the run date.
select order_date, account_id, item_id, item_title, anchor_name, origin_gmv, final_gmv, date '2024-06-17' as protected_until
from daily_sales where order_date = date '2024-06-19' and origin_gmv >= 30000
