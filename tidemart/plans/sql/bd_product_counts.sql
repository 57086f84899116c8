-- uses: daily_sales
-- Distinct products per BD and anchor last week, rows with at least 200 final GMV.
select bd_name, anchor_name, count(distinct product_id) as products from daily_sales
where order_date between date '2024-06-10' and date '2024-06-16' and final_gmv >= 200
group by all
