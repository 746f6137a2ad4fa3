-- Each pending item's batch and the stand-in's answer, null where it leaves the item out.
-- uses: item_profile
SELECT item_id, (row_number() OVER (ORDER BY item_id) - 1) // 10 AS batch_no,
       CASE WHEN avg_daily_sales <= 0.005 THEN NULL
            WHEN avg_daily_sales >= 1.995 THEN 'High-Volume Staple'
            WHEN sales_volatility >= 1.995 THEN 'Highly Volatile'
            WHEN avg_price >= 9.995 THEN 'Sporadic High-Ticket'
            ELSE 'Slow-Moving Inventory' END AS answer
FROM item_profile ANTI JOIN item_archetypes USING (item_id)
