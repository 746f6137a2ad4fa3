SELECT item_id, min(dept_id) AS dept_id, min(cat_id) AS cat_id, avg(sell_price) AS launch_price,
       (row_number() OVER (ORDER BY item_id) - 1) // 10 AS batch_no,
       CASE WHEN launch_price IS NULL THEN 'Unknown'
            WHEN launch_price < 2.995 THEN 'High-Volume Staple'
            WHEN launch_price >= 9.995 THEN 'Sporadic High-Ticket'
            ELSE 'Slow-Moving Inventory' END AS llm_archetype
FROM new_listings ANTI JOIN item_archetypes USING (item_id)
GROUP BY item_id
